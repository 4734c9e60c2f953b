"""Statistical models fitted on warehouse data."""
