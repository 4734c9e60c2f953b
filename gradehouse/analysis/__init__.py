"""Reports, trends and audits over a warehouse or a staged batch."""
