"""DataFrame transformations that extract, validate and merge course records."""
