"""DataFrame transformations for the daily pipeline. Each handles any number of days at once."""
