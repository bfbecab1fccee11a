"""Writers that publish each run's tables and delimited files atomically."""
