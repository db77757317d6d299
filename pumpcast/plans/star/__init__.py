"""Silver and gold models and their data quality checks."""
