"""Daily weather ingestion: load API responses for the listed locations into bronze."""
