"""Data quality and load health reports for pipeline operators."""
