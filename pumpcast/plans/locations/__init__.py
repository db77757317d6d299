"""Load and clean the manually maintained location list."""
