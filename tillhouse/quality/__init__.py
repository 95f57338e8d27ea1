"""Data quality checks, row counts and validation."""
