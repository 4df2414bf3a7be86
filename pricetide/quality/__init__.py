"""Data quality checks for the source, planned loads and the stored warehouse."""
