"""Data quality checks for the source logs and the feature tables."""
