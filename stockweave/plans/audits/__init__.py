"""Data quality checks for the sync's source tables."""
