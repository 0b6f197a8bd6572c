"""Data quality checks and reports on the stats table."""
