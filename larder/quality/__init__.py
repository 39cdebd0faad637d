"""Data quality checks and monitors for the source systems."""
