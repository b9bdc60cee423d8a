"""Data quality checks for the completeness, timeliness and validity of landed files and the raw table."""
