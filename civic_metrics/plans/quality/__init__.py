"""Data quality checks and profiles of the raw input, to review before relying on downstream results."""
