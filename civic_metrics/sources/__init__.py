"""Readers for landed files and raw tables. All use explicit schemas instead of inferring them from the data."""
