"""Spark jobs that compute dashboard metrics for public digital services."""

__version__ = "0.1.0"
