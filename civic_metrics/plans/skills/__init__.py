"""Metrics for the digital-skills programme, sourced from a spreadsheet."""
