"""Cross-service metrics by region and municipality."""
