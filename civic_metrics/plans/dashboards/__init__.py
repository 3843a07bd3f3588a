"""Dashboard tables, published together as a single release."""
