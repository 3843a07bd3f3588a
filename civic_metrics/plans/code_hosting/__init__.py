"""Activity metrics for the community's code-hosting organisation."""
