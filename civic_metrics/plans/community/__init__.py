"""Forum, chat and cross-platform metrics for the developer community."""
