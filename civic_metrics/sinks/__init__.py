"""Writers for published tables, file exports and rejected input."""
