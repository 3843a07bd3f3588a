"""Ingest the files that fetchers land in upstream formats into raw Parquet tables."""
