"""Readers and writers for Parquet, JSON Lines, catalog documents, CSV and tables that persist across runs."""
