"""Readers and writers for API responses, Parquet tables and the catalog."""
