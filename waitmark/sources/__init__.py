"""Readers and writers for Parquet and CSV directories, the catalog, databases and scratch storage."""
