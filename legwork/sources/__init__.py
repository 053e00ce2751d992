"""Readers and writers for archives, CSV, Parquet tables, JSON documents and the serving store."""
