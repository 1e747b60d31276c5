"""Ingest source files into Parquet."""
