"""Readers: declared schemas for the Parquet tables, delimited text and raw feed lines."""
