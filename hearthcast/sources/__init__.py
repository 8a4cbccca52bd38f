"""Readers and writers for Parquet tables, delimited files, raw source files and versioned tables."""
