"""Readers for the bank's extracts, as delimited files and as Parquet tables."""
