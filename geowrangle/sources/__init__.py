"""Readers and writers: Parquet tables, the XML extract, CSV files, publishing."""
