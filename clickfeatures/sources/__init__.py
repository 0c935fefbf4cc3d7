"""Readers and writers: Parquet tables, CSV exports, the cleaned-log store."""
