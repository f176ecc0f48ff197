"""Readers and writers: parquet tables, raw CSV export lines, result files."""
