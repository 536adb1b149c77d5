"""Readers and writers for input tables, Parquet tables and CSV files."""
