"""Readers and writers for workbooks, CSV, Parquet, versioned tables and databases."""
