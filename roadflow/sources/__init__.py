"""Readers and writers for CSV files, Parquet folders, catalog tables and JDBC databases."""
