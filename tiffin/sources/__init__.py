"""Readers for source data: typed Parquet tables, and CSV and JSON files in a landing area."""
