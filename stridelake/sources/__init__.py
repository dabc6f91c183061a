"""Readers: Parquet tables and the JSON landing area."""
