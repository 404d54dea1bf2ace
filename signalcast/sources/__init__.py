"""Readers for Parquet tables and raw feed files."""
