"""Readers and writers for source tables, the raw lake's CSV and JSON files, and the lake's Parquet tables."""
