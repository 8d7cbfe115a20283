"""Readers: parquet tables, file drops, XML files and relational tables."""
