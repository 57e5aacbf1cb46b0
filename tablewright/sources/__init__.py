"""Readers: Parquet tables, text, JSON lines, JDBC and record (topic) tables."""
