"""Structured Streaming jobs over record (topic) tables and text lines."""
