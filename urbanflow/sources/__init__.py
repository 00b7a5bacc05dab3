"""Readers and writers: Parquet tables, trip CSV layouts, JSON feeds and sinks."""
