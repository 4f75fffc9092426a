"""Readers and writers: landed tables, raw JSON snapshots, API calls, Parquet sinks."""
