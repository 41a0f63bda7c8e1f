"""Incremental processing with Structured Streaming: ingest arriving files and keep results current."""
