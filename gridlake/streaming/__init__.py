"""Structured Streaming versions of ingest, cleansing and aggregation."""
