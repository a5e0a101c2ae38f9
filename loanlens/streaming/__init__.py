"""Structured Streaming ingest of delivered loan files."""
