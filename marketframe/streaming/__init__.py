"""Structured Streaming ingest of fetched payloads into keyed stored tables."""
