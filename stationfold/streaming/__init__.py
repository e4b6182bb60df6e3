"""Structured Streaming jobs: snapshot ingest and readings enrichment and rollups."""
