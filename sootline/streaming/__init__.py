"""Structured Streaming jobs: incremental loads, streaming ingest and continuously kept tables."""
