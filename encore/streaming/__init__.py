"""Structured Streaming jobs: lake ingest and live measures."""
