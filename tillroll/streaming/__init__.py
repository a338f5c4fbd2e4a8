"""Structured Streaming jobs: ingest, deduplication, running quality counts and the live daily mart."""
