"""Whole-layer jobs: star schema and mart builds, refreshes, loads and incremental merges."""
