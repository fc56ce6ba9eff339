"""Incremental jobs: release merges, streaming ingest and streaming counts."""
