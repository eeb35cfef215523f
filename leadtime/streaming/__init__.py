"""Structured Streaming jobs: feed ingestion and the incremental weekly refresh."""
