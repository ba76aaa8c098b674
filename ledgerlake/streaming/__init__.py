"""Structured Streaming jobs: continuous ingestion and incremental tables."""
