"""Structured Streaming jobs: ingestion, windowed counts, deduplication and live detection."""
