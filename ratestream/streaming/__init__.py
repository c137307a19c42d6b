"""Structured Streaming jobs: ingest into the lake and windowed hourly statistics."""
