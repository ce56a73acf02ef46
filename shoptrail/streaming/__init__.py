"""Structured Streaming jobs: continuous ingest, previews, dedup and windowed metrics."""
