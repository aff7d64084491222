"""Structured Streaming jobs that ingest feeds and incrementally update live tables."""
