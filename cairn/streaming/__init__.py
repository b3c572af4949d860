"""Structured Streaming jobs: continuous ingest, live volume, incremental export, rate limiting."""
