"""Structured Streaming jobs: ingest request bodies and answer questions as they arrive."""
