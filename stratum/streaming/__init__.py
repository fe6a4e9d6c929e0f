"""Structured Streaming jobs: exactly-once file ingestion and a running daily sales table."""
