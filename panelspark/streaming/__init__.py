"""Structured Streaming ingestion of fact series."""
