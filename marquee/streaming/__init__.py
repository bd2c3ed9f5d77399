"""Structured Streaming ingestion of the feed."""
