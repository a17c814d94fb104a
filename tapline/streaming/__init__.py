"""Structured Streaming ingestion of page snapshots and like pages."""
