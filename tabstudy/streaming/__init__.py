"""Structured Streaming ingestion of landed report files."""
