"""Structured Streaming queries for hourly ingestion and live monitoring."""
