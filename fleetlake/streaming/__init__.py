"""Structured Streaming forms of ingestion, quality metrics and generation."""
