"""Structured Streaming versions of the enrichment and hourly jobs."""
