"""Structured Streaming versions of the ingestion, rollup and scoring jobs."""
