"""Incremental loading and running totals with Structured Streaming."""
