"""Structured Streaming load patterns: micro-batch upsert and append with dedup."""
