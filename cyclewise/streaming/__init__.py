"""Incremental upkeep of keyed tables: batch-by-batch merges and Structured Streaming upserts."""
