"""Structured Streaming jobs that load CSV shards as the files land."""
