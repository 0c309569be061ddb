"""Readers for stored tables and CSV sale shards, and writers for results."""
