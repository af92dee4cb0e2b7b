"""Readers: stored tables with fixed schemas, and field extraction from raw JSON."""
