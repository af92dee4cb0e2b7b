"""Structured Streaming forms of ingest, detection, alerting and the fleet views.

Each stream reads a folder of Parquet files as they land, keeps its progress in
a checkpoint folder, and writes outputs keyed by micro-batch id (or through
Spark's exactly-once file sink), so a repeated micro-batch after a failure
rewrites the same rows instead of adding new ones.
"""
