"""Runnable jobs: each reads the stored tables under a data folder and returns a result.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds one Parquet
table per name (``equipment.parquet``, ``telemetry.parquet`` and so on), plus
keyword parameters with the documented defaults.
"""
