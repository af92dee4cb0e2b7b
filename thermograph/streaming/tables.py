"""Keyed tables kept current by streams, written in proportion to what changes.

Parquet offers no in-place upsert.  Each micro-batch writes one folder, ``v=<batch id>``, with
the changed rows of the last few micro-batches: of the nth one alone when n is odd, else of as
many as the largest power of two that divides n.  So a row is written again at most as often as
n can be halved, and the whole table lies in that number of folders at most; where several hold a
key, the newest one counts.  A repeated micro-batch rewrites its own folder, and a crash
mid-write leaves the table as it was.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def filesystem(spark: SparkSession, path: str):
    """The Hadoop path object and file system behind ``path``."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def newest_batch(spark: SparkSession, root: str) -> int:
    """The last micro-batch that was written in full below ``root``; -1 before the first."""
    p, fs = filesystem(spark, root)
    found = [int(status.getPath().getName()[2:]) for status in (fs.listStatus(p) if fs.exists(p) else [])
             if status.getPath().getName().startswith("v=")]
    return next((b for b in sorted(found, reverse=True)
                 if fs.exists(filesystem(spark, f"{root}/v={b}/_SUCCESS")[0])), -1)


def folders(batch_id: int) -> Iterator[int]:
    """The micro-batches whose folders make up the table after ``batch_id``, newest first."""
    n = batch_id + 1
    while n > 0:
        yield n - 1
        n &= n - 1


def _newest_rows(spark: SparkSession, root: str, schema, key: str, batches: list[int]) -> DataFrame:
    """For each key, its rows in the newest of these folders that has any."""
    parts = [spark.read.schema(schema).parquet(f"{root}/v={b}").withColumn("_batch", F.lit(b))
             for b in batches]
    if not parts:
        return spark.createDataFrame([], schema)
    rows = reduce(DataFrame.unionByName, parts)
    if len(parts) > 1:
        newest = F.max("_batch").over(Window.partitionBy(key))
        rows = rows.withColumn("_newest", newest).where("_batch = _newest").drop("_newest")
    return rows.drop("_batch")


def read_table_at(spark: SparkSession, root: str, schema, key: str, batch_id: int) -> DataFrame:
    """The table as it was after ``batch_id``; empty for -1."""
    return _newest_rows(spark, root, schema, key, list(folders(batch_id)))


def read_latest(spark: SparkSession, root: str, schema, key: str) -> DataFrame:
    """The table after the last complete micro-batch, or an empty frame."""
    return read_table_at(spark, root, schema, key, newest_batch(spark, root))


def upsert(spark: SparkSession, root: str, batch_id: int, changed: DataFrame, key: str) -> None:
    """Replace all rows of the keys in ``changed``, which holds each such key's new rows."""
    earlier = [b for b in folders(batch_id - 1) if b not in set(folders(batch_id))]
    if earlier:
        older = _newest_rows(spark, root, changed.schema, key, earlier)
        changed = older.join(changed.select(key).distinct(), key, "left_anti").unionByName(changed)
    changed.write.mode("overwrite").parquet(f"{root}/v={batch_id}")
