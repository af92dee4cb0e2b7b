"""Continuous ingest of the reading feed, and its per-bucket tally.

The feed is a folder of Parquet files with ``seq, ts, body``, landing in
``seq`` order.  Every micro-batch reloads the registry, judges its messages
exactly as the batch job does and numbers the accepted ones after all
readings accepted by earlier micro-batches.  Outputs are written per batch id,
so a micro-batch repeated after a failure replaces its own rows:

* ``results/batch_id=N``   every message with its verdict and ``log_id``
* ``readings/ts_date=D/batch_id=N``   accepted readings, partitioned by date
* ``quarantine/batch_id=N``   rejected messages with body and error
* ``accepted/batch_id=N``   the running total of accepted readings through
  batch N; written last, it commits the batch, and the next batch reads only
  this one file to continue the numbering
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thermograph import schemas
from thermograph.functions import rules
from thermograph.operators import ingest as ops
from thermograph.session import cut_lineage
from thermograph.sources.tables import read_table
from thermograph.streaming import tables

SUMMARY_SCHEMA = "bucket_start timestamp, accepted long, rejected long"


def feed(spark: SparkSession, path: str, schema=schemas.READING_PAYLOADS,
         files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files landing in ``path`` with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.parquet(path)


def dealt_out(batch: DataFrame) -> DataFrame:
    """The messages spread over all cores, however few files they came in.

    A file is often read by a single task, and judging a message takes far longer than moving it.
    """
    return batch.repartition("seq")


def _accepted_before(spark: SparkSession, out_dir: str, batch_id: int) -> int:
    """Readings accepted before ``batch_id``; micro-batches are numbered from 0 without gaps."""
    if batch_id == 0:
        return 0
    return spark.read.parquet(f"{out_dir}/accepted/batch_id={batch_id - 1}").first()["through"]


def ingest_batch(spark: SparkSession, batch: DataFrame, batch_id: int, registry_path: str,
                 out_dir: str, base_log_id: int = 0) -> None:
    """Judge, number and store one micro-batch of the feed (idempotent per batch id)."""
    registry = read_table(spark, registry_path, schemas.EQUIPMENT)
    base = base_log_id + _accepted_before(spark, out_dir, batch_id)
    rows = ops.ingest_readings(dealt_out(batch), registry, base, keep_body=True).persist()
    try:
        rows.drop("body").write.mode("overwrite").parquet(f"{out_dir}/results/batch_id={batch_id}")
        accepted = rows.where(F.col("error").isNull())
        (accepted.select("log_id", "equipment_id", "current_temp", "ts",
                         rules.utc_day("ts").alias("ts_date"),
                         F.lit(batch_id).alias("batch_id"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("ts_date", "batch_id").parquet(f"{out_dir}/readings"))
        (rows.where(F.col("error").isNotNull()).select("seq", "ts", "body", "error")
         .write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch_id={batch_id}"))
        count = accepted.count()
        through = base - base_log_id + count
        (spark.createDataFrame([(count, through)], "accepted long, through long")
         .write.mode("overwrite").parquet(f"{out_dir}/accepted/batch_id={batch_id}"))
    finally:
        rows.unpersist()


def start_ingest(spark: SparkSession, feed_path: str, registry_path: str, out_dir: str,
                 checkpoint: str, base_log_id: int = 0, files_per_batch: int | None = None,
                 trigger: dict | None = None) -> StreamingQuery:
    """Start continuous ingest; ``trigger`` as for ``DataStreamWriter.trigger``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(spark, batch, batch_id, registry_path, out_dir, base_log_id)
    writer = (feed(spark, feed_path, files_per_batch=files_per_batch).writeStream
              .foreachBatch(handle).option("checkpointLocation", checkpoint))
    writer = writer.trigger(**(trigger or {"processingTime": "3 seconds"}))
    return writer.start()


def ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every message judged so far: ``seq, log_id, equipment_id, current_temp, ts, error``."""
    return spark.read.parquet(f"{out_dir}/results").select(
        "seq", "log_id", "equipment_id", "current_temp", "ts", "error")


def start_summary(spark: SparkSession, feed_path: str, registry_path: str, out_dir: str,
                  checkpoint: str, width_seconds: int = ops.SUMMARY_WIDTH_SECONDS,
                  files_per_batch: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Accepted and rejected messages per arrival bucket, kept in a keyed table.

    Each micro-batch adds its counts to the stored ones of the buckets it touches, however old
    those are, so the stream itself carries no state.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        registry = read_table(spark, registry_path, schemas.EQUIPMENT)
        new = cut_lineage(ops.ingest_summary(ops.route_readings(dealt_out(batch), registry), width_seconds))
        stored = tables.read_table_at(spark, out_dir, SUMMARY_SCHEMA, "bucket_start", batch_id - 1)
        total = (stored.join(new, "bucket_start", "left_semi").unionByName(new).groupBy("bucket_start")
                 .agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected")))
        tables.upsert(spark, out_dir, batch_id, total, "bucket_start")
    writer = (feed(spark, feed_path, files_per_batch=files_per_batch).writeStream
              .foreachBatch(handle).option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or {"processingTime": "3 seconds"})).start()
