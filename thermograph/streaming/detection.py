"""Rapid-heating detection and throttled alerts over the reading stream.

The readings table is streamed in ``log_id`` (arrival) order.  A reading is *late*
when an earlier-arriving reading of the same machine has a later time, or when a
micro-batch before its own held a higher ``log_id`` of that machine; late readings
are reported but change neither state nor alerts.  On-time readings are compared
with the previous on-time reading exactly like the batch rule, so on in-order input
the stream equals the batch answer however it is cut into micro-batches.

The previous on-time reading is the one with the greatest ``(ts, log_id)`` of all
that arrived before.  A greatest value can be put together from parts, so a machine's
readings are cut into blocks of ``log_id`` that are judged side by side.

Below the checkpoint lie ``machines``, a keyed table with a row per machine that never
expires, and ``ids``, every ``log_id`` seen, which tells repeated copies from readings
that merely land late.  Only readings numbered below the highest ``log_id`` seen are
looked up there, in the row groups that overlap them.  There is no watermark, as Spark
would drop the readings behind it; a machine may lag any time behind the others or fall
silent for as long as it likes.  Each micro-batch writes its results to its own folder,
``batch_id=N``, which a repeated one replaces.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thermograph import schemas
from thermograph.functions import rules
from thermograph.operators import alerts as alerting
from thermograph.operators.readings import PREVIOUS_MAX_AGE_SECONDS, RAPID_RISE, READING_COLUMNS
from thermograph.session import cut_lineage, gather
from thermograph.sources.tables import read_table
from thermograph.streaming import tables
from thermograph.streaming.ingest import feed

# Files read per micro-batch unless given, so that a backlog isn't one huge batch.
FILES_PER_BATCH = 64
# A block holds 2 ** 24 values of log_id; one task judges a machine's readings in it.
BLOCK_BITS = 24

KEY = "equipment_id"
MACHINES_SCHEMA = ("equipment_id long, last struct<ts:timestamp,log_id:long,current_temp:double>, "
                   "max_log_id long, alerted struct<ts:timestamp,log_id:long>")
RAPID_SCHEMA = ("log_id long, equipment_id long, ts timestamp, current_temp double, "
                "late boolean, previous_temp double, change double, rapid_heating boolean")
ALERT_SCHEMA = ("log_id long, equipment_id long, ts timestamp, alert_type string, "
                "current_temp double, max_temp_threshold double")


def readings_stream(spark: SparkSession, telemetry_path: str, files_per_batch: int | None = FILES_PER_BATCH
                    ) -> DataFrame:
    return feed(spark, telemetry_path, schemas.TELEMETRY, files_per_batch).where(
        F.col("ts").isNotNull())


def _arrivals(spark: SparkSession, readings: DataFrame, known: DataFrame, ids_path: str, batch_id: int
              ) -> DataFrame:
    """Readings that no earlier micro-batch held, and whether one with a higher number came before (``overtaken``)."""
    in_order = readings.withColumn("overtaken", F.lit(False))
    newest = known.agg(F.max("max_log_id")).first()[0]
    if newest is None:
        return in_order
    behind = readings.where(F.col("log_id") <= newest)
    lowest = behind.agg(F.min("log_id")).first()[0]
    if lowest is None:
        return in_order
    seen = spark.read.parquet(ids_path).where(
        (F.col("batch_id") < batch_id) & F.col("log_id").between(lowest, newest)).select("log_id")
    behind = behind.join(seen, "log_id", "left_anti").join(known.select(KEY, "max_log_id"), KEY, "left").select(
        *READING_COLUMNS, F.coalesce(F.col("log_id") < F.col("max_log_id"), F.lit(False)).alias("overtaken"))
    return in_order.where(F.col("log_id") > newest).unionByName(behind)


def _judge(arrivals: DataFrame, known: DataFrame, max_age_seconds: int, rise: float,
           equipment: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Every reading with its verdict, and what to keep of each machine that sent any.

    With ``equipment``, only readings of its machines are returned, with their threshold.
    """
    keys = [KEY, "block"]
    placed = arrivals.withColumn("block", F.shiftright("log_id", BLOCK_BITS))
    on_time = F.when(~F.col("overtaken"), F.struct("ts", "log_id", "current_temp"))
    blocks = cut_lineage(gather(
        placed.groupBy(*keys).agg(F.max(on_time).alias("last"), F.max("log_id").alias("max_log_id"))))

    # What was known before the micro-batch has no block, which sorts first.
    earlier = Window.partitionBy(KEY).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = (blocks.select(*keys, "last").unionByName(known.select(KEY, F.lit(None).cast("long").alias("block"), "last"))
               .select(*keys, F.max("last").over(earlier).alias("carried")).where("block IS NOT NULL"))
    if equipment is not None:
        carried = carried.join(equipment.select(KEY, "max_temp_threshold"), KEY)
    arrived = Window.partitionBy(*keys).orderBy("log_id")
    rows = (placed.withColumn("copy", F.lag("log_id").over(arrived).eqNullSafe(F.col("log_id")))
            .withColumn("inside", F.max(on_time).over(arrived.rowsBetween(Window.unboundedPreceding, -1)))
            .where("NOT copy").join(carried, keys)
            .withColumn("previous", F.greatest("inside", "carried"))
            .withColumn("late", F.col("overtaken") | F.coalesce(F.col("ts") < F.col("previous.ts"), F.lit(False))))
    age = F.unix_micros("ts") - F.unix_micros("previous.ts")
    rows = rows.withColumn("previous_temp", F.when(~F.col("late") & (age < max_age_seconds * 1_000_000),
                                                   F.col("previous.current_temp")))
    change = F.col("current_temp") - F.col("previous_temp")
    rows = (rows.withColumn("change", F.when(~F.col("late"), F.coalesce(change, F.lit(0.0))))
            .withColumn("rapid_heating", F.coalesce(rules.above(change, F.lit(rise)), F.lit(False))))

    before = known.select(KEY, F.col("last").alias("old_last"), F.col("max_log_id").alias("old_max"), "alerted")
    machines = (blocks.groupBy(KEY).agg(F.max("last").alias("last"), F.max("max_log_id").alias("max_log_id"))
                .join(before, KEY, "left")
                .select(KEY, F.greatest("last", "old_last").alias("last"),
                        F.greatest("max_log_id", "old_max").alias("max_log_id"), "alerted"))
    return rows, machines


def _throttled(spark: SparkSession, rows: DataFrame, known: DataFrame, cooldown_minutes: int) -> DataFrame:
    """Alerts among on-time ``rows``; each machine's last one before them counts as its first candidate."""
    found = alerting.candidates(rows.where("NOT late").select(
        *READING_COLUMNS, "max_temp_threshold", "rapid_heating", F.round("change", 2).alias("rate_of_change"),
        rules.above("current_temp", "max_temp_threshold").alias("critical_temp")))
    nothing = [F.lit(None).cast(kind).alias(name) for name, kind in (
        ("alert_type", "string"), ("current_temp", "double"), ("max_temp_threshold", "double"),
        ("rate_of_change", "double"))]
    last = known.where("alerted IS NOT NULL").join(found.select(KEY).distinct(), KEY, "left_semi").select(
        KEY, F.struct("alerted.ts", "alerted.log_id", *nothing).alias("c"))
    return alerting.throttle(spark, found.unionByName(last), cooldown_minutes).where("alert_type IS NOT NULL")


def _start(spark: SparkSession, telemetry_path: str, checkpoint: str, files_per_batch: int | None,
           trigger: dict | None, detect: Callable[[DataFrame, DataFrame, int], DataFrame]) -> StreamingQuery:
    """Run ``detect`` on each micro-batch's new readings; it writes results and returns what to keep of the machines."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        readings = batch.select(*READING_COLUMNS)
        known = tables.read_table_at(spark, f"{checkpoint}/machines", MACHINES_SCHEMA, KEY, batch_id - 1)
        machines = detect(_arrivals(spark, readings, known, f"{checkpoint}/ids", batch_id), known, batch_id)
        readings.select("log_id").write.mode("overwrite").parquet(f"{checkpoint}/ids/batch_id={batch_id}")
        tables.upsert(spark, f"{checkpoint}/machines", batch_id, machines, KEY)
    return (readings_stream(spark, telemetry_path, files_per_batch).writeStream
            .foreachBatch(handle).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "3 seconds"})).start())


def start_rapid_heating(spark: SparkSession, telemetry_path: str, out_dir: str, checkpoint: str,
                        files_per_batch: int | None = FILES_PER_BATCH, trigger: dict | None = None,
                        max_age_seconds: int = PREVIOUS_MAX_AGE_SECONDS, rise: float = RAPID_RISE
                        ) -> StreamingQuery:
    """Per reading: late flag, previous on-time reading under a minute old, change and flag."""
    def detect(arrivals: DataFrame, known: DataFrame, batch_id: int) -> DataFrame:
        rows, machines = _judge(arrivals, known, max_age_seconds, rise)
        rows.select("log_id", "equipment_id", "ts", "current_temp", "late", "previous_temp", "change",
                    "rapid_heating").write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")
        return machines
    return _start(spark, telemetry_path, checkpoint, files_per_batch, trigger, detect)


def start_alerts(spark: SparkSession, telemetry_path: str, registry_path: str, outbox_dir: str,
                 checkpoint: str, files_per_batch: int | None = FILES_PER_BATCH, trigger: dict | None = None,
                 cooldown_minutes: int = alerting.COOLDOWN_MINUTES, max_age_seconds: int = PREVIOUS_MAX_AGE_SECONDS,
                 rise: float = RAPID_RISE) -> StreamingQuery:
    """Throttled alerts of registered machines to the outbox folder; the cooldown survives batches and restarts.

    The registry is read when the query starts.
    """
    equipment = read_table(spark, registry_path, schemas.EQUIPMENT)

    def detect(arrivals: DataFrame, known: DataFrame, batch_id: int) -> DataFrame:
        rows, machines = _judge(arrivals, known, max_age_seconds, rise, equipment)
        alerts = cut_lineage(_throttled(spark, rows, known, cooldown_minutes).select(
            "log_id", "equipment_id", "ts", "alert_type", "current_temp", "max_temp_threshold"))
        alerts.write.mode("overwrite").parquet(f"{outbox_dir}/batch_id={batch_id}")
        newest = alerts.groupBy(KEY).agg(F.max(F.struct("ts", "log_id")).alias("newest"))
        return machines.join(newest, KEY, "left").select(
            KEY, "last", "max_log_id", F.coalesce("newest", "alerted").alias("alerted"))
    return _start(spark, telemetry_path, checkpoint, files_per_batch, trigger, detect)
