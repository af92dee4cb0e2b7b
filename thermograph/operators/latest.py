"""Newest readings per machine: last time, latest rows, top-n history and trends.

None of these partitions a window by machine over all of its readings:

* the newest time is a plain ``max`` aggregate, combined map-side;
* the latest rows are found by joining on ``(machine, newest time)``, which
  spreads a busy machine's rows over many partitions;
* top-n uses a ranking window with a limit, which Spark plans as a partial
  group limit before the shuffle, so each map task ships at most ``n`` rows
  per machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermograph.functions import rules
from thermograph.operators.readings import READING_COLUMNS

TREND_POINTS = 20
HISTORY_DEPTH = 100


def timed(telemetry: DataFrame) -> DataFrame:
    return telemetry.select(*READING_COLUMNS).where(F.col("ts").isNotNull())


def last_seen(telemetry: DataFrame) -> DataFrame:
    """Newest reading time per machine, registered or not; null times ignored."""
    return timed(telemetry).groupBy("equipment_id").agg(F.max("ts").alias("last_ts"))


def latest_per_equipment(telemetry: DataFrame) -> DataFrame:
    """All distinct readings at each machine's newest time; ties are kept."""
    readings = timed(telemetry)
    newest = readings.groupBy("equipment_id").agg(F.max("ts").alias("_last_ts"))
    hit = readings.join(newest, (readings["equipment_id"] == newest["equipment_id"])
                        & (readings["ts"] == newest["_last_ts"]), "left_semi")
    return hit.dropDuplicates(["log_id"])


def _ranked(telemetry: DataFrame, n: int) -> DataFrame:
    # dense_rank gives identical copies of a log_id the same rank, so the
    # limit keeps n distinct readings; copies are removed after the limit.
    w = Window.partitionBy("equipment_id").orderBy(F.col("ts").desc(), F.col("log_id").desc())
    return (timed(telemetry)
            .withColumn("rank", F.dense_rank().over(w))
            .where(F.col("rank") <= F.lit(n)))


def recent_history(telemetry: DataFrame, n: int = HISTORY_DEPTH) -> DataFrame:
    """Each machine's newest ``n`` readings, ranked 1 (newest) to ``n``."""
    return (_ranked(telemetry, n)
            .dropDuplicates(["equipment_id", "rank"])
            .select("equipment_id", F.col("rank").cast("int").alias("rank"),
                    "log_id", "current_temp", "ts"))


def newest_points(telemetry: DataFrame, n: int) -> DataFrame:
    """Per machine: ``points``, its newest ``n`` readings oldest first, as structs."""
    return (_ranked(telemetry, n)
            .groupBy("equipment_id")
            .agg(F.array_sort(F.array_distinct(F.collect_list(
                F.struct("ts", "log_id", "current_temp")))).alias("points")))


def trend_series(telemetry: DataFrame, n: int = TREND_POINTS) -> DataFrame:
    """Each machine's newest ``n`` readings as parallel arrays, oldest first."""
    return newest_points(telemetry, n).select(
        "equipment_id",
        F.transform("points", lambda p: p["current_temp"]).alias("temps"),
        F.transform("points", lambda p: rules.iso_seconds(p["ts"])).alias("timestamps"))


def latest_rows(telemetry: DataFrame, equipment: DataFrame, *columns: str) -> DataFrame:
    """Every registered machine with each reading at its newest time.

    A machine without readings keeps one row with null ``current_temp`` and
    ``ts``; ties on the newest time give several rows.  ``columns`` are the
    registry columns to carry.
    """
    latest = latest_per_equipment(telemetry.join(
        equipment.select("equipment_id"), "equipment_id", "left_semi"))
    reg = equipment.select("equipment_id", *columns)
    return reg.join(latest.select("equipment_id", "log_id", "current_temp", "ts"),
                    "equipment_id", "left")


def latest_readings(telemetry: DataFrame, equipment: DataFrame) -> DataFrame:
    """The latest-readings view: machine, threshold, newest reading(s) and thermal band."""
    rows = latest_rows(telemetry, equipment, "name", "max_temp_threshold")
    return rows.select("equipment_id", "name", "max_temp_threshold", "current_temp", "ts",
                       rules.thermal_status().alias("status"))


def health_score(equipment: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Health score and band per machine from its overheat count and its last reading."""
    last = (timed(telemetry).groupBy("equipment_id")
            .agg(F.max_by("current_temp", F.struct("ts", "log_id")).alias("last_temp")))
    rows = equipment.select("equipment_id", "overheat_count", "max_temp_threshold").join(
        last, "equipment_id", "left")
    score = rules.health_score(hot=rules.above("last_temp", "max_temp_threshold"))
    return rows.select("equipment_id", "last_temp", score.alias("health_score")).withColumn(
        "health_status", rules.health_status())


def overheat_counts(equipment: DataFrame, telemetry: DataFrame, episodes: DataFrame, since=None) -> DataFrame:
    """The registry's overheat counts raised by the breach episodes, and the health that follows.

    ``episodes`` are runs of readings above the threshold.  With ``since`` only
    those that began then or later count, so that a run isn't counted twice.
    """
    if since is not None:
        episodes = episodes.where(F.col("start_ts") >= F.lit(since).cast("timestamp"))
    events = episodes.groupBy("equipment_id").agg(F.count(F.lit(1)).alias("new_events"))
    raised = equipment.join(events, "equipment_id", "left").withColumn(
        "new_events", F.coalesce("new_events", F.lit(0))).withColumn(
        "overheat_count", (F.coalesce("overheat_count", F.lit(0)) + F.col("new_events")).cast("int"))
    health = health_score(raised, telemetry).drop("last_temp")
    return raised.select("equipment_id", "new_events", "overheat_count").join(health, "equipment_id")
