"""Per-machine profiles of the reading history: silent stretches and daily summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermograph.functions import rules
from thermograph.operators.readings import READING_COLUMNS, dedupe_telemetry, registered
from thermograph.operators.sequence import DEFAULT_BUCKET_SECONDS, with_previous

# A machine that sends nothing for this long is reported as silent.
GAP_MINUTES = 30


def reporting_gaps(telemetry: DataFrame, gap_minutes: int = GAP_MINUTES,
                   bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Stretches of at least ``gap_minutes`` between consecutive readings of a machine.

    One row per reading that follows such a stretch: the machine, the readings
    before and after, both times and the length in seconds.  Consecutive means
    adjacent in ``(ts, log_id)`` order among distinct timed readings; a silent
    stretch before a machine's first reading is not reported.
    """
    seq = with_previous(telemetry.select(*READING_COLUMNS), bucket_seconds)
    seconds = F.unix_seconds("ts") - F.unix_seconds("prev_ts")
    return (seq.where(F.col("prev_ts").isNotNull() & (seconds >= F.lit(gap_minutes * 60)))
            .select("equipment_id", F.col("prev_log_id").alias("before_log_id"),
                    F.col("prev_ts").alias("gap_start"), F.col("log_id").alias("after_log_id"),
                    F.col("ts").alias("gap_end"), seconds.cast("bigint").alias("gap_seconds")))


def daily_profile(telemetry: DataFrame, equipment: DataFrame) -> DataFrame:
    """Per registered machine and UTC day: reading count, minimum, maximum, mean, hot readings.

    Every aggregate here merges map-side, so a busy machine's day is combined
    in parts before the shuffle.  ``above_threshold`` counts readings strictly
    above the machine's threshold; ``warm`` those in the warning band.
    """
    rows = registered(dedupe_telemetry(telemetry).where(F.col("ts").isNotNull()), equipment,
                      "max_temp_threshold")
    status = rules.thermal_status()
    return (rows.groupBy("equipment_id", rules.utc_day("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.min("current_temp").alias("min_temp"),
                 F.max("current_temp").alias("max_temp"),
                 F.avg("current_temp").alias("mean_temp"),
                 F.count_if(status == F.lit(rules.ALERT)).alias("above_threshold"),
                 F.count_if(status == F.lit(rules.WARNING)).alias("warm")))


def breach_episodes(telemetry: DataFrame, equipment: DataFrame,
                    bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Maximal runs of consecutive readings strictly above the machine's threshold.

    One row per run of a registered machine: first and last reading, their
    times, the peak temperature, the number of readings and the length in
    seconds.  Consecutive means adjacent in ``(ts, log_id)`` order among
    distinct timed readings.

    A run id is the number of run starts up to a reading.  Starts are counted
    inside each (machine, hour) partition, and the starts of earlier hours are
    added from a running total over one row per (machine, hour), so no window
    spans a machine's whole history; the runs are then summed up with partial
    aggregates.
    """
    rows = registered(telemetry.select(*READING_COLUMNS), equipment, "max_temp_threshold")
    seq = with_previous(rows, bucket_seconds)
    hot = rules.above("current_temp", "max_temp_threshold")
    start = hot & ~F.coalesce(rules.above("prev_temp", "max_temp_threshold"), F.lit(False))
    keyed = (seq.withColumn("_bucket", F.floor(F.unix_seconds("ts") / F.lit(bucket_seconds)))
             .withColumn("_start", start.cast("long")).withColumn("_hot", hot))
    w = (Window.partitionBy("equipment_id", "_bucket").orderBy("ts", "log_id")
         .rowsBetween(Window.unboundedPreceding, 0))
    per_bucket = keyed.groupBy("equipment_id", "_bucket").agg(F.sum("_start").alias("_n"))
    before = per_bucket.select(
        "equipment_id", "_bucket",
        F.coalesce(F.sum("_n").over(Window.partitionBy("equipment_id").orderBy("_bucket")
                                    .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_before"))
    runs = (keyed.withColumn("_local", F.sum("_start").over(w))
            .join(before, ["equipment_id", "_bucket"])
            .where("_hot")
            .withColumn("run", F.col("_before") + F.col("_local")))
    first = F.struct("ts", "log_id")
    return (runs.groupBy("equipment_id", "run")
            .agg(F.min(first).alias("_first"), F.max(first).alias("_last"),
                 F.max("current_temp").alias("peak_temp"), F.count(F.lit(1)).alias("readings"))
            .select("equipment_id",
                    F.col("_first.log_id").alias("first_log_id"),
                    F.col("_first.ts").alias("start_ts"),
                    F.col("_last.log_id").alias("last_log_id"),
                    F.col("_last.ts").alias("end_ts"), "peak_temp", "readings",
                    (F.unix_seconds("_last.ts") - F.unix_seconds("_first.ts")).cast("bigint")
                    .alias("duration_seconds")))
