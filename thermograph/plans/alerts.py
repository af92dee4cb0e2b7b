"""Alert jobs: throttled alerts, the outbox, daily counts and a day-by-day backfill."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermograph.functions import rules
from thermograph.operators import alerts as ops
from thermograph.operators.readings import READING_COLUMNS, registered
from thermograph.operators.registry_history import replay
from thermograph.operators.sequence import with_previous
from thermograph.plans import sinks
from thermograph.session import cut_lineage, scratch_path
from thermograph.sources.tables import load


def throttle_alerts(spark: SparkSession, data_dir: str,
                    cooldown_minutes: int = ops.COOLDOWN_MINUTES) -> DataFrame:
    return ops.throttle_alerts(spark, load(spark, data_dir, "telemetry"),
                               load(spark, data_dir, "equipment"), cooldown_minutes)


def alert_outbox(spark: SparkSession, data_dir: str, recipients: str = ops.DEFAULT_RECIPIENTS,
                 outbox_path: str | None = None) -> DataFrame:
    """Build the outbox and store it keyed by ``log_id``; returns the stored messages.

    A rerun against the same ``outbox_path`` adds no second message for an
    alert already there.
    """
    equipment = load(spark, data_dir, "equipment")
    alerts = ops.throttle_alerts(spark, load(spark, data_dir, "telemetry"), equipment)
    messages = ops.alert_outbox(alerts, equipment, recipients)
    path = outbox_path or scratch_path(spark, "alert-outbox")
    sinks.append_new(spark, messages, path, ["log_id"])
    return spark.read.parquet(path)


def alert_digest(spark: SparkSession, data_dir: str, recipients: str = ops.DEFAULT_RECIPIENTS,
                 digest_path: str | None = None) -> DataFrame:
    """Build the daily messages and store them by recipient and day; returns the stored ones.

    A rerun against the same ``digest_path`` adds no second message for a day.
    """
    messages = ops.alert_digest(throttle_alerts(spark, data_dir), load(spark, data_dir, "equipment"), recipients)
    path = digest_path or scratch_path(spark, "alert-digest")
    sinks.append_new(spark, messages, path, ["recipient", "day"])
    return spark.read.parquet(path)


def replay_alerts(spark: SparkSession, data_dir: str, cooldown_minutes: int = ops.COOLDOWN_MINUTES) -> DataFrame:
    """Alerts by the registry as it stood at each reading, from its history of requests."""
    history = replay(*(load(spark, data_dir, name) for name in (
        "registrations", "equipment_patches", "removals", "equipment")))
    return ops.replay_alerts(spark, load(spark, data_dir, "telemetry"), history.versions, cooldown_minutes)


def alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.alert_counts(throttle_alerts(spark, data_dir))


# ---- day-by-day backfill -------------------------------------------------

_STATE_COLS = ["equipment_id", "last_log_id", "last_temp", "last_ts", "last_alert"]


def _day_bounds(day: dt.date):
    start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    return start, start + dt.timedelta(days=1)


def backfill_day(telemetry: DataFrame, equipment: DataFrame, day: dt.date,
                 state: DataFrame | None, cooldown_minutes: int = ops.COOLDOWN_MINUTES):
    """Alerts of one UTC day and the machine state after it.

    ``state`` holds per machine the last reading before the day (for the
    rapid-heating look-back across midnight) and the last alert emitted before
    it (for the cooldown).  Returns ``(alerts, new_state)``.
    """
    start, end = _day_bounds(day)
    # A time-range predicate, so Parquet statistics skip other days' row groups.
    todays = telemetry.where((F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(end)))
    readings = registered(todays.select(*READING_COLUMNS), equipment, "max_temp_threshold")
    readings = readings.withColumn("_carried", F.lit(False))
    if state is not None:
        carried = (state.where(F.col("last_ts").isNotNull())
                   .select(F.col("last_log_id").alias("log_id"), "equipment_id",
                           F.col("last_temp").alias("current_temp"), F.col("last_ts").alias("ts"))
                   .join(equipment.select("equipment_id", "max_temp_threshold"), "equipment_id")
                   .withColumn("_carried", F.lit(True)))
        readings = readings.unionByName(carried)
    seq = with_previous(readings).where(~F.col("_carried"))
    fresh = ((F.unix_micros("ts") - F.unix_micros("prev_ts"))
             < F.lit(ops.PREVIOUS_MAX_AGE_SECONDS * 1_000_000))
    prev = F.when(fresh, F.col("prev_temp"))
    change = F.col("current_temp") - prev
    detected = seq.select(
        *READING_COLUMNS, "max_temp_threshold",
        (F.col("current_temp") > F.col("max_temp_threshold")).alias("critical_temp"),
        (prev.isNotNull() & (change > F.lit(ops.RAPID_RISE))).alias("rapid_heating"),
        F.coalesce(F.round(change, 2), F.lit(0.0)).alias("rate_of_change"))
    groups = ops.day_groups(ops.candidates(detected))
    if state is not None:
        groups = groups.join(state.select("equipment_id", F.col("last_alert").alias("seed")),
                             "equipment_id", "left")
    else:
        groups = groups.withColumn("seed", F.lit(None).cast("timestamp"))
    # Stored once: both the day's alerts and the new state are read from it.
    folded = cut_lineage(groups.withColumn(
        "out", ops.fold(F.col("cands"), F.col("seed"), cooldown_minutes)).drop("cands"))
    alerts = (folded.select("equipment_id", F.explode("out").alias("a"))
              .select(F.col("a.log_id").alias("log_id"), "equipment_id",
                      F.col("a.ts").alias("ts"), F.col("a.alert_type").alias("alert_type"),
                      F.col("a.current_temp").alias("current_temp"),
                      F.col("a.max_temp_threshold").alias("max_temp_threshold"),
                      F.col("a.rate_of_change").alias("rate_of_change")))
    day_last = (todays.where(F.col("ts").isNotNull()).groupBy("equipment_id")
                .agg(F.max_by(F.struct("log_id", "current_temp", "ts"),
                              F.struct("ts", "log_id")).alias("r")))
    day_alert = folded.select("equipment_id",
                              F.try_element_at("out", F.lit(-1))["ts"].alias("day_alert"))
    new = (day_last.join(day_alert, "equipment_id", "full")
           .select("equipment_id", F.col("r.log_id").alias("last_log_id"),
                   F.col("r.current_temp").alias("last_temp"), F.col("r.ts").alias("last_ts"),
                   "day_alert"))
    if state is None:
        new_state = new.select(*_STATE_COLS[:4], F.col("day_alert").alias("last_alert"))
    else:
        merged = state.join(new, "equipment_id", "full")
        new_state = merged.select(
            "equipment_id",
            F.coalesce(new["last_log_id"], state["last_log_id"]).alias("last_log_id"),
            F.coalesce(new["last_temp"], state["last_temp"]).alias("last_temp"),
            F.coalesce(new["last_ts"], state["last_ts"]).alias("last_ts"),
            F.coalesce(F.col("day_alert"), state["last_alert"]).alias("last_alert"))
    return alerts, new_state


def run_backfill(spark: SparkSession, telemetry: DataFrame, equipment: DataFrame,
                 first_day: dt.date, last_day: dt.date, work_dir: str,
                 cooldown_minutes: int = ops.COOLDOWN_MINUTES) -> DataFrame:
    """Process one UTC day per run from ``first_day`` to ``last_day``, resumable.

    After each day the alerts go to ``work_dir/alerts/day=...`` and the machine
    state to ``work_dir/state/day=...``; a rerun resumes after the newest day
    whose state is complete.  Days before ``first_day`` are replayed only to
    build the state (their alerts are not returned), so the result equals the
    whole-history answer restricted to the requested dates.
    """
    span = telemetry.where(F.col("ts").isNotNull()).agg(
        F.min(rules.utc_day("ts")).alias("lo")).first()
    history_start = span["lo"] if span["lo"] is not None else first_day
    day = min(history_start, first_day)
    state = None
    while day <= last_day:
        state_path = f"{work_dir}/state/day={day.isoformat()}"
        alerts_path = f"{work_dir}/alerts/day={day.isoformat()}"
        if sinks.path_exists(spark, state_path + "/_SUCCESS"):
            state = spark.read.parquet(state_path)
        else:
            alerts, new_state = backfill_day(telemetry, equipment, day, state, cooldown_minutes)
            alerts.write.mode("overwrite").parquet(alerts_path)
            new_state.write.mode("overwrite").parquet(state_path)
            state = spark.read.parquet(state_path)
        day += dt.timedelta(days=1)
    out = spark.read.parquet(f"{work_dir}/alerts")
    lo, hi = _day_bounds(first_day)[0], _day_bounds(last_day)[1]
    return out.where((F.col("ts") >= F.lit(lo)) & (F.col("ts") < F.lit(hi))).select(
        *ops.ALERT_COLUMNS)


def alert_backfill(spark: SparkSession, data_dir: str, first_day: dt.date | None = None,
                   last_day: dt.date | None = None, work_dir: str | None = None) -> DataFrame:
    """Throttled alerts recomputed one day at a time; dates default to the whole span."""
    telemetry = load(spark, data_dir, "telemetry")
    equipment = load(spark, data_dir, "equipment")
    if first_day is None or last_day is None:
        span = telemetry.where(F.col("ts").isNotNull()).agg(
            F.min(rules.utc_day("ts")).alias("lo"), F.max(rules.utc_day("ts")).alias("hi")).first()
        first_day = first_day or span["lo"]
        last_day = last_day or span["hi"]
    return run_backfill(spark, telemetry, equipment, first_day, last_day,
                        work_dir or scratch_path(spark, "alert-backfill"))


# ---- reference SQL (DuckDB dialect, tables registered as views by name) ----
# The cooldown as links: each candidate points at the first candidate at least
# 15 minutes later; alerts are the chain followed from each machine's first.

THROTTLE_ALERTS_SQL = """
WITH RECURSIVE
readings AS (
  SELECT DISTINCT t.log_id, t.equipment_id, t.current_temp, t.ts, e.max_temp_threshold
  FROM telemetry t JOIN equipment e USING (equipment_id) WHERE t.ts IS NOT NULL),
sequenced AS (
  SELECT *, lag(current_temp) OVER w AS p_temp, lag(ts) OVER w AS p_ts
  FROM readings WINDOW w AS (PARTITION BY equipment_id ORDER BY ts, log_id)),
flagged AS (
  SELECT *, CASE WHEN ts - p_ts < INTERVAL 60 SECOND THEN p_temp END AS prev FROM sequenced),
cand AS (
  SELECT log_id, equipment_id, ts, current_temp, max_temp_threshold,
         CASE WHEN current_temp > max_temp_threshold THEN 'CRITICAL' ELSE 'RAPID_HEATING' END
           AS alert_type,
         coalesce(CAST(round(CAST(CAST(current_temp - prev AS VARCHAR) AS DECIMAL(38, 12)), 2)
                       AS DOUBLE), 0.0) AS rate_of_change,
         row_number() OVER (PARTITION BY equipment_id ORDER BY ts, log_id) AS k
  FROM flagged
  WHERE current_temp > max_temp_threshold OR coalesce(current_temp - prev > 10.0, false)),
links AS (
  SELECT a.equipment_id, a.k,
         (SELECT min(b.k) FROM cand b
          WHERE b.equipment_id = a.equipment_id AND b.ts >= a.ts + INTERVAL 15 MINUTE) AS next_k
  FROM cand a),
chain(equipment_id, k) AS (
  SELECT equipment_id, 1 FROM cand WHERE k = 1
  UNION ALL
  SELECT l.equipment_id, l.next_k FROM chain c JOIN links l
    ON l.equipment_id = c.equipment_id AND l.k = c.k
  WHERE l.next_k IS NOT NULL)
SELECT c.log_id, c.equipment_id, timezone('UTC', c.ts) AS ts, c.alert_type, c.current_temp,
       c.max_temp_threshold, c.rate_of_change
FROM cand c JOIN chain USING (equipment_id, k)
"""

ALERT_COUNTS_SQL = f"""
SELECT equipment_id, CAST(ts AS DATE) AS day, count(*) AS alerts,
       count(*) FILTER (WHERE alert_type = 'CRITICAL') AS critical,
       count(*) FILTER (WHERE alert_type = 'RAPID_HEATING') AS rapid
FROM ({THROTTLE_ALERTS_SQL}) GROUP BY 1, 2
"""
