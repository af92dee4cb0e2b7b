"""Reading jobs: scans, distinct readings, look-back detection, trends and bands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermograph.operators import habits, profiles
from thermograph.operators import readings as ops
from thermograph.sources import tables
from thermograph.sources.tables import load, table_path


def scan_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.scan_telemetry(spark, table_path(data_dir, "telemetry"))


def scan_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.scan_equipment(spark, table_path(data_dir, "equipment"))


def dedupe_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.dedupe_telemetry(load(spark, data_dir, "telemetry"))


def previous_reading(spark: SparkSession, data_dir: str,
                     max_age_seconds: int = ops.PREVIOUS_MAX_AGE_SECONDS) -> DataFrame:
    return ops.previous_reading(load(spark, data_dir, "telemetry"), max_age_seconds)


def rapid_heating(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.rapid_heating(load(spark, data_dir, "telemetry"))


def trend_direction(spark: SparkSession, data_dir: str, dead_band: float = ops.DEAD_BAND
                    ) -> DataFrame:
    return ops.trend_direction(load(spark, data_dir, "telemetry"), dead_band)


def rolling_trend(spark: SparkSession, data_dir: str, n: int = ops.TREND_POINTS) -> DataFrame:
    return ops.rolling_trend(load(spark, data_dir, "telemetry"), n)


def evaluate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.evaluate_readings(load(spark, data_dir, "telemetry"),
                                 load(spark, data_dir, "equipment"))


def thermal_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.thermal_status(load(spark, data_dir, "telemetry"), load(spark, data_dir, "equipment"))


def sensor_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.sensor_status(load(spark, data_dir, "telemetry"), load(spark, data_dir, "equipment"))


def flag_critical(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.flag_critical(load(spark, data_dir, "telemetry"), load(spark, data_dir, "equipment"))


# ---- reference SQL (DuckDB dialect, tables registered as views by name) ----

_SEQUENCED_CTE = """
readings AS (
  SELECT DISTINCT log_id, equipment_id, current_temp, ts FROM telemetry WHERE ts IS NOT NULL),
sequenced AS (
  SELECT *, lag(log_id) OVER w AS p_log_id, lag(current_temp) OVER w AS p_temp,
         lag(ts) OVER w AS p_ts
  FROM readings WINDOW w AS (PARTITION BY equipment_id ORDER BY ts, log_id))"""

# Rounds half away from zero on the shortest decimal form of the double.
_ROUND2 = "CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE)"

SCAN_TELEMETRY_SQL = """
SELECT log_id, equipment_id, current_temp, timezone('UTC', ts) AS ts FROM telemetry
"""

SCAN_EQUIPMENT_SQL = """
SELECT equipment_id, name, max_temp_threshold, location, overheat_count,
       timezone('UTC', created_at) AS created_at FROM equipment
"""

DEDUPE_TELEMETRY_SQL = """
SELECT DISTINCT log_id, equipment_id, current_temp, timezone('UTC', ts) AS ts FROM telemetry
"""

PREVIOUS_READING_SQL = f"""
WITH {_SEQUENCED_CTE}
SELECT log_id, equipment_id, timezone('UTC', ts) AS ts,
       CASE WHEN ts - p_ts < INTERVAL 60 SECOND THEN p_log_id END AS prev_log_id,
       CASE WHEN ts - p_ts < INTERVAL 60 SECOND THEN p_temp END AS prev_temp,
       CASE WHEN ts - p_ts < INTERVAL 60 SECOND THEN timezone('UTC', p_ts) END AS prev_ts
FROM sequenced
"""

RAPID_HEATING_SQL = f"""
WITH {_SEQUENCED_CTE},
m AS (SELECT *, CASE WHEN ts - p_ts < INTERVAL 60 SECOND THEN p_temp END AS prev FROM sequenced)
SELECT log_id, equipment_id, timezone('UTC', ts) AS ts, current_temp, prev AS previous_temp,
       coalesce(current_temp - prev, 0.0) AS change,
       coalesce(current_temp - prev > 10.0, false) AS rapid_heating
FROM m
"""

TREND_DIRECTION_SQL = f"""
WITH {_SEQUENCED_CTE}
SELECT log_id, equipment_id, timezone('UTC', ts) AS ts, current_temp - p_temp AS change,
       CASE WHEN current_temp - p_temp > 0.5 THEN 'rising'
            WHEN current_temp - p_temp < -0.5 THEN 'falling' ELSE 'stable' END AS direction
FROM sequenced
"""

ROLLING_TREND_SQL = """
WITH readings AS (
  SELECT DISTINCT log_id, equipment_id, current_temp, ts FROM telemetry WHERE ts IS NOT NULL)
SELECT log_id, equipment_id,
       list(current_temp) OVER w AS trend_temps,
       list(strftime(timezone('UTC', ts), '%Y-%m-%dT%H:%M:%S')) OVER w AS trend_timestamps
FROM readings
WINDOW w AS (PARTITION BY equipment_id ORDER BY ts, log_id
             ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

EVALUATE_READINGS_SQL = f"""
WITH {_SEQUENCED_CTE},
m AS (
  SELECT s.*, e.max_temp_threshold,
         CASE WHEN s.ts - s.p_ts < INTERVAL 60 SECOND THEN s.p_temp END AS prev,
         list(s.current_temp) OVER w AS trend_temps,
         list(strftime(timezone('UTC', s.ts), '%Y-%m-%dT%H:%M:%S')) OVER w AS trend_timestamps
  FROM sequenced s JOIN equipment e USING (equipment_id)
  WINDOW w AS (PARTITION BY s.equipment_id ORDER BY s.ts, s.log_id
               ROWS BETWEEN 19 PRECEDING AND CURRENT ROW))
SELECT log_id, equipment_id, timezone('UTC', ts) AS ts, current_temp,
       current_temp > max_temp_threshold AS critical_temp,
       coalesce(current_temp - prev > 10.0, false) AS rapid_heating,
       coalesce({_ROUND2.format(x="current_temp - prev")}, 0.0) AS rate_of_change,
       prev AS previous_temp, trend_temps, trend_timestamps
FROM m
"""

THERMAL_STATUS_SQL = """
WITH d AS (SELECT DISTINCT log_id, equipment_id, current_temp, ts FROM telemetry)
SELECT d.log_id, d.equipment_id, d.current_temp, e.max_temp_threshold,
       CASE WHEN d.current_temp > e.max_temp_threshold THEN 'ALERT'
            WHEN d.current_temp > e.max_temp_threshold * 0.9 THEN 'WARNING'
            ELSE 'NORMAL' END AS status
FROM d JOIN equipment e USING (equipment_id)
"""

SENSOR_STATUS_SQL = """
WITH d AS (SELECT DISTINCT log_id, equipment_id, current_temp, ts FROM telemetry)
SELECT d.log_id, d.equipment_id,
       CASE WHEN d.current_temp >= e.max_temp_threshold THEN 'ALERT'
            WHEN d.current_temp >= e.max_temp_threshold * 0.9 THEN 'WARNING'
            ELSE 'NORMAL' END AS status
FROM d JOIN equipment e USING (equipment_id)
"""

FLAG_CRITICAL_SQL = """
WITH d AS (SELECT DISTINCT log_id, equipment_id, current_temp, ts FROM telemetry)
SELECT d.log_id, d.equipment_id, d.current_temp, timezone('UTC', d.ts) AS ts, e.name,
       e.max_temp_threshold, e.location, d.current_temp > e.max_temp_threshold AS critical_temp
FROM d JOIN equipment e USING (equipment_id)
"""


def reporting_gaps(spark: SparkSession, data_dir: str,
                   gap_minutes: int = profiles.GAP_MINUTES) -> DataFrame:
    return profiles.reporting_gaps(load(spark, data_dir, "telemetry"), gap_minutes)


def daily_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.daily_profile(load(spark, data_dir, "telemetry"),
                                  load(spark, data_dir, "equipment"))


def unusual_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings outside their machine's usual range at that time of day."""
    return habits.unusual_readings(load(spark, data_dir, "telemetry"))


def breach_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.breach_episodes(load(spark, data_dir, "telemetry"),
                                    load(spark, data_dir, "equipment"))


BREACH_EPISODES_SQL = """
WITH r AS (
  SELECT DISTINCT t.log_id, t.equipment_id, t.current_temp, t.ts, e.max_temp_threshold
  FROM telemetry t JOIN equipment e USING (equipment_id) WHERE t.ts IS NOT NULL),
s AS (
  SELECT *, current_temp > max_temp_threshold AS hot,
         coalesce(lag(current_temp) OVER w > max_temp_threshold, false) AS prev_hot
  FROM r WINDOW w AS (PARTITION BY equipment_id ORDER BY ts, log_id)),
k AS (
  SELECT *, sum(CASE WHEN hot AND NOT prev_hot THEN 1 ELSE 0 END)
              OVER (PARTITION BY equipment_id ORDER BY ts, log_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM s)
SELECT equipment_id, arg_min(log_id, (ts, log_id)) AS first_log_id,
       timezone('UTC', min(ts)) AS start_ts, arg_max(log_id, (ts, log_id)) AS last_log_id,
       timezone('UTC', max(ts)) AS end_ts, max(current_temp) AS peak_temp,
       count(*) AS readings, CAST(epoch(max(ts)) - epoch(min(ts)) AS BIGINT) AS duration_seconds
FROM k WHERE hot GROUP BY equipment_id, run
"""

REPORTING_GAPS_SQL = f"""
WITH {_SEQUENCED_CTE}
SELECT equipment_id, p_log_id AS before_log_id, timezone('UTC', p_ts) AS gap_start,
       log_id AS after_log_id, timezone('UTC', ts) AS gap_end,
       CAST(epoch(ts) - epoch(p_ts) AS BIGINT) AS gap_seconds
FROM sequenced WHERE p_ts IS NOT NULL AND epoch(ts) - epoch(p_ts) >= 1800
"""

DAILY_PROFILE_SQL = """
WITH d AS (SELECT DISTINCT log_id, equipment_id, current_temp, ts FROM telemetry
           WHERE ts IS NOT NULL)
SELECT d.equipment_id, CAST(timezone('UTC', d.ts) AS DATE) AS day, count(*) AS readings,
       min(d.current_temp) AS min_temp, max(d.current_temp) AS max_temp,
       avg(d.current_temp) AS mean_temp,
       count(*) FILTER (WHERE d.current_temp > e.max_temp_threshold) AS above_threshold,
       count(*) FILTER (WHERE d.current_temp <= e.max_temp_threshold
                          AND d.current_temp > e.max_temp_threshold * 0.9) AS warm
FROM d JOIN equipment e USING (equipment_id) GROUP BY 1, 2
"""
