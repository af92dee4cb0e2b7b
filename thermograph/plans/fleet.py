"""Fleet jobs: overview, detail, report, latest readings and dashboard tallies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermograph.operators import fleet as ops
from thermograph.operators import forecast, latest, timeline
from thermograph.operators.profiles import breach_episodes
from thermograph.plans import sinks
from thermograph.session import cut_lineage, scratch_path
from thermograph.sources.tables import load, scan_tables


def _tables(spark: SparkSession, data_dir: str):
    return scan_tables(spark, data_dir)


def fleet_overview(spark: SparkSession, data_dir: str, n: int = latest.TREND_POINTS) -> DataFrame:
    equipment, telemetry = _tables(spark, data_dir)
    return ops.fleet_overview(equipment, telemetry, n)


def equipment_detail(spark: SparkSession, data_dir: str, n: int = latest.HISTORY_DEPTH
                     ) -> DataFrame:
    equipment, telemetry = _tables(spark, data_dir)
    return ops.equipment_detail(equipment, telemetry, n)


def fleet_report(spark: SparkSession, data_dir: str, csv_path: str | None = None,
                 single_file: bool = False) -> DataFrame:
    """Build the fleet report, write it as CSV (ordered, CRLF) and return the rows.

    ``single_file`` puts all rows into one part file, through one task.
    """
    equipment, telemetry = _tables(spark, data_dir)
    report = cut_lineage(ops.fleet_report(equipment, telemetry))
    sinks.write_report_csv(report, csv_path or scratch_path(spark, "fleet-report"), single_file)
    return report


def overview_documents(spark: SparkSession, data_dir: str, json_path: str | None = None
                       ) -> DataFrame:
    """One JSON document per overview row, written as JSON lines with explicit nulls."""
    equipment, telemetry = _tables(spark, data_dir)
    docs = cut_lineage(ops.overview_documents(ops.fleet_overview(equipment, telemetry)))
    sinks.write_json_documents(docs, json_path or scratch_path(spark, "overview-documents"))
    return docs


def detail_documents(spark: SparkSession, data_dir: str, json_path: str | None = None
                     ) -> DataFrame:
    """One JSON document per machine's detail view, written as JSON lines."""
    equipment, telemetry = _tables(spark, data_dir)
    docs = cut_lineage(ops.detail_documents(ops.equipment_detail(equipment, telemetry)))
    sinks.write_json_documents(docs, json_path or scratch_path(spark, "detail-documents"))
    return docs


def latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    equipment, telemetry = _tables(spark, data_dir)
    return latest.latest_readings(telemetry, equipment)


def latest_per_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest.latest_per_equipment(load(spark, data_dir, "telemetry"))


def last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest.last_seen(load(spark, data_dir, "telemetry"))


def recent_history(spark: SparkSession, data_dir: str, n: int = latest.HISTORY_DEPTH
                   ) -> DataFrame:
    return latest.recent_history(load(spark, data_dir, "telemetry"), n)


def trend_series(spark: SparkSession, data_dir: str, n: int = latest.TREND_POINTS) -> DataFrame:
    return latest.trend_series(load(spark, data_dir, "telemetry"), n)


def health_score(spark: SparkSession, data_dir: str) -> DataFrame:
    equipment, telemetry = _tables(spark, data_dir)
    return latest.health_score(equipment, telemetry)


def fleet_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.fleet_count(fleet_overview(spark, data_dir))


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.status_counts(fleet_overview(spark, data_dir))


def overheating_now(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.overheating_now(fleet_overview(spark, data_dir))


def location_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.location_overview(fleet_overview(spark, data_dir))


def silent_equipment(spark: SparkSession, data_dir: str, since=None,
                     quiet_hours: int = 24) -> DataFrame:
    """Machines silent since ``since``; by default ``quiet_hours`` before the newest reading."""
    equipment, telemetry = _tables(spark, data_dir)
    if since is None:
        newest = telemetry.agg(F.max("ts")).first()[0]
        since = F.lit(newest) - F.expr(f"make_dt_interval(0, {int(quiet_hours)}, 0, 0)")
    return ops.silent_equipment(equipment, telemetry, since)


def update_overheat_counts(spark: SparkSession, data_dir: str, since=None, registry_path: str | None = None
                           ) -> DataFrame:
    """Count overheat events in the readings and raise the registry's counts by them.

    The registry with the new counts, all else unchanged, is written to a new
    folder.  With ``since``, only events that began then or later count.
    """
    equipment, telemetry = _tables(spark, data_dir)
    counts = cut_lineage(latest.overheat_counts(equipment, telemetry, breach_episodes(telemetry, equipment), since))
    (equipment.drop("overheat_count").join(counts.select("equipment_id", "overheat_count"), "equipment_id")
     .select(*equipment.columns).write.parquet(registry_path or scratch_path(spark, "registry")))
    return counts


def breach_forecast(spark: SparkSession, data_dir: str, past_days: int = forecast.PAST_DAYS) -> DataFrame:
    """Chance per machine of exceeding its threshold, for the coming day and the past week."""
    equipment, telemetry = _tables(spark, data_dir)
    breaches = cut_lineage(forecast.daily_breaches(telemetry, equipment))
    return forecast.breach_forecast(breaches, equipment, breaches.agg(F.max("day")).first()[0], past_days)


def fleet_timeline(spark: SparkSession, data_dir: str, step_seconds: int = timeline.STEP_SECONDS) -> DataFrame:
    """Machines per past hour and location, by the thermal status shown at that time."""
    equipment, telemetry = _tables(spark, data_dir)
    return timeline.fleet_timeline(telemetry, equipment, step_seconds)


# ---- reference SQL (DuckDB dialect, tables registered as views by name) ----
# Statements of what the fleet jobs return, used by the tests as an oracle.

_READINGS_CTE = """
readings AS (
  SELECT DISTINCT log_id, equipment_id, current_temp, ts FROM telemetry WHERE ts IS NOT NULL),
registered AS (
  SELECT * FROM readings WHERE equipment_id IN (SELECT equipment_id FROM equipment)),
newest AS (SELECT equipment_id, max(ts) AS newest_ts FROM registered GROUP BY equipment_id),
latest AS (
  SELECT r.* FROM registered r JOIN newest n
    ON r.equipment_id = n.equipment_id AND r.ts = n.newest_ts)"""

_TREND_CTE = """
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY equipment_id ORDER BY ts DESC, log_id DESC) AS rk
  FROM readings),
trend AS (
  SELECT equipment_id,
         list(current_temp ORDER BY ts, log_id) AS temps,
         list(strftime(timezone('UTC', ts), '%Y-%m-%dT%H:%M:%S') ORDER BY ts, log_id) AS stamps
  FROM ranked WHERE rk <= {n} GROUP BY equipment_id)"""

FLEET_OVERVIEW_SQL = f"""
WITH {_READINGS_CTE}, {_TREND_CTE.format(n=20)},
scored AS (
  SELECT e.equipment_id, e.name, e.max_temp_threshold, e.location, e.overheat_count,
         l.current_temp, timezone('UTC', l.ts) AS ts,
         CASE WHEN l.current_temp > e.max_temp_threshold THEN 'ALERT'
              WHEN l.current_temp > e.max_temp_threshold * 0.9 THEN 'WARNING'
              ELSE 'NORMAL' END AS status,
         CAST(greatest(0, 100 - 5 * coalesce(e.overheat_count, 0)
              - CASE WHEN l.current_temp > e.max_temp_threshold THEN 20 ELSE 0 END) AS INTEGER)
           AS health_score,
         coalesce(t.temps, []::DOUBLE[]) AS trend_temps,
         coalesce(t.stamps, []::VARCHAR[]) AS trend_timestamps,
         l.log_id
  FROM equipment e LEFT JOIN latest l USING (equipment_id) LEFT JOIN trend t USING (equipment_id))
SELECT equipment_id, name, max_temp_threshold, location, overheat_count, current_temp, ts,
       status, health_score,
       CASE WHEN health_score >= 80 THEN 'Healthy' WHEN health_score >= 50 THEN 'Warning'
            ELSE 'Critical' END AS health_status,
       trend_temps, trend_timestamps
FROM scored ORDER BY equipment_id, log_id
"""

LATEST_READINGS_SQL = f"""
WITH {_READINGS_CTE}
SELECT e.equipment_id, e.name, e.max_temp_threshold, l.current_temp,
       timezone('UTC', l.ts) AS ts,
       CASE WHEN l.current_temp > e.max_temp_threshold THEN 'ALERT'
            WHEN l.current_temp > e.max_temp_threshold * 0.9 THEN 'WARNING'
            ELSE 'NORMAL' END AS status
FROM equipment e LEFT JOIN latest l USING (equipment_id)
"""

LATEST_PER_EQUIPMENT_SQL = """
WITH readings AS (
  SELECT DISTINCT log_id, equipment_id, current_temp, ts FROM telemetry WHERE ts IS NOT NULL)
SELECT log_id, equipment_id, current_temp, timezone('UTC', ts) AS ts FROM readings
WHERE (equipment_id, ts) IN (SELECT equipment_id, max(ts) FROM readings GROUP BY equipment_id)
"""

LAST_SEEN_SQL = """
SELECT equipment_id, timezone('UTC', max(ts)) AS last_ts FROM telemetry
WHERE ts IS NOT NULL GROUP BY equipment_id
"""

FLEET_COUNT_SQL = f"SELECT count(*) AS rows FROM ({FLEET_OVERVIEW_SQL})"

STATUS_COUNTS_SQL = f"""
WITH o AS ({FLEET_OVERVIEW_SQL})
SELECT 'status' AS dimension, status AS value, count(DISTINCT equipment_id) AS machines
FROM o GROUP BY status
UNION ALL
SELECT 'health', health_status, count(DISTINCT equipment_id) FROM o GROUP BY health_status
"""

OVERHEATING_NOW_SQL = f"""
SELECT equipment_id, name, location, max_temp_threshold, current_temp, ts
FROM ({FLEET_OVERVIEW_SQL}) WHERE status = 'ALERT'
"""

LOCATION_OVERVIEW_SQL = f"""
WITH o AS ({FLEET_OVERVIEW_SQL})
SELECT CASE WHEN location IS NULL OR location = '' THEN 'Not Specified' ELSE location END
         AS location,
       count(DISTINCT equipment_id) AS machines,
       count(DISTINCT equipment_id) FILTER (WHERE status = 'ALERT') AS alert,
       count(DISTINCT equipment_id) FILTER (WHERE status = 'WARNING') AS warning,
       count(DISTINCT equipment_id) FILTER (WHERE status = 'NORMAL') AS normal
FROM o GROUP BY 1
"""

HEALTH_SCORE_SQL = """
WITH last AS (
  SELECT equipment_id, arg_max(current_temp, (ts, log_id)) AS last_temp
  FROM telemetry WHERE ts IS NOT NULL GROUP BY equipment_id),
s AS (
  SELECT e.equipment_id, l.last_temp,
         CAST(greatest(0, 100 - 5 * coalesce(e.overheat_count, 0)
              - CASE WHEN l.last_temp > e.max_temp_threshold THEN 20 ELSE 0 END) AS INTEGER)
           AS health_score
  FROM equipment e LEFT JOIN last l USING (equipment_id))
SELECT *, CASE WHEN health_score >= 80 THEN 'Healthy' WHEN health_score >= 50 THEN 'Warning'
               ELSE 'Critical' END AS health_status
FROM s
"""

RECENT_HISTORY_SQL = """
WITH readings AS (
  SELECT DISTINCT log_id, equipment_id, current_temp, ts FROM telemetry WHERE ts IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY equipment_id ORDER BY ts DESC, log_id DESC) AS rk
  FROM readings)
SELECT equipment_id, CAST(rk AS INTEGER) AS rank, log_id, current_temp,
       timezone('UTC', ts) AS ts
FROM ranked WHERE rk <= 100
"""

TREND_SERIES_SQL = f"""
WITH readings AS (
  SELECT DISTINCT log_id, equipment_id, current_temp, ts FROM telemetry WHERE ts IS NOT NULL),
{_TREND_CTE.format(n=20)}
SELECT equipment_id, temps, stamps AS timestamps FROM trend
"""

EQUIPMENT_DETAIL_SQL = """
WITH readings AS (
  SELECT DISTINCT log_id, equipment_id, current_temp, ts FROM telemetry WHERE ts IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY equipment_id ORDER BY ts DESC, log_id DESC) AS rk
  FROM readings),
hist AS (
  SELECT equipment_id,
         list({'log_id': log_id, 'current_temp': current_temp, 'ts': timezone('UTC', ts)}
              ORDER BY ts DESC, log_id DESC) AS history,
         list(current_temp ORDER BY ts, log_id) AS temps,
         list(strftime(timezone('UTC', ts), '%Y-%m-%dT%H:%M:%S') ORDER BY ts, log_id) AS stamps
  FROM ranked WHERE rk <= 100 GROUP BY equipment_id),
s AS (
  SELECT e.equipment_id, e.name, e.max_temp_threshold, e.location, e.overheat_count,
         timezone('UTC', e.created_at) AS created_at,
         CAST(greatest(0, 100 - 5 * coalesce(e.overheat_count, 0)) AS INTEGER) AS health_score,
         coalesce(h.history, []) AS history,
         coalesce(h.temps, []::DOUBLE[]) AS trend_temps,
         coalesce(h.stamps, []::VARCHAR[]) AS trend_timestamps
  FROM equipment e LEFT JOIN hist h USING (equipment_id))
SELECT equipment_id, name, max_temp_threshold, location, overheat_count, created_at,
       health_score,
       CASE WHEN health_score >= 80 THEN 'Healthy' WHEN health_score >= 50 THEN 'Warning'
            ELSE 'Critical' END AS health_status,
       history, trend_temps, trend_timestamps
FROM s
"""

FLEET_REPORT_SQL = f"""
WITH {_READINGS_CTE}
SELECT e.equipment_id, e.name AS equipment_name,
       CASE WHEN e.location IS NULL OR e.location = '' THEN 'Not Specified' ELSE e.location END
         AS location,
       e.max_temp_threshold AS max_threshold,
       coalesce(e.overheat_count, 0) AS overheat_count,
       CAST(greatest(0, 100 - 5 * coalesce(e.overheat_count, 0)
            - CASE WHEN l.current_temp > e.max_temp_threshold THEN 20 ELSE 0 END) AS INTEGER)
         AS health_score,
       coalesce(CAST(l.current_temp AS VARCHAR), 'N/A') AS current_temp,
       coalesce(strftime(timezone('UTC', l.ts), '%Y-%m-%d %H:%M:%S'), 'N/A')
         AS last_reading_timestamp
FROM equipment e LEFT JOIN latest l USING (equipment_id)
ORDER BY e.equipment_id, l.log_id
"""

SILENT_EQUIPMENT_SQL = """
WITH seen AS (
  SELECT equipment_id, max(ts) AS last_ts FROM telemetry WHERE ts IS NOT NULL
  GROUP BY equipment_id),
since AS (SELECT max(ts) - INTERVAL 24 HOUR AS since FROM telemetry)
SELECT e.equipment_id, e.name, e.location, timezone('UTC', s.last_ts) AS last_ts
FROM equipment e LEFT JOIN seen s USING (equipment_id), since
WHERE s.last_ts IS NULL OR s.last_ts < since.since
"""

UPDATE_OVERHEAT_COUNTS_SQL = """
WITH r AS (
  SELECT DISTINCT t.log_id, t.equipment_id, t.ts, t.current_temp,
         t.current_temp > e.max_temp_threshold AND NOT isnan(t.current_temp) AS hot
  FROM telemetry t JOIN equipment e USING (equipment_id) WHERE t.ts IS NOT NULL
), s AS (
  SELECT *, coalesce(lag(hot) OVER w, false) AS was_hot, lead(log_id) OVER w IS NULL AS newest
  FROM r WINDOW w AS (PARTITION BY equipment_id ORDER BY ts, log_id)
), c AS (
  SELECT equipment_id, count(*) FILTER (hot AND NOT was_hot) AS events, bool_or(newest AND hot) AS hot_now
  FROM s GROUP BY equipment_id
), h AS (
  SELECT e.equipment_id, coalesce(c.events, 0) AS new_events,
         (coalesce(e.overheat_count, 0) + coalesce(c.events, 0))::INT AS overheat_count,
         coalesce(c.hot_now, false) AS hot_now
  FROM equipment e LEFT JOIN c USING (equipment_id)
), p AS (
  SELECT *, greatest(0, 100 - 5 * overheat_count - CASE WHEN hot_now THEN 20 ELSE 0 END)::INT AS health_score FROM h
)
SELECT equipment_id, new_events, overheat_count, health_score,
       CASE WHEN health_score >= 80 THEN 'Healthy' WHEN health_score >= 50 THEN 'Warning' ELSE 'Critical' END
         AS health_status
FROM p
"""

FLEET_TIMELINE_SQL = """
WITH readings AS (
  SELECT DISTINCT log_id, equipment_id, current_temp, ts FROM telemetry
  WHERE ts IS NOT NULL AND equipment_id IN (SELECT equipment_id FROM equipment)),
moments AS (
  SELECT unnest(generate_series(to_timestamp(ceil(epoch(min(ts)) / 3600) * 3600),
                                to_timestamp(ceil(epoch(max(ts)) / 3600) * 3600), INTERVAL 1 HOUR)) AS moment
  FROM readings),
counted AS (
  SELECT moment, equipment_id, max_temp_threshold, coalesce(nullif(location, ''), 'Not Specified') AS location
  FROM moments JOIN equipment ON created_at IS NULL OR created_at <= moment),
seen AS (
  SELECT c.*, t.ts FROM counted c ASOF LEFT JOIN (SELECT DISTINCT equipment_id, ts FROM readings) t
  ON c.equipment_id = t.equipment_id AND c.moment >= t.ts),
shown AS (
  SELECT s.moment, s.location, s.equipment_id,
         CASE WHEN isnan(r.current_temp) THEN 'NORMAL' WHEN r.current_temp > s.max_temp_threshold THEN 'ALERT'
              WHEN r.current_temp > s.max_temp_threshold * 0.9 THEN 'WARNING' ELSE 'NORMAL' END AS status
  FROM seen s LEFT JOIN readings r ON r.equipment_id = s.equipment_id AND r.ts = s.ts)
SELECT timezone('UTC', moment) AS moment, location, count(DISTINCT equipment_id) AS machines,
       count(DISTINCT equipment_id) FILTER (status = 'ALERT') AS alert,
       count(DISTINCT equipment_id) FILTER (status = 'WARNING') AS warning,
       count(DISTINCT equipment_id) FILTER (status = 'NORMAL') AS normal
FROM shown GROUP BY ALL
"""
