"""Fleet views: overview, detail, report and the dashboard tallies built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermograph.functions import rules
from thermograph.operators.latest import (HISTORY_DEPTH, TREND_POINTS, last_seen, latest_rows,
                                          newest_points)

NOT_SPECIFIED = "Not Specified"
NOT_AVAILABLE = "N/A"

_POINTS = "array<struct<ts:timestamp,log_id:bigint,current_temp:double>>"


def _points_or_empty(col: str = "points"):
    return F.coalesce(F.col(col), F.array().cast(_POINTS))


def fleet_overview(equipment: DataFrame, telemetry: DataFrame, n: int = TREND_POINTS
                   ) -> DataFrame:
    """Every registered machine with its latest reading, band, health and trend.

    One row per machine and reading at its newest time (ties give several
    rows, a silent machine one row with nulls), ordered by machine.  The trend
    holds the machine's newest ``n`` readings, oldest first.
    """
    rows = latest_rows(telemetry, equipment, "name", "max_temp_threshold", "location",
                       "overheat_count")
    trend = newest_points(telemetry, n)
    hot = F.col("current_temp") > F.col("max_temp_threshold")
    out = rows.join(trend, "equipment_id", "left").select(
        "equipment_id", "name", "max_temp_threshold", "location", "overheat_count",
        "current_temp", "ts", rules.thermal_status().alias("status"),
        rules.health_score(hot=hot).alias("health_score"),
        F.transform(_points_or_empty(), lambda p: p["current_temp"]).alias("trend_temps"),
        F.transform(_points_or_empty(), lambda p: rules.iso_seconds(p["ts"])).alias(
            "trend_timestamps"),
        "log_id")
    return (out.withColumn("health_status", rules.health_status())
            .orderBy("equipment_id", "log_id")
            .select("equipment_id", "name", "max_temp_threshold", "location", "overheat_count",
                    "current_temp", "ts", "status", "health_score", "health_status",
                    "trend_temps", "trend_timestamps"))


def equipment_detail(equipment: DataFrame, telemetry: DataFrame, n: int = HISTORY_DEPTH
                     ) -> DataFrame:
    """Per machine: registry row, health without the temperature penalty, newest ``n`` readings.

    ``history`` lists the readings newest first; the trend arrays list the same
    readings oldest first.  A lookup of one machine is this frame filtered by id.
    """
    points = newest_points(telemetry, n)
    joined = equipment.join(points, "equipment_id", "left")
    pts = _points_or_empty()
    return joined.select(
        "equipment_id", "name", "max_temp_threshold", "location", "overheat_count", "created_at",
        rules.health_score().alias("health_score"),
        rules.health_status(rules.health_score()).alias("health_status"),
        F.reverse(F.transform(pts, lambda p: F.struct(
            p["log_id"].alias("log_id"), p["current_temp"].alias("current_temp"),
            p["ts"].alias("ts")))).alias("history"),
        F.transform(pts, lambda p: p["current_temp"]).alias("trend_temps"),
        F.transform(pts, lambda p: rules.iso_seconds(p["ts"])).alias("trend_timestamps"))


def location_label(c="location"):
    loc = F.col(c) if isinstance(c, str) else c
    return F.when(loc.isNull() | (loc == F.lit("")), F.lit(NOT_SPECIFIED)).otherwise(loc)


def fleet_report(equipment: DataFrame, telemetry: DataFrame) -> DataFrame:
    """One flat report line per machine and latest reading, ordered by machine.

    Missing temperature or time reads ``N/A``; a null or empty location reads
    ``Not Specified``; a null overheat count reads 0.
    """
    rows = latest_rows(telemetry, equipment, "name", "location", "max_temp_threshold",
                       "overheat_count")
    hot = F.col("current_temp") > F.col("max_temp_threshold")
    return (rows.select(
        "equipment_id",
        F.col("name").alias("equipment_name"),
        location_label().alias("location"),
        F.col("max_temp_threshold").alias("max_threshold"),
        F.coalesce(F.col("overheat_count"), F.lit(0)).alias("overheat_count"),
        rules.health_score(hot=hot).alias("health_score"),
        F.coalesce(F.col("current_temp").cast("string"), F.lit(NOT_AVAILABLE)).alias(
            "current_temp"),
        F.coalesce(rules.report_seconds("ts"), F.lit(NOT_AVAILABLE)).alias(
            "last_reading_timestamp"),
        "log_id")
        .orderBy("equipment_id", "log_id")
        .drop("log_id"))


def fleet_count(overview: DataFrame) -> DataFrame:
    """Number of overview rows (machines plus extra readings tied on a newest second)."""
    return overview.agg(F.count(F.lit(1)).alias("rows"))


def status_counts(overview: DataFrame) -> DataFrame:
    """Machines per thermal status and per health band, from the overview rows."""
    pairs = overview.select(
        "equipment_id",
        F.explode(F.array(
            F.struct(F.lit("status").alias("dimension"), F.col("status").alias("value")),
            F.struct(F.lit("health").alias("dimension"), F.col("health_status").alias("value")),
        )).alias("p"))
    return (pairs.groupBy(F.col("p.dimension").alias("dimension"), F.col("p.value").alias("value"))
            .agg(F.count_distinct("equipment_id").alias("machines")))


def overheating_now(overview: DataFrame) -> DataFrame:
    """Overview rows whose latest reading is above the machine's threshold."""
    return overview.where(F.col("status") == F.lit(rules.ALERT)).select(
        "equipment_id", "name", "location", "max_temp_threshold", "current_temp", "ts")


def location_overview(overview: DataFrame) -> DataFrame:
    """Latest thermal status rolled up by location label."""
    def machines_with(status):
        return F.count_distinct(F.when(F.col("status") == F.lit(status), F.col("equipment_id")))
    return (overview.groupBy(location_label().alias("location"))
            .agg(F.count_distinct("equipment_id").alias("machines"),
                 machines_with(rules.ALERT).alias("alert"),
                 machines_with(rules.WARNING).alias("warning"),
                 machines_with(rules.NORMAL).alias("normal")))


def silent_equipment(equipment: DataFrame, telemetry: DataFrame, since) -> DataFrame:
    """Registered machines with no reading at or after ``since``, never-reporting ones included."""
    seen = last_seen(telemetry)
    rows = equipment.select("equipment_id", "name", "location").join(seen, "equipment_id", "left")
    cutoff = F.lit(since).cast("timestamp") if not hasattr(since, "_jc") else since
    return rows.where(F.col("last_ts").isNull() | (F.col("last_ts") < cutoff))


def _iso(c):
    return rules.iso_seconds(F.col(c))


def overview_documents(overview: DataFrame) -> DataFrame:
    """``equipment_id`` and ``doc``: each overview row as a dashboard JSON object."""
    doc = F.struct(
        F.col("equipment_id").alias("Equipment_ID"), F.col("name").alias("Name"),
        F.col("max_temp_threshold").alias("Max_Temp_Threshold"),
        F.col("location").alias("Location"), F.col("overheat_count").alias("Overheat_Count"),
        F.col("current_temp").alias("Current_Temp"), _iso("ts").alias("Timestamp"),
        F.col("status").alias("Status"), F.col("health_score").alias("Health_Score"),
        F.col("health_status").alias("Health_Status"),
        F.struct(F.col("trend_temps").alias("temps"),
                 F.col("trend_timestamps").alias("timestamps")).alias("Trend_Data"))
    return overview.select("equipment_id", F.to_json(doc, {"ignoreNullFields": "false"})
                           .alias("doc"))


def detail_documents(detail: DataFrame) -> DataFrame:
    """``equipment_id`` and ``doc``: each detail view as one JSON object."""
    machine = F.struct(
        F.col("equipment_id").alias("Equipment_ID"), F.col("name").alias("Name"),
        F.col("max_temp_threshold").alias("Max_Temp_Threshold"),
        F.col("location").alias("Location"), F.col("overheat_count").alias("Overheat_Count"),
        _iso("created_at").alias("Created_At"), F.col("health_score").alias("Health_Score"),
        F.col("health_status").alias("Health_Status"))
    history = F.transform("history", lambda h: F.struct(
        h["log_id"].alias("Log_ID"), F.col("equipment_id").alias("Equipment_ID"),
        h["current_temp"].alias("Current_Temp"), rules.iso_seconds(h["ts"]).alias("Timestamp")))
    doc = F.struct(machine.alias("equipment"), history.alias("recent_telemetry"),
                   F.struct(F.col("trend_temps").alias("temps"),
                            F.col("trend_timestamps").alias("timestamps")).alias("trend_data"))
    return detail.select("equipment_id", F.to_json(doc, {"ignoreNullFields": "false"})
                         .alias("doc"))
