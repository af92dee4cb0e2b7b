"""Per-reading rules: distinct readings, look-back detection, trends and bands."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermograph.functions import rules
from thermograph.operators.sequence import DEFAULT_BUCKET_SECONDS, with_lookback, with_previous

READING_COLUMNS = ["log_id", "equipment_id", "current_temp", "ts"]
# A previous reading counts for rapid heating only when strictly younger than this.
PREVIOUS_MAX_AGE_SECONDS = 60
# Rise over the previous reading, in degrees, above which heating is rapid.
RAPID_RISE = 10.0
# Changes within this band either way are "stable".
DEAD_BAND = 0.5
TREND_POINTS = 20


def drop_copies(readings: DataFrame, *dealt_by: str) -> DataFrame:
    """One row per ``log_id``, dealt out by the columns ``dealt_by``; copies are identical rows.

    Few readings are copies, so looking for them within each file first would fill memory
    and spare nothing.  The other columns travel as one struct: Spark then sorts the rows,
    which needs less memory than a hash table of them and can spill.
    """
    keys = list(dict.fromkeys([*dealt_by, "log_id"]))
    others = F.struct(*(c for c in readings.columns if c not in keys))
    return (readings.repartition(*dealt_by).groupBy(*keys).agg(F.first(others).alias("_row"))
            .select(*keys, "_row.*").select(*readings.columns))


def dedupe_telemetry(telemetry: DataFrame) -> DataFrame:
    """One row per ``log_id``; rows without time kept."""
    return drop_copies(telemetry.select(*READING_COLUMNS), "log_id")


def registered(readings: DataFrame, equipment: DataFrame, *columns: str) -> DataFrame:
    """Readings of machines present in the registry, with registry ``columns`` attached."""
    reg = equipment.select("equipment_id", *columns)
    if not columns:
        return readings.join(reg, "equipment_id", "left_semi")
    return readings.join(reg, "equipment_id", "inner")


def _age_ok(max_age_seconds: int):
    return (F.unix_micros("ts") - F.unix_micros("prev_ts")) < F.lit(max_age_seconds * 1_000_000)


def previous_reading(telemetry: DataFrame, max_age_seconds: int = PREVIOUS_MAX_AGE_SECONDS,
                     bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Backward as-of lookup of each reading's immediately preceding reading.

    The preceding reading in ``(ts, log_id)`` order of the same machine is
    reported only when strictly younger than ``max_age_seconds``; a reading in
    the same second matches.  No older reading is consulted.
    """
    seq = with_previous(telemetry.select(*READING_COLUMNS), bucket_seconds)
    ok = _age_ok(max_age_seconds)
    return seq.select("log_id", "equipment_id", "ts",
                      F.when(ok, F.col("prev_log_id")).alias("prev_log_id"),
                      F.when(ok, F.col("prev_temp")).alias("prev_temp"),
                      F.when(ok, F.col("prev_ts")).alias("prev_ts"))


def _rapid_columns(max_age_seconds: int, rise: float):
    prev = F.when(_age_ok(max_age_seconds), F.col("prev_temp"))
    change = F.col("current_temp") - prev
    return prev, change, prev.isNotNull() & (change > F.lit(rise))


def rapid_heating(telemetry: DataFrame, max_age_seconds: int = PREVIOUS_MAX_AGE_SECONDS,
                  rise: float = RAPID_RISE, bucket_seconds: int = DEFAULT_BUCKET_SECONDS
                  ) -> DataFrame:
    """Flag readings more than ``rise`` degrees above a previous reading under a minute old.

    The change is a plain difference (not a rate), 0.0 without a match.
    """
    seq = with_previous(telemetry.select(*READING_COLUMNS), bucket_seconds)
    prev, change, rapid = _rapid_columns(max_age_seconds, rise)
    return seq.select("log_id", "equipment_id", "ts", "current_temp",
                      prev.alias("previous_temp"),
                      F.coalesce(change, F.lit(0.0)).alias("change"),
                      rapid.alias("rapid_heating"))


def trend_direction(telemetry: DataFrame, dead_band: float = DEAD_BAND,
                    bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Label each reading rising, falling or stable against the machine's previous one."""
    seq = with_previous(telemetry.select(*READING_COLUMNS), bucket_seconds)
    change = F.col("current_temp") - F.col("prev_temp")
    direction = (F.when(change > F.lit(dead_band), F.lit("rising"))
                 .when(change < F.lit(-dead_band), F.lit("falling"))
                 .otherwise(F.lit("stable")))
    return seq.select("log_id", "equipment_id", "ts", change.alias("change"),
                      direction.alias("direction"))


def _trend_arrays(points_col: str):
    return (F.transform(points_col, lambda p: p["current_temp"]).alias("trend_temps"),
            F.transform(points_col, lambda p: p["iso"]).alias("trend_timestamps"))


def rolling_trend(telemetry: DataFrame, n: int = TREND_POINTS,
                  bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """The ``n``-point trend as of each reading, that reading included, oldest first."""
    seq = _with_trend(telemetry.select(*READING_COLUMNS), n, bucket_seconds)
    return seq.select("log_id", "equipment_id", *_trend_arrays("_trend"))


def _with_trend(readings: DataFrame, n: int, bucket_seconds: int, machines: DataFrame | None = None) -> DataFrame:
    """Adds ``_trend``: the last ``n`` readings up to each row, with formatted times."""
    seq = with_lookback(readings, max(n - 1, 1), bucket_seconds, name="_lb", with_iso=True, machines=machines)
    own = F.array(F.col("_rec"))
    return seq.withColumn("_trend", F.concat("_lb", own) if n > 1 else own)


def evaluate_readings(telemetry: DataFrame, equipment: DataFrame,
                      max_age_seconds: int = PREVIOUS_MAX_AGE_SECONDS, rise: float = RAPID_RISE,
                      n: int = TREND_POINTS, bucket_seconds: int = DEFAULT_BUCKET_SECONDS
                      ) -> DataFrame:
    """Per stored reading of a registered machine: the ingest-time verdicts.

    ``critical_temp`` compares against the registry threshold; ``rapid_heating``
    uses the previous reading under a minute old; ``rate_of_change`` is that
    change rounded to two places after the flag is decided (0.0 without a
    previous reading); the trend holds the last ``n`` readings up to this one.
    The look-back for the trend and the previous reading share one sort.
    """
    seq = _with_trend(telemetry.select(*READING_COLUMNS), n, bucket_seconds,
                      equipment.select("equipment_id", "max_temp_threshold"))
    prev = F.try_element_at(F.col("_lb"), F.lit(-1))
    seq = (seq.withColumn("prev_temp", F.when(F.size("_lb") > 0, prev["current_temp"]))
              .withColumn("prev_ts", F.when(F.size("_lb") > 0, prev["ts"])))
    prev_temp, change, rapid = _rapid_columns(max_age_seconds, rise)
    return seq.select(
        "log_id", "equipment_id", "ts", "current_temp",
        rules.above("current_temp", "max_temp_threshold").alias("critical_temp"),
        rapid.alias("rapid_heating"),
        F.coalesce(F.round(change, 2), F.lit(0.0)).alias("rate_of_change"),
        prev_temp.alias("previous_temp"),
        *_trend_arrays("_trend"))


def thermal_status(telemetry: DataFrame, equipment: DataFrame) -> DataFrame:
    """Server-side band (strict bounds) of every distinct stored reading of a registered machine."""
    rows = registered(dedupe_telemetry(telemetry), equipment, "max_temp_threshold")
    return rows.select("log_id", "equipment_id", "current_temp", "max_temp_threshold",
                       rules.thermal_status().alias("status"))


def sensor_status(telemetry: DataFrame, equipment: DataFrame) -> DataFrame:
    """Sender-side band (inclusive bounds) of every distinct stored reading."""
    rows = registered(dedupe_telemetry(telemetry), equipment, "max_temp_threshold")
    return rows.select("log_id", "equipment_id",
                       rules.thermal_status(inclusive=True).alias("status"))


def flag_critical(telemetry: DataFrame, equipment: DataFrame) -> DataFrame:
    """Attach name, threshold and location; flag readings strictly above the threshold."""
    rows = registered(dedupe_telemetry(telemetry), equipment,
                      "name", "max_temp_threshold", "location")
    return rows.select(*READING_COLUMNS, "name", "max_temp_threshold", "location",
                       rules.above("current_temp", "max_temp_threshold").alias("critical_temp"))
