"""Thermal bands, health scores and text rules as Column expressions.

Every rule is a plain Catalyst expression, so it stays inside whole-stage
code generation and can be reused in batch and streaming plans alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The warning band starts at this fraction of a machine's threshold.
WARNING_FRACTION = 0.9
# Points taken off the health score per recorded overheat, and once more when
# the latest reading is above the threshold.
OVERHEAT_PENALTY = 5
HOT_PENALTY = 20
# Health bands: Healthy from 80, Warning from 50, Critical below.
HEALTHY_FROM = 80
WARNING_FROM = 50
# Physical range accepted for temperatures and thresholds, in degrees Celsius.
MIN_TEMP = -273.15
MAX_TEMP = 200.0
# Longest accepted name or location, in characters.
MAX_TEXT_LENGTH = 100
# Date-time formats of trends and documents, and of the CSV report.
ISO_SECONDS = "yyyy-MM-dd'T'HH:mm:ss"
REPORT_SECONDS = "yyyy-MM-dd HH:mm:ss"

ALERT, WARNING, NORMAL = "ALERT", "WARNING", "NORMAL"
HEALTHY, WARN_BAND, CRITICAL = "Healthy", "Warning", "Critical"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def above(temp, threshold) -> Column:
    """Strictly above; NaN, which Spark ranks above every number, is not."""
    t = _col(temp)
    return (t > _col(threshold)) & ~F.isnan(t)


def thermal_status(temp="current_temp", threshold="max_temp_threshold",
                   inclusive: bool = False) -> Column:
    """ALERT above the threshold, WARNING above 90% of it, else NORMAL.

    The server-side rule uses strict comparisons; ``inclusive=True`` gives the
    sender-side variant where reaching a bound is enough.  A missing
    temperature is NORMAL, and so is NaN.  With a threshold at or below zero 90% of it is not
    below it, so WARNING cannot occur.
    """
    t, limit = _col(temp), _col(threshold)
    hot = (t >= limit) if inclusive else (t > limit)
    warm = (t >= limit * WARNING_FRACTION) if inclusive else (t > limit * WARNING_FRACTION)
    return F.when(F.isnan(t), F.lit(NORMAL)).when(hot, F.lit(ALERT)).when(warm, F.lit(WARNING)).otherwise(F.lit(NORMAL))


def health_score(overheat_count="overheat_count", hot: Column | None = None) -> Column:
    """100 less 5 per recorded overheat (null as 0), less 20 when ``hot``; at least 0."""
    count = F.coalesce(_col(overheat_count), F.lit(0))
    score = F.lit(100) - F.lit(OVERHEAT_PENALTY) * count
    if hot is not None:
        score = score - F.when(F.coalesce(hot, F.lit(False)), F.lit(HOT_PENALTY)).otherwise(0)
    return F.greatest(score, F.lit(0)).cast("int")


def health_status(score="health_score") -> Column:
    s = _col(score)
    return (F.when(s >= HEALTHY_FROM, F.lit(HEALTHY))
            .when(s >= WARNING_FROM, F.lit(WARN_BAND))
            .otherwise(F.lit(CRITICAL)))


def strip_text(c) -> Column:
    """Remove leading and trailing white space of every Unicode kind.

    ``trim`` only removes spaces; tabs, newlines and other Unicode spaces must
    go as well.
    """
    return F.regexp_replace(_col(c), r"^[\p{javaWhitespace}\p{Z}\x{0085}]+|[\p{javaWhitespace}\p{Z}\x{0085}]+$", "")


def name_key(c) -> Column:
    """Name under a case- and accent-insensitive collation, for clash checks."""
    return F.collate(_col(c), "UNICODE_CI_AI")


def utc_wall_clock(c) -> Column:
    """The instant shifted so that formatting in the session zone shows its UTC clock time."""
    return F.to_utc_timestamp(_col(c), F.current_timezone())


def iso_seconds(c) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` in UTC, whatever the session time zone."""
    return F.date_format(utc_wall_clock(c), ISO_SECONDS)


def report_seconds(c) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` in UTC, whatever the session time zone."""
    return F.date_format(utc_wall_clock(c), REPORT_SECONDS)


def not_finite(c) -> Column:
    x = _col(c)
    return F.isnan(x) | (x == F.lit(float("inf"))) | (x == F.lit(float("-inf")))


def temperature_in_range(c) -> Column:
    x = _col(c)
    return (x >= F.lit(MIN_TEMP)) & (x <= F.lit(MAX_TEMP)) & ~F.isnan(x)


def utc_day(c) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / F.lit(86400)).cast("int"))
