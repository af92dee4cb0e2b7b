"""How many machines showed which thermal status at each past moment.

A machine's status changes only where it has new readings, so nothing is looked
up once per machine and moment.  Each machine's readings are cut down to the
newest status before each moment; each of these adds the machine to a count
where it begins and takes it off where the next one begins.  Running totals of
those changes are the counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermograph.functions import rules
from thermograph.operators.readings import registered
from thermograph.session import cut_lineage

STEP_SECONDS = 3600
UNPLACED = "Not Specified"
_STATUSES = {"alert": rules.ALERT, "warning": rules.WARNING, "normal": rules.NORMAL}
_COUNTS = ["machines", *_STATUSES]


def _next_moment(ts: str, step: int) -> Column:
    """The first multiple of ``step`` microseconds at or after a time, in exact whole numbers."""
    at = F.unix_micros(ts)
    return at + F.pmod(-at, F.lit(step))


def _shown(telemetry: DataFrame, equipment: DataFrame, step: int) -> DataFrame:
    """Per machine and moment with new readings before it: 1 for each status at the newest time, else 0."""
    rows = registered(telemetry.where("ts IS NOT NULL").select("equipment_id", "current_temp", "ts"), equipment,
                      "max_temp_threshold").withColumn("status", rules.thermal_status())
    newest = (rows.groupBy("equipment_id", _next_moment("ts", step).alias("moment"))
              .agg(F.max("ts").alias("last"),
                   *(F.max(F.when(F.col("status") == status, F.col("ts"))).alias(name)
                     for name, status in _STATUSES.items())))
    return newest.select("equipment_id", "moment", *(
        F.coalesce(F.col(name) == F.col("last"), F.lit(False)).cast("long").alias(name) for name in _STATUSES))


def fleet_timeline(telemetry: DataFrame, equipment: DataFrame, step_seconds: int = STEP_SECONDS) -> DataFrame:
    """Machines per moment and location, in all and by the status that the dashboard would have shown.

    Moments are the multiples of the step from the oldest to the newest reading of
    a registered machine.  A machine counts from its creation on, as normal until
    its first reading; with several statuses at its newest time it counts under each.
    """
    step = step_seconds * 1_000_000
    shown = cut_lineage(_shown(telemetry, equipment, step))
    first, last = shown.agg(F.min("moment"), F.max("moment")).first()
    # Without readings there are no moments, and the filter below leaves no machine.
    first, last = (0, -step) if first is None else (first, last)
    machines = equipment.select(
        "equipment_id", F.when(F.col("location") != "", F.col("location")).otherwise(UNPLACED).alias("location"),
        F.greatest(F.lit(first), F.coalesce(_next_moment("created_at", step), F.lit(first))).alias("counts_from"))
    silent = equipment.select("equipment_id", F.lit(None).cast("long").alias("moment"), *(
        F.lit(int(name == "normal")).cast("long").alias(name) for name in _STATUSES))
    following = F.lead("moment").over(Window.partitionBy("equipment_id").orderBy(F.asc_nulls_first("moment")))
    spans = (shown.unionByName(silent).withColumn("until", F.coalesce(following, F.lit(last + step)))
             .join(machines, "equipment_id")
             .withColumn("since", F.greatest("moment", "counts_from")).where("since < until")
             .withColumn("machines", F.lit(1).cast("long")))
    changes = spans.select("location", F.explode(F.array(*(
        F.struct(F.col(at).alias("moment"), *((F.col(name) * sign).alias(name) for name in _COUNTS))
        for at, sign in (("since", 1), ("until", -1))))).alias("change")).select("location", "change.*")
    changes = changes.groupBy("location", "moment").agg(*(F.sum(name).alias(name) for name in _COUNTS))
    place = Window.partitionBy("location").orderBy("moment")
    totals = changes.select("location", "moment", F.lead("moment").over(place).alias("until"), *(
        F.sum(name).over(place).alias(name) for name in _COUNTS)).where("machines > 0")
    # Counts hold until the next change.
    moments = F.explode(F.sequence("moment", F.col("until") - step, F.lit(step)))
    return totals.select(moments.alias("at"), "location", *_COUNTS).select(
        F.timestamp_micros("at").alias("moment"), "location", *_COUNTS)
