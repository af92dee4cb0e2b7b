"""Which machines will exceed their threshold on the coming day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermograph.functions import rules
from thermograph.operators.readings import registered

PAST_DAYS = 7
# How many days of the fleet's average a machine's own record is weighed against, at least and at most.
FEWEST_DAYS, MOST_DAYS = 0.5, 200.0


def daily_breaches(telemetry: DataFrame, equipment: DataFrame) -> DataFrame:
    """Per registered machine and UTC day with readings: whether any was above the threshold.

    Copies of a reading don't change the answer, so they needn't be told apart.
    """
    rows = registered(telemetry.where("ts IS NOT NULL").select("equipment_id", "current_temp", "ts"), equipment,
                      "max_temp_threshold")
    return (rows.groupBy("equipment_id", rules.utc_day("ts").alias("day"))
            .agg(F.max(rules.above("current_temp", "max_temp_threshold")).alias("breached")))


def breach_forecast(breaches: DataFrame, equipment: DataFrame, newest: dt.date | None,
                    past_days: int = PAST_DAYS) -> DataFrame:
    """Chance of a breach per machine for the day after ``newest`` and for the ``past_days`` up to it.

    ``breaches`` comes from ``daily_breaches``.  A machine's share of days with
    a breach is drawn towards that of the fleet.  How strongly depends on how far
    machines differ: the more their records spread beyond what chance alone
    would do, the more a machine's own record counts.  All of this rests on days
    before the one forecast.  ``breached`` tells what happened, null without readings.
    """
    if newest is None:
        return equipment.select("equipment_id", F.lit(None).cast("date").alias("day"), F.lit(0.0).alias("risk"),
                                F.lit(None).cast("boolean").alias("breached")).where("false")
    first = newest - dt.timedelta(days=past_days - 1)
    days = F.explode(F.sequence(F.lit(first), F.lit(newest + dt.timedelta(days=1))))
    # Days before the first forecast are summed up first, so that few rows are copied for each forecast.
    known = (breaches.groupBy("equipment_id", F.greatest("day", F.lit(first - dt.timedelta(days=1))).alias("seen"))
             .agg(F.count(F.lit(1)).alias("days"), F.sum(F.col("breached").cast("long")).alias("hits"))
             .select("*", days.alias("day")).where("seen < day")
             .groupBy("equipment_id", "day").agg(F.sum("days").alias("days"), F.sum("hits").alias("hits")))
    n, hits = F.col("days").cast("double"), F.col("hits").cast("double")
    fleet = known.groupBy("day").agg(
        ((F.sum(hits) + 0.5) / (F.sum(n) + 1)).alias("share"), F.sum(n).alias("n"), F.sum(n * n).alias("nn"),
        F.sum(hits * hits).alias("hh"), F.sum(hits * n).alias("hn"))
    share, variance = F.col("share"), F.col("share") * (1 - F.col("share"))
    spread = F.col("hh") - 2 * share * F.col("hn") + share * share * F.col("nn") - variance * F.col("n")
    alike = F.try_divide(variance * (F.col("nn") - F.col("n")), spread) - 1
    weight = F.when(spread > 0, F.greatest(F.lit(FEWEST_DAYS), F.least(F.lit(MOST_DAYS), alike))).otherwise(MOST_DAYS)
    fleet = fleet.select("day", "share", F.coalesce(weight, F.lit(MOST_DAYS)).alias("weight"))
    share, weight = F.coalesce("share", F.lit(0.5)), F.coalesce("weight", F.lit(1.0))
    return (equipment.select("equipment_id", days.alias("day"))
            .join(known, ["equipment_id", "day"], "left").join(fleet, "day", "left")
            .join(breaches, ["equipment_id", "day"], "left")
            .select("equipment_id", "day",
                    ((F.coalesce("hits", F.lit(0)) + share * weight) / (F.coalesce("days", F.lit(0)) + weight))
                    .alias("risk"), "breached"))
