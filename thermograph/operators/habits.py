"""Readings outside what a machine usually shows at that time of day.

Each machine gets a daily curve, a level with one wave per day, fitted to its
recent days before the day judged.  Running sums per machine and day hold all
that a fit needs, so no fit reads the history again.  How far readings stray
from the curve is a matter of each machine's own spread, times a factor that
held 95% of the whole fleet's readings on the days before.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermograph.functions import rules
from thermograph.operators.readings import READING_COLUMNS, drop_copies
from thermograph.session import cut_lineage

# A machine is judged once it has this many readings on earlier days.
FEWEST_READINGS = 100
# Days with readings that a curve and a spread rest on, and calendar days behind the fleet's factor.
RECENT_DAYS = 28
COVERED = 0.95
# Deviation that holds 95% of normally spread values, in units of the median deviation.
NORMAL_FACTOR = 2.9
# Spreads below this many degrees are the sensor's resolution.
FINEST_SPREAD = 0.1
# Hours may deviate from the first fit by this many degrees; what lies beyond counts as that much.
LARGEST_PULL = 2.0
# Widths of the steps in which the fleet's factors are counted, and the last step.
_FACTOR_STEP, _LAST_STEP = 0.05, 2000


def _wave(hour: Column) -> tuple[Column, Column]:
    angle = hour * (2 * math.pi / 24)
    return F.cos(angle), F.sin(angle)


_TERMS = ("n", "y", "c", "s", "cc", "ss", "cs", "cy", "sy")


def _fit(total: str) -> Column:
    """Level and wave as ``struct<a, b, c>`` from the sums in the struct ``total``.

    Waves are drawn towards none while few hours of the day are known.
    """
    total = {name: F.col(total)[name] for name in _TERMS}
    n = total["n"]
    mean = {name: total[name] / n for name in ("y", "c", "s")}

    def spread(product: str, left: str, right: str) -> Column:
        return total[product] - n * mean[left] * mean[right]
    cc, ss, cs = spread("cc", "c", "c") + 1, spread("ss", "s", "s") + 1, spread("cs", "c", "s")
    cy, sy = spread("cy", "c", "y"), spread("sy", "s", "y")
    divisor = cc * ss - cs * cs
    b, c = (cy * ss - sy * cs) / divisor, (sy * cc - cy * cs) / divisor
    return F.struct((mean["y"] - b * mean["c"] - c * mean["s"]).alias("a"), b.alias("b"), c.alias("c"))


def _recent_sums(through: int) -> Column:
    """The sums over the recent days up to ``through`` days from the row's own."""
    recent = Window.partitionBy("equipment_id").orderBy("day").rowsBetween(through - RECENT_DAYS + 1, through)
    return F.struct(*(F.sum(name).over(recent).alias(name) for name in _TERMS))


def _expected(curve: str, hour: Column) -> Column:
    cos, sin = _wave(hour)
    return F.col(curve)["a"] + F.col(curve)["b"] * cos + F.col(curve)["c"] * sin


def _curves(hours: DataFrame) -> DataFrame:
    """Per machine and day: ``before``, the curve of earlier days, and ``after``, with the day itself."""
    cos, sin = _wave(F.col("hour") + 0.5)
    y = F.col("usual")
    terms = {"n": F.lit(1.0), "y": y, "c": cos, "s": sin, "cc": cos * cos, "ss": sin * sin, "cs": cos * sin,
             "cy": cos * y, "sy": sin * y}
    days = hours.groupBy("equipment_id", "day").agg(
        F.sum("readings").alias("readings"), *(F.sum(term).alias(name) for name, term in terms.items()))
    earlier = Window.partitionBy("equipment_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    # Each sum is taken once: the fits name them many times over.
    sums = cut_lineage(days.select("equipment_id", "day", F.coalesce(F.sum("readings").over(earlier), F.lit(0)).alias(
        "known"), _recent_sums(-1).alias("earlier"), _recent_sums(0).alias("all")))
    return sums.select("equipment_id", "day", "known", _fit("earlier").alias("before"), _fit("all").alias("after"))


def _factors(strays: DataFrame) -> DataFrame:
    """Per day, the factor that held the wanted share of the readings of the days before."""
    steps = (strays.groupBy("day", F.least(F.floor(F.col("stray") / _FACTOR_STEP), F.lit(_LAST_STEP)).alias("step"))
             .agg(F.count(F.lit(1)).alias("n")))
    ahead = F.explode(F.sequence(F.date_add("day", 1), F.date_add("day", RECENT_DAYS)))
    steps = steps.select(ahead.alias("day"), "step", "n").groupBy("day", "step").agg(F.sum("n").alias("n"))
    day = Window.partitionBy("day")
    share = F.sum("n").over(day.orderBy("step")) / F.sum("n").over(day)
    return (steps.withColumn("share", share).where(F.col("share") >= COVERED)
            .groupBy("day").agg(((F.min("step") + 1) * _FACTOR_STEP).alias("factor")))


def unusual_readings(telemetry: DataFrame) -> DataFrame:
    """Every timed, finite reading with the range that should hold 95% of its machine's at that time of day.

    A range rests on readings of earlier UTC days alone; without 100 of them it
    is null.  Temperatures that no sensor reports count as the nearest one it can.
    Medians count rounded values, so a busy machine's day takes no more memory than
    there are temperatures.
    """
    seconds = F.unix_seconds("ts")
    # Dealt out once by machine and day, which serves all groups and joins below.
    readings = drop_copies(
        telemetry.where(F.col("ts").isNotNull() & F.col("current_temp").isNotNull() & ~rules.not_finite("current_temp"))
        .select(*READING_COLUMNS, rules.utc_day("ts").alias("day")), "equipment_id", "day").withColumn(
            "hour", F.pmod(seconds, F.lit(86400)) / 3600)
    temp = F.greatest(F.lit(rules.MIN_TEMP), F.least(F.lit(rules.MAX_TEMP), F.col("current_temp")))
    hours = cut_lineage(readings.groupBy("equipment_id", "day", F.floor("hour").alias("hour"))
                        .agg(F.median(F.round(temp, 2)).alias("usual"), F.count(F.lit(1)).alias("readings")))
    # Hours far off a first curve would bend it, so they are drawn closer and the curve is fitted again.
    near = _expected("after", F.col("hour") + 0.5)
    calm = hours.join(_curves(hours).select("equipment_id", "day", "after"), ["equipment_id", "day"]).withColumn(
        "usual", F.greatest(near - LARGEST_PULL, F.least(near + LARGEST_PULL, F.col("usual")))).drop("after")
    curves = cut_lineage(_curves(calm))
    placed = readings.join(curves, ["equipment_id", "day"])
    spreads = placed.groupBy("equipment_id", "day").agg(
        F.median(F.round(F.abs(temp - _expected("after", F.col("hour"))), 2)).alias("spread"),
        F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("equipment_id").orderBy("day").rowsBetween(-RECENT_DAYS, -1)
    spreads = spreads.select("equipment_id", "day", F.greatest(F.lit(FINEST_SPREAD), F.sum(
        F.col("spread") * F.col("n")).over(earlier) / F.sum("n").over(earlier)).alias("spread"))
    judged = placed.where(F.col("known") >= FEWEST_READINGS).join(spreads, ["equipment_id", "day"]).withColumn(
        "expected", _expected("before", F.col("hour")))
    factors = _factors(judged.select("day", (F.abs(temp - F.col("expected")) / F.col("spread")).alias("stray")))
    ranges = curves.where(F.col("known") >= FEWEST_READINGS).join(spreads, ["equipment_id", "day"]).join(
        factors, "day", "left").select("equipment_id", "day", "before", (
            F.col("spread") * F.coalesce("factor", F.lit(NORMAL_FACTOR))).alias("reach"))
    expected = _expected("before", F.col("hour"))
    return (readings.join(ranges, ["equipment_id", "day"], "left")
            .withColumn("low", F.round(expected - F.col("reach"), 3))
            .withColumn("high", F.round(expected + F.col("reach"), 3))
            .select("log_id", "equipment_id", "ts", "current_temp", "low", "high",
                    ((F.col("current_temp") < F.col("low")) | (F.col("current_temp") > F.col("high"))).alias("unusual")))
