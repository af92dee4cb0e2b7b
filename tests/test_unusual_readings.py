"""Usual ranges: how much they hold, how narrow they are, and what they may rest on."""

import datetime as dt
import math
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from thermograph import schemas
from thermograph.operators.habits import FEWEST_READINGS, unusual_readings
from thermograph.sources.tables import load


def test_ranges_hold_readings_and_are_narrow(spark, sf01):
    telemetry = load(spark, sf01, "telemetry")
    rows = unusual_readings(telemetry).collect()
    stored = {r.log_id: r for r in telemetry.where("ts IS NOT NULL AND NOT isnan(current_temp)").collect()}
    assert len(rows) == len(stored) and {r.log_id for r in rows} == set(stored)
    by_day = defaultdict(lambda: defaultdict(list))
    for r in stored.values():
        by_day[r.equipment_id][r.ts.date()].append(r.current_temp)
    plain = {}
    for machine, days in by_day.items():
        earlier = []
        for day in sorted(days):
            if len(earlier) >= FEWEST_READINGS:
                low, high = np.quantile(earlier, [0.025, 0.975])
                plain[machine, day] = high - low
            earlier += days[day]
    ranged = [r for r in rows if r.low is not None]
    assert Counter((r.equipment_id, r.ts.date()) for r in ranged) == {key: len(by_day[key[0]][key[1]]) for key in plain}
    assert all((r.high is None) == (r.low is None) == (r.unusual is None) for r in rows)
    assert all(r.unusual == (not r.low <= r.current_temp <= r.high) for r in ranged)
    assert 0.9 <= sum(not r.unusual for r in ranged) / len(ranged) <= 0.99
    widths = sum(r.high - r.low for r in ranged)
    assert widths <= 0.6 * sum(plain[r.equipment_id, r.ts.date()] for r in ranged)


def test_later_readings_change_no_range(spark, sf01):
    telemetry = load(spark, sf01, "telemetry")
    later = F.col("ts") >= "2026-03-08"

    def ranges(readings):
        found = unusual_readings(readings).where("ts < '2026-03-08' AND low IS NOT NULL")
        return {r.log_id: (r.low, r.high) for r in found.collect()}
    changed = telemetry.withColumn("current_temp", F.when(later, F.lit(150.0)).otherwise(F.col("current_temp")))
    assert ranges(telemetry) == ranges(changed) == ranges(telemetry.where(~later)) != {}


def test_odd_readings(spark):
    """A constant machine, copies, values that aren't finite, and one that no sensor reports."""
    start = dt.datetime(2026, 3, 2)
    rows = [(k, 1, 50.0, start + dt.timedelta(minutes=k)) for k in range(100)]
    rows += [(200, 1, 50.0, start + dt.timedelta(days=1)), (201, 1, 1e300, start + dt.timedelta(days=1)),
             (202, 1, math.nan, start + dt.timedelta(days=1)), (203, 1, math.inf, start), (204, 1, 50.0, None)]
    readings = spark.createDataFrame(rows + rows[:1], schemas.TELEMETRY)
    got = {r.log_id: r.unusual for r in unusual_readings(readings).collect()}
    assert got == {**{k: None for k in range(100)}, 200: False, 201: True}
    fewer = readings.where("log_id != 7")
    assert unusual_readings(fewer).where("low IS NOT NULL").count() == 0
    assert unusual_readings(readings.where("false")).count() == 0
