"""Thinned histories: what was dropped can be rebuilt, and nothing is kept needlessly."""

import datetime as dt
import math
import random
from collections import defaultdict

import pytest

from thermograph import schemas
from thermograph.operators.thinning import thin_history
from thermograph.sources.tables import load

SLACK = 1e-6
START = dt.datetime(2026, 3, 2)


@pytest.fixture
def many_partitions(spark):
    """Keep even small tables in several partitions, so that machines cross their borders."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def passes_near(readings, start, end, tolerance):
    first, last = readings[start], readings[end]
    if not (math.isfinite(first.current_temp) and math.isfinite(last.current_temp)):
        return end == start + 1
    span = (last.ts - first.ts).total_seconds()
    for r in readings[start + 1:end]:
        share = (r.ts - first.ts).total_seconds() / span if span else 0
        line = first.current_temp + share * (last.current_temp - first.current_temp)
        if not abs(r.current_temp - line) <= tolerance:
            return False
    return True


def check(telemetry, tolerance=0.5, **options):
    """Compare the kept readings with both rules; returns how many there are."""
    stored = {r.log_id: r for r in telemetry.collect()}
    rows = thin_history(telemetry, tolerance, **options).collect()
    kept = {r.log_id for r in rows}
    assert len(rows) == len(kept)
    assert all(repr(r) == repr(stored[r.log_id]) for r in rows)
    assert {k for k, r in stored.items() if r.ts is None} <= kept
    machines = defaultdict(list)
    for r in stored.values():
        if r.ts is not None:
            machines[r.equipment_id].append(r)
    for readings in machines.values():
        readings.sort(key=lambda r: (r.ts, r.log_id))
        places = [k for k, r in enumerate(readings) if r.log_id in kept]
        assert places[0] == 0 and places[-1] == len(readings) - 1
        assert all(passes_near(readings, a, b, tolerance + SLACK) for a, b in zip(places, places[1:]))
        assert not any(passes_near(readings, a, b, tolerance - SLACK) for a, b in zip(places, places[2:]))
    return len(kept)


def test_stored_readings(spark, sf01, odd, many_partitions):
    for folder in (sf01, odd):
        telemetry = load(spark, folder, "telemetry")
        assert check(telemetry) < 0.9 * telemetry.count()


@pytest.mark.parametrize("margin", [2, 3, 32])
def test_machines_across_many_partitions(spark, many_partitions, margin):
    """A constant, a smooth and a noisy machine, each with readings that share a second."""
    noise = random.Random(5)
    shapes = [lambda k: 20.0, lambda k: 50 + 20 * math.sin(k / 90), lambda k: noise.gauss(40, 0.3),
              lambda k: 30 + 0.4 * (-1) ** k]
    rows = [(4000 * machine + k, machine, shape(k), START + dt.timedelta(seconds=7 * (k // 2)))
            for machine, shape in enumerate(shapes) for k in range(4000 if machine else 3000)]
    assert check(spark.createDataFrame(rows, schemas.TELEMETRY).repartition(5), margin=margin) < 8000
    flat = spark.createDataFrame(rows[:3000], schemas.TELEMETRY)
    assert check(flat, margin=margin) == 2


def test_odd_readings(spark, many_partitions):
    """Copies, values that aren't finite, times that are missing or shared, single readings."""
    temps = [20, 20, 20, math.nan, 20, 20, 20, math.inf, -math.inf, 20, 20.2, 20.4, 25, 20, 20]
    rows = [(k, 1, float(t), START + dt.timedelta(seconds=k // 3)) for k, t in enumerate(temps)]
    rows += [(50, 1, 20.0, None), (51, 2, 20.0, None), (52, 3, 20.0, START), (53, 1, math.nan, None)]
    rows += [(60 + k, 4, 20.0 + k % 2, START) for k in range(9)]
    telemetry = spark.createDataFrame(rows + rows[::2], schemas.TELEMETRY)
    check(telemetry)
    check(telemetry, tolerance=0.0)
    assert thin_history(telemetry.where("false")).count() == 0
