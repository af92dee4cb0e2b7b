"""Boundary cases of the thermal, health, detection and cooldown rules on small built rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from thermograph.functions import rules
from thermograph.operators import fleet, latest, readings

T0 = dt.datetime(2026, 3, 2, 23, 59, 0)
READING = "log_id long, equipment_id long, current_temp double, ts timestamp"
REGISTRY = ("equipment_id long, name string, max_temp_threshold double, location string, "
            "overheat_count int, created_at timestamp")


def _readings(spark, rows):
    return spark.createDataFrame(rows, READING)


def _machine(spark, threshold=80.0, count=0, eid=1):
    return spark.createDataFrame([(eid, "Press 1", threshold, "Hall", count, T0)], REGISTRY)


def test_thermal_bands(spark):
    df = spark.createDataFrame([(t, 100.0) for t in (90.0, 90.01, 100.0, 100.01, None)],
                               "current_temp double, max_temp_threshold double")
    server = [r[0] for r in df.select(rules.thermal_status()).collect()]
    assert server == ["NORMAL", "WARNING", "WARNING", "ALERT", "NORMAL"]
    sender = spark.createDataFrame([(t, 100.0) for t in (89.99, 90.0, 100.0)],
                                   "current_temp double, max_temp_threshold double")
    assert [r[0] for r in sender.select(rules.thermal_status(inclusive=True)).collect()] == [
        "NORMAL", "WARNING", "ALERT"]


def test_no_warning_band_at_or_below_zero(spark):
    df = spark.createDataFrame([(t, limit) for limit in (0.0, -18.0)
                                for t in (-30.0, -18.0, -17.0, -1.0, 0.0, 1.0)],
                               "current_temp double, max_temp_threshold double")
    assert "WARNING" not in {r[0] for r in df.select(rules.thermal_status()).collect()}


def test_health_bands(spark):
    df = spark.createDataFrame([(c,) for c in (None, 4, 5, 10, 11, 21)], "overheat_count int")
    got = df.select(rules.health_score().alias("s")).select(
        "s", rules.health_status("s")).collect()
    assert [tuple(r) for r in got] == [(100, "Healthy"), (80, "Healthy"), (75, "Warning"),
                                       (50, "Warning"), (45, "Critical"), (0, "Critical")]


# Detection and cooldown timeline of one machine with threshold 80 (seconds, temp).
TIMELINE = [(0, 40), (10, 50), (20, 56), (80, 67), (139, 78), (150, 81), (1038, 82),
            (1039, 95), (1050, 80)]


def _timeline(spark, eid=1, start=T0):
    return _readings(spark, [(i + 1, eid, float(t), start + dt.timedelta(seconds=s))
                             for i, (s, t) in enumerate(TIMELINE)])


@pytest.mark.parametrize("bucket", [60, 3600, 10**9])
def test_rapid_heating_timeline(spark, bucket):
    got = readings.rapid_heating(_timeline(spark), bucket_seconds=bucket).orderBy(
        "log_id").collect()
    assert [r.change for r in got] == [0.0, 10.0, 6.0, 0.0, 11.0, 3.0, 0.0, 13.0, -15.0]
    assert [r.rapid_heating for r in got] == [False] * 4 + [True] + [False] * 2 + [True, False]


def test_trend_direction(spark):
    rows = [(i + 1, 1, float(t), T0 + dt.timedelta(hours=5 * i))
            for i, t in enumerate([50, 50.5, 51.25, 50.75, 50])]
    got = readings.trend_direction(_readings(spark, rows), bucket_seconds=60).orderBy(
        "log_id").collect()
    assert [r.direction for r in got] == ["stable", "stable", "rising", "stable", "falling"]
    assert got[0].change is None


def _hundred_and_one(spark):
    return _readings(spark, [(i, 1, float(i), T0 + dt.timedelta(seconds=7 * i))
                             for i in range(1, 102)])


def test_history_and_trend_depth(spark):
    tel = _hundred_and_one(spark)
    hist = latest.recent_history(tel).orderBy("rank").collect()
    assert [r.log_id for r in hist] == list(range(101, 1, -1))
    trend = latest.trend_series(tel).first()
    assert trend.temps == [float(i) for i in range(82, 102)]


@pytest.mark.parametrize("bucket", [5, 60, 3600])
def test_rolling_trend_reaches_across_buckets(spark, bucket):
    tel = _hundred_and_one(spark)
    got = {r.log_id: r.trend_temps for r in
           readings.rolling_trend(tel, bucket_seconds=bucket).collect()}
    for i in (1, 2, 19, 20, 21, 57, 101):
        assert got[i] == [float(j) for j in range(max(1, i - 19), i + 1)]


def test_lookback_ignores_copies_and_ties(spark):
    base = T0
    rows = [(1, 1, 10.0, base), (2, 1, 11.0, base), (2, 1, 11.0, base),
            (3, 1, 12.0, base + dt.timedelta(seconds=60)), (4, 1, 30.0, None)]
    got = {r.log_id: (r.prev_log_id, r.prev_temp) for r in
           readings.previous_reading(_readings(spark, rows)).collect()}
    assert got == {1: (None, None), 2: (1, 10.0), 3: (None, None)}


def test_latest_keeps_ties_and_silent_machines(spark):
    tel = _readings(spark, [(1, 1, 50.0, T0), (2, 1, 85.0, T0 + dt.timedelta(seconds=5)),
                            (3, 1, 60.0, T0 + dt.timedelta(seconds=5))])
    eq = _machine(spark, count=1).unionByName(_machine(spark, eid=2))
    over = fleet.fleet_overview(eq, tel).collect()
    assert [(r.equipment_id, r.current_temp) for r in over] in (
        [(1, 85.0), (1, 60.0), (2, None)], [(1, 60.0), (1, 85.0), (2, None)])
    hot = [r for r in over if r.current_temp == 85.0][0]
    assert (hot.status, hot.health_score, hot.health_status) == ("ALERT", 75, "Warning")
    silent = [r for r in over if r.equipment_id == 2][0]
    assert silent.status == "NORMAL" and silent.trend_temps == [] and silent.health_score == 100
    detail = {r.equipment_id: r for r in fleet.equipment_detail(eq, tel).collect()}
    assert detail[1].health_score == 95 and detail[1].health_status == "Healthy"
    report = {(r.equipment_id, r.current_temp): r for r in fleet.fleet_report(eq, tel).collect()}
    assert report[(2, "N/A")].last_reading_timestamp == "N/A"
    assert report[(1, "85.0")].health_score == 75


def test_rounding_is_half_away_from_zero_on_the_decimal_form(spark):
    tel = _readings(spark, [(1, 1, 10.0, T0), (2, 1, 22.675, T0 + dt.timedelta(seconds=1))])
    got = readings.evaluate_readings(tel, _machine(spark)).orderBy("log_id").collect()
    assert got[1].rate_of_change == 12.68 and got[1].rapid_heating


def test_utc_day_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(1,)], "x int").select(
            rules.utc_day(F.timestamp_seconds(F.lit(1772496000 - 1))).alias("d"))
        assert df.first().d == dt.date(2026, 3, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("bucket", [30, 3600])
def test_breach_runs_cross_buckets(spark, bucket):
    from thermograph.operators.profiles import breach_episodes
    temps = [70, 85, 86, 90, 70, 81, 82, 79, 95]
    tel = _readings(spark, [(i + 1, 1, float(t), T0 + dt.timedelta(seconds=20 * i))
                            for i, t in enumerate(temps)])
    got = sorted((r.first_log_id, r.last_log_id, r.peak_temp, r.readings, r.duration_seconds)
                 for r in breach_episodes(tel, _machine(spark), bucket_seconds=bucket).collect())
    assert got == [(2, 4, 90.0, 3, 40), (6, 7, 82.0, 2, 20), (9, 9, 95.0, 1, 0)]


def test_silent_equipment_includes_machines_that_never_reported(spark):
    eq = _machine(spark, eid=1).unionByName(_machine(spark, eid=2)).unionByName(
        _machine(spark, eid=3))
    since = T0 + dt.timedelta(hours=1)
    tel = _readings(spark, [(1, 1, 50.0, T0), (2, 2, 50.0, T0), (3, 2, 51.0, since),
                            (4, 1, 52.0, None)])
    got = {r.equipment_id: r.last_ts for r in fleet.silent_equipment(eq, tel, since).collect()}
    assert got == {1: T0, 3: None}
