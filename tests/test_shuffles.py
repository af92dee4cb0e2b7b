"""Plans over all readings: what is grouped before a shuffle, and how often readings are shuffled."""

import re

import pytest

from thermograph.operators import habits, readings
from thermograph.sources.tables import load


def _plan(spark, frame) -> list[str]:
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # shows shuffles that are used again
    try:
        return frame()._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)


def _below_shuffles(plan: list[str]) -> list[list[str]]:
    """For each scan of the readings, the steps between it and the nearest shuffle above."""
    scans = [i for i, line in enumerate(plan) if "Scan parquet" in line and "log_id" in line]
    return [plan[max(j for j in range(i) if "Exchange" in plan[j]):i] for i in scans]


@pytest.mark.parametrize("job", [readings.flag_critical])
def test_copies_are_sought_after_the_shuffle(spark, sf01, job):
    plan = _plan(spark, lambda: job(load(spark, sf01, "telemetry"), load(spark, sf01, "equipment")))
    found = _below_shuffles(plan)
    assert found and not any("Aggregate" in step for steps in found for step in steps)
    assert not any(re.search(r" HashAggregate\(keys=\[log_id", line) for line in plan)


def test_trends_shuffle_the_readings_once(spark, sf01):
    telemetry, equipment = load(spark, sf01, "telemetry"), load(spark, sf01, "equipment")
    for job in (lambda: readings.rolling_trend(telemetry), lambda: readings.evaluate_readings(telemetry, equipment)):
        assert len(_below_shuffles(_plan(spark, job))) == 1


def test_usual_ranges_group_and_join_by_machine_and_day(spark, sf01):
    found = _below_shuffles(_plan(spark, lambda: habits.unusual_readings(load(spark, sf01, "telemetry"))))
    assert found and all(re.search(r"hashpartitioning\(equipment_id#\w+, day#", steps[0]) for steps in found)
