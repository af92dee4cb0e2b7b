"""Look-back rules deal readings out by machine and hour, however the registry is joined."""

import re

import pytest

from thermograph.operators import profiles, readings
from thermograph.sources.tables import load


def _first_window_shuffles(plan: str) -> list[str]:
    """For each window over raw readings, the keys of the nearest shuffle below it."""
    found, lines = [], plan.splitlines()
    for i, line in enumerate(lines):
        if re.search(r"Window \[.*(lag|dense_rank|row_number)\(", line) and "log_id" in line:
            below = next(x for x in lines[i:] if "Exchange hashpartitioning" in x)
            found.append(re.search(r"hashpartitioning\((.*), \d+\)", below).group(1))
    return found


@pytest.mark.parametrize("job", [readings.evaluate_readings, profiles.breach_episodes])
def test_windows_split_a_busy_machine_when_the_registry_is_large(spark, sf01, job):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        frame = job(load(spark, sf01, "telemetry"), load(spark, sf01, "equipment"))
        plan = frame._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    keys = _first_window_shuffles(plan)
    assert keys and all("equipment_id" in k and "_bucket" in k for k in keys), keys
