"""Edges of the fleet's timeline."""

import datetime as dt
import math

from thermograph import schemas
from thermograph.operators.timeline import fleet_timeline


def at(hour, minute=0):
    return dt.datetime(2026, 3, 2, hour, minute)


def test_creation_ties_and_silence(spark):
    machines = [(1, "a", 80.0, None, 0, None), (2, "b", 80.0, "", 0, at(2, 30)), (3, "c", 80.0, "hall", 0, at(1)),
                (4, "d", 80.0, "yard", 0, at(9))]
    readings = [(1, 1, 90.0, at(1)), (2, 1, 75.0, at(1)), (2, 1, 75.0, at(1)), (3, 1, math.nan, at(3, 59)),
                (4, 2, 90.0, at(1, 1)), (5, 9, 90.0, at(0)), (6, 3, 90.0, None)]
    equipment = spark.createDataFrame(machines, schemas.EQUIPMENT)
    telemetry = spark.createDataFrame(readings, schemas.TELEMETRY)
    got = {(r.moment.hour, r.location): tuple(r)[2:] for r in fleet_timeline(telemetry, equipment).collect()}
    away = "Not Specified"
    assert got == {(1, away): (1, 1, 1, 0), (2, away): (1, 1, 1, 0), (3, away): (2, 2, 1, 0), (4, away): (2, 1, 0, 1),
                   **{(hour, "hall"): (1, 0, 0, 1) for hour in (1, 2, 3, 4)}}
    assert fleet_timeline(telemetry.where("false"), equipment).count() == 0
    assert fleet_timeline(telemetry, equipment.where("false")).count() == 0
