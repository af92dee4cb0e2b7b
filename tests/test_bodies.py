"""Verdicts on unusual request bodies; all of them are made up for these tests."""

import datetime as dt

import pytest

from thermograph.operators import registry

CASES = [
    ('{"equipment_id": 1, "current_temp": 20} junk', "invalid_body"),
    ('{"equipment_id": 1, "current_temp": 20}]', "invalid_body"),
    ('{"equipment_id": 1, "current_temp": 20}, 3', "invalid_body"),
    ('{"equipment_id": 9, "equipment_id": 1, "current_temp": 20}', None),
    ('{"equipment_id": 1, "current_temp": NaN, "note": "it said: NaN, twice"}', "temp_not_number"),
    ('{"equipment_id": 1, "current_temp": 20, "a": [NaN, -Infinity], "note": "x \\" : NaN,"}', None),
    ('{"equipment_id": 1.00000000001, "current_temp": 20}', "id_not_integer"),
    ('{"equipment_id": 1.000, "current_temp": 20}', None),
    ('{"equipment_id": 99999999999999999999, "current_temp": 20}', "unknown_equipment"),
    ('{"equipment_id": -99999999999999999999, "current_temp": 20}', "id_not_positive"),
    ('{"equipment_id": "99999999999999999999", "current_temp": 20}', "unknown_equipment"),
    ("", "invalid_body"), (None, "invalid_body"), ("null", "invalid_body"), ("NaN", "invalid_body"),
]


@pytest.mark.parametrize("machine", ["3.7", "true"])
def test_registry_items_need_whole_ids(spark, machine):
    docs = spark.createDataFrame([(1, f'[{{"id": {machine}}}, {{"id": "12"}}]')], "doc_id long, body string")
    assert [r.equipment_id for r in registry.normalize_registry(docs).collect()] == [12]


def test_search_for_a_very_long_number(spark):
    machines = spark.createDataFrame([(5, "pump " + "1" * 45, None)], "equipment_id long, name string, location string")
    assert registry.search_equipment(machines, "1" * 45).count() == 1
    assert registry.search_equipment(machines, "+05").count() == 1
