"""Registry jobs against a plain-Python statement of the request rules."""

import duckdb
import pytest
from pyspark.sql import functions as F

from feed_rules import (finite, fold, judge_patches, judge_registrations, load_object,
                        normalize_document, request_fields, text)
from thermograph.operators import registry as ops
from thermograph.plans import registry

FOLDERS = ["sf01", "odd"]


def _rows(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    return con.execute(sql.format(d=data_dir)).fetchall()


@pytest.fixture(scope="module", params=FOLDERS)
def data_dir(request):
    return request.getfixturevalue(request.param)


def _registry(data_dir):
    return {r[0]: (r[1], r[2], r[3]) for r in _rows(
        data_dir, "SELECT equipment_id, name, max_temp_threshold, location "
                  "FROM '{d}/equipment.parquet'")}


def test_parse_registrations(spark, data_dir):
    got = {r.seq: r for r in registry.parse_registrations(spark, data_dir).collect()}
    for seq, body in _rows(data_dir, "SELECT seq, body FROM '{d}/registrations.parquet'"):
        ok, f = request_fields(body)
        row = got[seq]
        assert row.is_object == ok
        if not ok:
            assert not (row.has_name or row.has_threshold or row.has_location)
            continue
        assert (row.has_name, row.name) == (f["name"][0], text(f["name"][1]))
        assert (row.has_location, row.location) == (f["location"][0], text(f["location"][1]))
        assert row.has_threshold == f["max_temp_threshold"][0]
        assert row.max_temp_threshold == finite(f["max_temp_threshold"][1])


def test_parse_patches_keep_absent_and_null_apart(spark, data_dir):
    got = {r.seq: r for r in registry.parse_patches(spark, data_dir).collect()}
    for seq, target, body in _rows(
            data_dir, "SELECT seq, equipment_id, body FROM '{d}/equipment_patches.parquet'"):
        ok, f = request_fields(body)
        row = got[seq]
        assert row.equipment_id == target and row.is_object == ok
        if ok:
            assert row.has_location == f["location"][0]
            assert row.location == text(f["location"][1])


def test_check_name_and_location(spark, data_dir):
    names = {r.seq: (r.name, r.error) for r in registry.check_name(spark, data_dir).collect()}
    locs = {r.seq: (r.location, r.error) for r in
            registry.check_location(spark, data_dir).collect()}
    for seq, body in _rows(data_dir, "SELECT seq, body FROM '{d}/registrations.parquet'"):
        obj = load_object(body)
        if obj is None:
            assert seq not in names and seq not in locs
            continue
        n = text(obj.get("name"))
        n = n.strip() if n is not None else None
        assert names[seq] == (n, "name_empty" if not n else
                              "name_too_long" if len(n) > 100 else None)
        loc = text(obj.get("location"))
        loc = loc.strip() if loc is not None else None
        assert locs[seq] == (loc, "location_empty" if not loc else
                             "location_too_long" if len(loc) > 100 else None)


def test_patches(spark, data_dir, tmp_path):
    reg = _registry(data_dir)
    rows = _rows(data_dir, "SELECT seq, equipment_id, body FROM '{d}/equipment_patches.parquet'")
    outcomes, after = judge_patches(rows, reg)
    got = {r.seq: r.error for r in registry.patch_outcomes(spark, data_dir).collect()}
    assert got == outcomes
    new = {r.equipment_id: (r.name, r.max_temp_threshold, r.location) for r in
           registry.patch_equipment(spark, data_dir, registry_path=str(tmp_path / "reg"),
                                    outcomes_path=str(tmp_path / "out")).collect()}
    assert new == after
    written = {r.seq: r.error for r in spark.read.parquet(str(tmp_path / "out")).collect()}
    assert written == outcomes


def test_normalize_registry(spark, data_dir):
    want = []
    for doc_id, body in _rows(data_dir, "SELECT doc_id, body FROM '{d}/registry_docs.parquet'"):
        want += [(doc_id,) + item for item in normalize_document(body)]
    got = [tuple(r) for r in registry.normalize_registry(spark, data_dir).collect()]
    assert sorted(got) == sorted(want)


def test_check_registry(spark, data_dir):
    reg = _rows(data_dir, "SELECT equipment_id, name, max_temp_threshold, location "
                          "FROM '{d}/equipment.parquet'")
    keys = {}
    for eid, name, _, _ in reg:
        keys.setdefault(fold(name), []).append(eid)
    want = set()
    for eid, name, thr, loc in reg:
        if not name.strip():
            want.add((eid, "name_empty"))
        if len(name) > 100:
            want.add((eid, "name_too_long"))
        if len(keys[fold(name)]) > 1:
            want.add((eid, "name_taken"))
        if thr != thr or thr < -273.15 or thr > 200:
            want.add((eid, "threshold_out_of_range"))
        if loc is not None and len(loc) > 100:
            want.add((eid, "location_too_long"))
    got = {tuple(r) for r in registry.check_registry(spark, data_dir).collect()}
    assert got == want


def test_migration_of_a_six_column_table_fills_only_null_locations(spark):
    # Made-up registry rows for the test: null, empty and set locations.
    six = spark.createDataFrame(
        [(1, "A", 80.0, None, 3, None), (2, "B", 70.0, "", None, None),
         (3, "C", 60.0, "Dock", 1, None)],
        "equipment_id long, name string, max_temp_threshold double, location string, "
        "overheat_count int, created_at timestamp")
    got = {r.equipment_id: (r.location, r.overheat_count) for r in
           ops.migrate_registry(six).collect()}
    assert got == {1: ("Not Specified", 3), 2: ("", None), 3: ("Dock", 1)}


def test_lookup_reports_misses_once(spark, sf01):
    got = {r.requested_id: r.found for r in
           registry.lookup_equipment(spark, sf01, ids=[1, 1, 0, -1, 10**9]).collect()}
    assert got == {1: True, 0: False, -1: False, 10**9: False}


def test_search_by_id_and_substring(spark, sf01):
    by_id = registry.search_equipment(spark, sf01, "7").select("equipment_id").collect()
    ids = {r.equipment_id for r in by_id}
    assert 7 in ids
    everything = registry.search_equipment(spark, sf01, "").count()
    assert everything == spark.read.parquet(f"{sf01}/equipment.parquet").count()
    accent = registry.search_equipment(spark, sf01, "SÉCHOIR").where(
        F.col("name").contains("chinery")).count()
    assert accent == 0


def test_registry_document_defaults_and_dropped_items(spark):
    # Made-up fetched documents: falsy fields fall back, an id of 0 drops the item,
    # a truncated document yields nothing, and "equipment" wins over "data" even empty.
    docs = spark.createDataFrame(
        [(1, None, '{"items": [{"id": 7, "max_temp_threshold": 0}, {"id": 0}]}'),
         (2, None, '{"equipment": [], "data": [{"id": 5}]}'),
         (3, None, '[{"Equipment_ID": 9, "Name": "", "name": "Oven", "Location": "Dock"}]'),
         (4, None, '{"equipment": [{"id": 3'),
         (5, None, '{"id": "12", "location": null}')],
        "doc_id long, fetched_at timestamp, body string")
    got = sorted(tuple(r) for r in ops.normalize_registry(docs).collect())
    assert got == [(1, 0, 7, "Equipment #7", 80.0, "Unknown"),
                   (3, 0, 9, "Oven", 80.0, "Dock"),
                   (5, 0, 12, "Equipment #12", 80.0, "Unknown")]


def test_patch_field_rules(spark):
    # Made-up registry and patch requests.
    eq = spark.createDataFrame([(1, "Motor A", 80.0, "Hall", 2, None),
                                (2, "Motor B", 70.0, "Dock", 0, None)],
                               "equipment_id long, name string, max_temp_threshold double, "
                               "location string, overheat_count int, created_at timestamp")
    patches = spark.createDataFrame(
        [(1, None, 1, '{"name": "  "}'),
         (2, None, 1, '{"name": " ", "max_temp_threshold": 95}'),
         (3, None, 1, '{"max_temp_threshold": 95, "location": " "}'),
         (4, None, 2, '{"name": "mötor a"}'),
         (5, None, 2, '{"location": "Roof", "max_temp_threshold": "60.5"}'),
         (6, None, 0, '{"name": "X"}'),
         (7, None, 9, '{"name": "X"}'),
         (8, None, 2, '{}')],
        "seq long, ts timestamp, equipment_id long, body string")
    outcomes = {r.seq: r.error for r in ops.patch_outcomes(patches, eq).collect()}
    assert outcomes == {1: "nothing_to_update", 2: None, 3: "location_empty", 4: "name_taken",
                        5: None, 6: "id_not_positive", 7: "unknown_equipment",
                        8: "invalid_body"}
    after = {r.equipment_id: (r.name, r.max_temp_threshold, r.location, r.overheat_count)
             for r in ops.patch_equipment(patches, eq).collect()}
    assert after == {1: ("Motor A", 95.0, "Hall", 2), 2: ("Motor B", 60.5, "Roof", 0)}
