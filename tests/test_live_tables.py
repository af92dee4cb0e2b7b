"""Tables kept by streams: small writes, repeated micro-batches, and a registry that changes."""

import datetime as dt

from thermograph import schemas
from thermograph.operators.fleet import fleet_overview
from thermograph.streaming import tables, views

START = dt.datetime(2026, 3, 2)


def test_table_equals_a_dictionary_after_every_batch(spark, tmp_path):
    root, schema, want = str(tmp_path / "table"), "k long, v long", {}
    for batch in range(9):
        changed = {k: 100 * batch + k for k in range(50) if k % 7 == batch % 7 or k == batch}
        want |= changed
        for _ in range(2):  # a repeated micro-batch changes nothing
            tables.upsert(spark, root, batch, spark.createDataFrame(list(changed.items()), schema), "k")
        rows = tables.read_latest(spark, root, schema, "k").collect()
        assert len(rows) == len(want) and dict(map(tuple, rows)) == want
        if batch % 2 == 0:
            assert spark.read.parquet(f"{root}/v={batch}").count() == len(changed)
    assert tables.read_latest(spark, str(tmp_path / "none"), schema, "k").count() == 0


def test_overview_follows_the_registry_and_writes_only_changes(spark, tmp_path):
    def machine(k, name, limit=50.0):
        return k, name, limit, "Hall", 0, START
    registries = [[machine(k, f"M{k}") for k in range(40)],
                  [machine(k, f"M{k}") for k in range(40)],
                  [machine(k, f"M{k}", 20.0 if k == 5 else 50.0) for k in range(41) if k != 3]]
    batches = [[(k, k, 40.0, START) for k in range(30)],
               [(100, 3, 60.0, START), (101, 3, 61.0, START), (102, 99, 1.0, START)],
               [(103, 7, 45.0, START + dt.timedelta(seconds=9)), (104, 7, 1.0, None)]]
    out, seen = str(tmp_path / "out"), []
    for batch_id, (machines, readings) in enumerate(zip(registries, batches)):
        path = str(tmp_path / f"registry-{batch_id}")
        registry = spark.createDataFrame(machines, schemas.EQUIPMENT)
        registry.write.parquet(path)
        seen += readings
        views.merge_batch(spark, spark.createDataFrame(readings, schemas.TELEMETRY), batch_id, out, path)
        want = fleet_overview(registry, spark.createDataFrame(seen, schemas.TELEMETRY))
        assert sorted(map(repr, views.current_overview(spark, out).collect())) == sorted(map(repr, want.collect()))
    # The last one wrote the machine with a reading, the changed, the new and the removed one.
    assert spark.read.parquet(f"{out}/overview/v=2").count() == 4
