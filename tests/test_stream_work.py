"""Streams spread heavy work over all cores and look again only at the few rows that can count."""

import datetime as dt

from thermograph import schemas
from thermograph.session import gather
from thermograph.streaming import ingest, tables, views

START = dt.datetime(2024, 3, 1, 12)


def test_few_rows_lie_in_few_partitions(spark):
    totals = gather(spark.range(0, 500, 1, 300))
    assert totals.rdd.getNumPartitions() == 16
    assert totals.count() == 500


def test_messages_of_one_file_are_spread(spark, tmp_path):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        messages = [(seq, START, "{}") for seq in range(1, 101)]  # made up for this test
        spark.createDataFrame(messages, schemas.READING_PAYLOADS).coalesce(1).write.parquet(str(tmp_path / "feed"))
        parts = ingest.dealt_out(spark.read.parquet(str(tmp_path / "feed"))).rdd.glom().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert max(map(len, parts)) < 50
    assert sorted(r.seq for part in parts for r in part) == list(range(1, 101))


def test_tally_judges_spread_messages(spark, tmp_path, monkeypatch):
    dealt, whole = [], ingest.dealt_out
    monkeypatch.setattr(ingest, "dealt_out", lambda batch: dealt.append(1) or whole(batch))
    feed, machines, out, checkpoint = (str(tmp_path / n) for n in ("feed", "machines", "out", "checkpoint"))
    spark.createDataFrame([(1, "M", 50.0, "Hall", 0, START)], schemas.EQUIPMENT).write.parquet(machines)
    body = '{"equipment_id": 1, "current_temp": 20.5}'  # made up for this test
    spark.createDataFrame([(1, START, body), (2, START, "{}")], schemas.READING_PAYLOADS).write.parquet(feed)
    ingest.start_summary(spark, feed, machines, out, checkpoint, trigger={"availableNow": True}).awaitTermination()
    assert dealt
    assert [tuple(r) for r in tables.read_latest(spark, out, ingest.SUMMARY_SCHEMA, "bucket_start").collect()] == [
        (START, 1, 1)]


def test_last_times_hold_all_that_is_kept(spark):
    # Four readings a second, one of them stored twice, and a machine with a single reading.
    rows = [(k, 1, float(k), START + dt.timedelta(seconds=k // 4)) for k in range(40)]
    rows += [rows[-1], (100, 2, 5.0, START)]
    readings = spark.createDataFrame(rows, schemas.TELEMETRY)
    last = views.last_times(readings, 3)
    assert sorted(r.log_id for r in last.collect()) == [*range(28, 40), 39, 100]
    for n in (3, 6):
        kept = views.keep_newest(views.last_times(readings, n), n)
        assert sorted(kept.collect()) == sorted(views.keep_newest(readings, n).collect())
