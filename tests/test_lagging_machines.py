"""A machine far behind the others loses no reading in the stream."""

import datetime as dt

from thermograph.streaming import detection

START = dt.datetime(2024, 3, 1, 12)


def _land(spark, folder, rows):
    (spark.createDataFrame(rows, "log_id long, equipment_id long, current_temp double, ts timestamp")
     .coalesce(1).write.mode("append").parquet(folder))


def test_machines_days_behind_and_long_silences(spark, tmp_path):
    landing, out, checkpoint = (str(tmp_path / n) for n in ("landing", "out", "checkpoint"))
    # Machine 1 runs three days ahead of machine 2, then reports a time before its own newest one.
    legs = [[(1, 1, 50.0, START + dt.timedelta(days=3))],
            [(2, 1, 50.0, START + dt.timedelta(days=9))],
            [(3, 2, 40.0, START), (4, 2, 55.0, START + dt.timedelta(seconds=10))],
            [(5, 1, 90.0, START + dt.timedelta(days=8)), (4, 2, 55.0, START + dt.timedelta(seconds=10))]]
    for leg in legs:
        _land(spark, landing, leg)
        detection.start_rapid_heating(spark, landing, out, checkpoint, files_per_batch=1,
                                      trigger={"availableNow": True}).awaitTermination()
    got = spark.read.schema(detection.RAPID_SCHEMA).parquet(out).orderBy("log_id").collect()
    assert [(r.log_id, r.late, r.change, r.rapid_heating) for r in got] == [
        (1, False, 0.0, False), (2, False, 0.0, False), (3, False, 0.0, False),
        (4, False, 15.0, True), (5, True, None, False)]


def test_readings_landing_after_a_higher_id_are_late_and_copies_dropped(spark, tmp_path):
    landing, out, checkpoint = (str(tmp_path / n) for n in ("landing", "out", "checkpoint"))
    first, second, third, fourth = ((k, 1, 40.0 + 15 * k, START + dt.timedelta(seconds=10 * k)) for k in range(1, 5))
    for leg in ([first, third], [second, first, third], [second, fourth, fourth]):
        _land(spark, landing, leg)
        detection.start_rapid_heating(spark, landing, out, checkpoint, files_per_batch=1,
                                      trigger={"availableNow": True}).awaitTermination()
    got = spark.read.schema(detection.RAPID_SCHEMA).parquet(out).orderBy("log_id").collect()
    assert [(r.log_id, r.late, r.change) for r in got] == [
        (1, False, 0.0), (2, True, None), (3, False, 30.0), (4, False, 15.0)]
