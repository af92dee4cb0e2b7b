"""Detection streams keep nothing in memory that grows with the history."""

import datetime as dt

import pytest

from thermograph import schemas
from thermograph.streaming import detection

START = dt.datetime(2024, 3, 1, 12)


@pytest.mark.parametrize("alerts", [False, True])
def test_ids_seen_stay_on_disk(spark, tmp_path, alerts):
    feed, machines, out, checkpoint = (str(tmp_path / n) for n in ("feed", "machines", "out", "checkpoint"))
    spark.createDataFrame([(1, "M", 50.0, "Hall", 0, START)], schemas.EQUIPMENT).write.parquet(machines)
    for first in (1, 3):  # the second leg repeats a reading of the first
        spark.createDataFrame([(k, 1, 60.0, START + dt.timedelta(minutes=10 * k)) for k in range(first, first + 3)],
                              schemas.TELEMETRY).write.mode("append").parquet(feed)
        run = (detection.start_alerts(spark, feed, machines, out, checkpoint, trigger={"availableNow": True}) if alerts
               else detection.start_rapid_heating(spark, feed, out, checkpoint, trigger={"availableNow": True}))
        run.awaitTermination()
        assert not run.lastProgress["stateOperators"]
    got = sorted(r.log_id for r in spark.read.parquet(out).collect())
    assert got == ([1, 3, 5] if alerts else [1, 2, 3, 4, 5])
