"""Deletes, id changes, retention and the written outputs of the maintenance jobs."""

import csv
import datetime as dt
import glob
import io
import json

import duckdb
import pytest
from thermograph.plans import fleet

FOLDERS = ["sf01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def data_dir(request):
    return request.getfixturevalue(request.param)


def _q(sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    return con.execute(sql).fetchall()


def _replay(changes, registered):
    """Plain statement of the id-change rules: verdicts and original id -> final id."""
    holder = {i: i for i in registered}
    verdicts = {}
    for seq, old, new in sorted(changes):
        if new <= 0:
            verdicts[seq] = "id_not_positive"
        elif old not in holder:
            verdicts[seq] = "unknown_equipment"
        elif new != old and new in holder:
            verdicts[seq] = "id_in_use"
        else:
            verdicts[seq] = None
            if new != old:
                holder[new] = holder.pop(old)
    return verdicts, {orig: now for now, orig in holder.items() if now != orig}


@pytest.mark.parametrize("single_file", [True, False])
def test_report_csv_dialect(spark, sf01, tmp_path, single_file):
    report = fleet.fleet_report(spark, sf01, csv_path=str(tmp_path / "csv"), single_file=single_file)
    parts = sorted(glob.glob(str(tmp_path / "csv" / "part-*.csv")))
    assert len(parts) == 1 or not single_file
    ids = []
    for part in parts:
        raw = open(part, "rb").read()
        assert raw.startswith("Equipment_ID,Equipment_Name,Location,Max_Threshold_°C,Overheat_Count,"
                              "Health_Score,Current_Temp_°C,Last_Reading_Timestamp\r\n".encode())
        assert b"\n" not in raw.replace(b"\r\n", b"")
        rows = list(csv.reader(io.StringIO(raw.decode("utf-8"), newline="")))
        ids += [int(r[0]) for r in rows[1:]]
    assert ids == sorted(ids) and len(ids) == report.count()


def test_documents_keep_nulls(spark, sf01, tmp_path):
    docs = fleet.overview_documents(spark, sf01, json_path=str(tmp_path / "o")).collect()
    parsed = [json.loads(r.doc) for r in docs]
    silent = [d for d in parsed if d["Current_Temp"] is None]
    assert silent and all("Timestamp" in d and d["Trend_Data"]["temps"] == [] for d in silent)
    lines = [json.loads(line) for p in glob.glob(str(tmp_path / "o" / "part-*"))
             for line in open(p)]
    assert len(lines) == len(docs)
    detail = [json.loads(r.doc) for r in
              fleet.detail_documents(spark, sf01, json_path=str(tmp_path / "d")).collect()]
    for d in detail:
        stamps = [h["Timestamp"] for h in d["recent_telemetry"]]
        assert stamps == sorted(stamps, reverse=True)
        assert d["trend_data"]["timestamps"] == sorted(d["trend_data"]["timestamps"])
