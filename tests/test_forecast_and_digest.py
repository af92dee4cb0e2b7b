"""The breach forecast against what happened, and the daily digest against the alerts it lists."""

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from thermograph.operators import forecast, latest
from thermograph.operators.profiles import breach_episodes
from thermograph.plans import alerts, fleet
from thermograph.sources.tables import load


def test_forecast_beats_the_average_and_covers_every_machine(spark, sf01):
    rows = fleet.breach_forecast(spark, sf01).collect()
    assert len(rows) == 8 * load(spark, sf01, "equipment").count()
    assert all(0 <= r.risk <= 1 for r in rows)
    seen = [(r.risk, r.breached) for r in rows if r.breached is not None]
    p = sum(b for _, b in seen) / len(seen)
    assert sum((risk - b) ** 2 for risk, b in seen) / len(seen) <= 0.85 * p * (1 - p)


def test_later_readings_change_no_earlier_risk(spark, sf01):
    equipment, telemetry = load(spark, sf01, "equipment"), load(spark, sf01, "telemetry")
    newest = dt.date(2026, 3, 15)

    def risks(readings):
        found = forecast.breach_forecast(forecast.daily_breaches(readings, equipment), equipment, newest)
        return {(r.equipment_id, r.day): r.risk for r in found.where("day <= '2026-03-12'").collect()}
    later = F.col("ts") >= "2026-03-12"
    changed = telemetry.withColumn("current_temp", F.when(later, F.lit(199.0)).otherwise(F.col("current_temp")))
    assert risks(telemetry) == risks(changed) == risks(telemetry.where(~later))
    assert forecast.breach_forecast(forecast.daily_breaches(telemetry.where("false"), equipment), equipment,
                                    None).count() == 0


def test_only_events_since_a_time_are_added(spark, sf01):
    equipment, telemetry = load(spark, sf01, "equipment"), load(spark, sf01, "telemetry")
    episodes = breach_episodes(telemetry, equipment)
    since = dt.datetime(2026, 3, 10)
    got = latest.overheat_counts(equipment, telemetry, episodes, since).agg(F.sum("new_events")).first()[0]
    assert got == episodes.where("start_ts >= '2026-03-10'").count() > 0


def test_digest_lists_every_alert_once(spark, sf01, tmp_path):
    path = str(tmp_path / "digest")
    for _ in range(2):
        got = alerts.alert_digest(spark, sf01, "a@example.com, b@example.com,a@example.com", path).collect()
    emitted = defaultdict(list)
    names = {r.equipment_id: (r.name, r.location) for r in load(spark, sf01, "equipment").collect()}
    for r in alerts.throttle_alerts(spark, sf01).orderBy("ts", "log_id").withColumn("day", F.to_date("ts")).collect():
        emitted[r.day].append((r.log_id, r.equipment_id, *names[r.equipment_id], r.ts, r.alert_type, r.current_temp,
                               r.max_temp_threshold))
    assert {(r.recipient, r.day): [tuple(a) for a in r.alerts] for r in got} == {
        (who, day): rows for who in ("a@example.com", " b@example.com") for day, rows in emitted.items()}
    assert len(got) == 2 * len(emitted)
    for r in got:
        assert r.alert_count == len(r.alerts) == len(r.body.split("\n"))
        assert str(r.day) in r.subject and str(r.alert_count) in r.subject
        assert all(a.name in line and str(a.current_temp) in line for a, line in zip(r.alerts, r.body.split("\n")))
