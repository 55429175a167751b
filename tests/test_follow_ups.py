"""Jobs that follow up on alerts: missed ones, incidents, the refreshed spend model and the compacted archive."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from payscreen.operators import missed, rules
from payscreen.operators.incidents import alert_incidents
from payscreen.plans import delivery, reports, screening
from payscreen.schemas import ALERT_TYPES, COMBINED_ALERT_SCHEMA, HIGH_FREQUENCY, HIGH_VALUE
from payscreen.sources import compaction, sinks, tables
from payscreen.sources.topic import Topic, read_batch

T0 = dt.datetime(2026, 3, 4, 10, 0)
FIVE_MINUTES = dt.timedelta(minutes=5)


def _same(a, b):
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


# Missed alerts


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_missed_alerts_are_those_of_all_rows_without_those_of_timely_rows(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    lookup = tables.city_countries(spark, d)
    rows = tables.materialize(tables.decoded_payment_events(spark, d), "decoded")
    keys = ["fraud_type", "user_id", "window_start"]

    def alerts(minutes: int, only_timely: bool):
        window_end = F.window("event_time", f"{minutes} minutes")["end"]
        kept = rows.withColumn("end", window_end).where(F.expr("broker_time < end + INTERVAL 1 minute")) if only_timely else rows
        found = [rules.high_frequency(kept)] if minutes == 1 else [rules.location_anomaly(kept), rules.country_anomaly(kept, lookup)]
        return rules.combine_alerts(*found).select(*keys, "reason")

    want = []
    for minutes in (1, 5):
        timely = {tuple(r)[:3] for r in alerts(minutes, True).collect()}
        want += [tuple(r) for r in alerts(minutes, False).collect() if tuple(r)[:3] not in timely]
    got = missed.missed_alerts(rows, lookup).select(*keys, "reason").collect()
    assert want and sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_second_run_delivers_no_missed_alert_again(spark, data_root, scratch):
    d = os.path.join(data_root, "sf0.001")
    topic = Topic("jsonl", f"{scratch}/topic")
    runs = [delivery.late_message_missed_alerts(spark, d, f"{scratch}/archive", f"{scratch}/checkpoint", topic) for _ in range(2)]
    _same(*runs)
    found = runs[0].count()
    archived = spark.read.parquet(f"{scratch}/archive")
    assert found > 0 and archived.count() == found and read_batch(spark, topic).count() == found
    assert archived.where("alert_time is null or alert_date is null").isEmpty()


# Incidents


def _expected_incidents(alerts):
    by_user = defaultdict(list)
    for a in alerts:
        if a.user_id is not None and a.alert_time is not None:
            by_user[a.user_id].append(a)
    out = []
    for user, own in by_user.items():
        own.sort(key=lambda a: a.alert_time)
        cases = [[own[0]]]
        for a in own[1:]:
            if a.alert_time - cases[-1][-1].alert_time > FIVE_MINUTES:
                cases.append([])
            cases[-1].append(a)
        for case in cases:
            kinds = [sum(a.fraud_type == kind for a in case) for kind in ALERT_TYPES]
            out.append((user, case[0].alert_time, case[-1].alert_time, len(case), *kinds))
    return sorted(out)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_incidents_match_a_walk_over_each_users_alerts(spark, data_root, scratch, folder):
    d = os.path.join(data_root, folder)
    alerts = screening.combined_alerts(spark, d).select("user_id", "alert_time", "fraud_type").collect()
    got = reports.alert_incidents(spark, d, f"{scratch}/unplaced")
    assert sorted(map(tuple, got.collect())) == _expected_incidents(alerts)
    unplaced = spark.read.parquet(f"{scratch}/unplaced")
    assert unplaced.count() == sum(a.user_id is None or a.alert_time is None for a in alerts)


def test_a_gap_of_exactly_five_minutes_joins_and_one_microsecond_more_splits(spark):
    later = T0 + FIVE_MINUTES
    times = [T0, later, later + FIVE_MINUTES + dt.timedelta(microseconds=1)]
    alerts = spark.createDataFrame([("u", t, HIGH_VALUE) for t in times], "user_id string, alert_time timestamp, fraud_type string")
    assert sorted((r.incident_start, r.alerts) for r in alert_incidents(alerts).collect()) == [(T0, 2), (times[2], 1)]


# Spend model


# Archive


def _alerts(spark, days: int, repeats: int):
    rows = [{"user_id": f"u{i}", "fraud_type": HIGH_FREQUENCY, "count": 4, "alert_time": T0 + dt.timedelta(days=i) if i else None}
            for i in range(days)] * repeats
    return sinks.with_alert_date(spark.createDataFrame(rows, COMBINED_ALERT_SCHEMA))


def _append(alerts, path):
    alerts.coalesce(1).write.mode("append").partitionBy("alert_date").parquet(path)


def test_compaction_keeps_every_alert_and_takes_in_later_appends(spark, scratch):
    path, folder = f"{scratch}/archive", f"{scratch}/compacted"
    alerts = _alerts(spark, days=4, repeats=2)
    for _ in range(3):
        _append(alerts, path)
    whole = alerts.unionAll(alerts).unionAll(alerts)
    first = compaction.compact(spark, path, folder)
    assert [tuple(r)[1:] for r in first.collect()] == [(6, 3, 1)] * 4
    _same(compaction.read_archive(spark, path, folder), whole)
    assert [tuple(r)[1:] for r in compaction.compact(spark, path, folder).collect()] == [(6, 1, 1)] * 4

    late = alerts.where("user_id = 'u0' or user_id = 'u1'")
    _append(late, path)
    _same(compaction.read_archive(spark, path, folder), whole.unionAll(late))
    again = compaction.compact(spark, path, folder).sort("alert_date")
    assert [tuple(r)[1:] for r in again.collect()] == [(8, 2, 1), (8, 2, 1), (6, 1, 1), (6, 1, 1)]
    _same(compaction.read_archive(spark, path, folder), whole.unionAll(late))


def test_a_rewrite_that_loses_alerts_is_not_used(spark, scratch, monkeypatch):
    path, folder = f"{scratch}/archive", f"{scratch}/compacted"
    alerts = _alerts(spark, days=2, repeats=2)
    for _ in range(2):
        _append(alerts, path)
    intact = compaction._by_date
    monkeypatch.setattr(compaction, "_by_date", lambda files: intact(files).withColumn("alerts", F.col("alerts") + 1))
    with pytest.raises(RuntimeError):
        compaction.compact(spark, path, folder)
    _same(compaction.read_archive(spark, path, folder), alerts.unionAll(alerts))
