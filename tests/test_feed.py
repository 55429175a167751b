"""The recent-alert feed, its counters and review fields, on made-up alerts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from payscreen.operators import feed
from payscreen.schemas import COMBINED_ALERT_SCHEMA

T0 = dt.datetime(2026, 3, 4, 10, 0)


def _alerts(spark, rows):
    return spark.createDataFrame(rows, COMBINED_ALERT_SCHEMA)


def _hv(i, amount=1500.0, currency="EUR"):
    t = T0 + dt.timedelta(seconds=i)
    return ("u1", f"t-{i:04d}", amount, currency, t.isoformat(), "Paris", "paypal", t, "high_value",
            f"High amount: ${amount}", None, None, None, None, t)


def _hf(i):
    ws = T0 + dt.timedelta(hours=1, minutes=i)
    return ("u2", None, None, None, None, None, None, None, "high_frequency", "Multiple transactions: 4 in 1 minute",
            ws, 4, None, None, ws + dt.timedelta(minutes=1))


def test_empty_feed_has_one_summary_row(spark):
    summary = feed.feed_summary(feed.recent_alerts(_alerts(spark, []))).collect()
    assert [(r.total_alerts, r.high_value_count) for r in summary] == [(0, 0)]


def test_oldest_of_101_is_dropped(spark):
    recent = feed.recent_alerts(_alerts(spark, [_hv(i) for i in range(101)]))
    rows = recent.orderBy("rank").collect()
    assert len(rows) == 100 and rows[0].transaction_id == "t-0100" and rows[-1].transaction_id == "t-0001"
    assert [r.rank for r in rows] == list(range(1, 101))
    s = feed.feed_summary(recent).first()
    assert (s.total_alerts, s.high_value_count) == (100, 100)


def test_later_windowed_alerts_push_out_high_value(spark):
    recent = feed.recent_alerts(_alerts(spark, [_hv(i) for i in range(60)] + [_hf(i) for i in range(60)]))
    s = feed.feed_summary(recent).first()
    assert (s.total_alerts, s.high_value_count) == (100, 40)


def test_review_fields(spark):
    clock = F.timestamp_micros(F.lit(int(dt.datetime(2026, 3, 9, 12, 0, 0, 900000, tzinfo=dt.timezone.utc).timestamp() * 1e6)))
    recent = feed.recent_alerts(_alerts(spark, [_hv(1), _hf(1), _hv(2, 1000.01, "USD")]))
    details = {r.rank: r for r in feed.alert_details(feed.stamp_received(recent, clock)).collect()}
    assert details[1].review_amount is None and details[1].fraud_type == "high_frequency"
    assert details[2].review_amount == "$1000.01 USD"
    assert details[3].review_amount == "$1500 EUR" and details[3].reason == "High amount: $1500.0"
    assert {r.received_at for r in details.values()} == {"2026-03-09 12:00:00"}


def test_alerts_without_type_stay_out(spark):
    bad = (None,) * 15
    recent = feed.recent_alerts(_alerts(spark, [_hv(1), bad]))
    assert recent.count() == 1
