"""Delivery round trips: published messages decode back to what was sent."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from payscreen.functions.codec import decode_alerts, decode_transactions
from payscreen.functions.timeparse import utc_date
from payscreen.plans import delivery, feed, screening
from payscreen.schemas import COMBINED_ALERT_COLUMNS, TRANSACTION_FIELDS


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_replayed_payments_decode_back_exactly(spark, data_root):
    d = os.path.join(data_root, "odd")
    published = delivery.transaction_replay_publish(spark, d)
    back = decode_transactions(published, keep=()).select(*TRANSACTION_FIELDS)
    _same(back, spark.read.parquet(f"{d}/payments.parquet").select(*TRANSACTION_FIELDS))
    assert published.where(F.col("key").isNotNull()).count() == 0


def test_encoded_alerts_decode_back(spark, data_root):
    d = os.path.join(data_root, "odd")
    messages = feed.encode_alert_messages(spark, d)
    back = decode_alerts(messages, keep=()).select(*COMBINED_ALERT_COLUMNS)
    cut = {c: F.timestamp_millis(F.unix_millis(c)) for c in ("event_time", "window_start", "alert_time")}
    want = screening.combined_alerts(spark, d).withColumns(cut)
    _same(back.withColumns(cut), want)


def test_backfill_and_archive_hold_the_combined_alerts(spark, data_root):
    d = os.path.join(data_root, "odd")
    combined = screening.combined_alerts(spark, d)
    _same(delivery.fraud_screening_batch(spark, d).select(*COMBINED_ALERT_COLUMNS), combined)
    archived = delivery.alert_parquet_archive(spark, d)
    _same(archived.select(*COMBINED_ALERT_COLUMNS, "alert_date"), combined.withColumn("alert_date", utc_date(F.col("alert_time"))))
