"""Decoding every landed message matches a plain-Python decoder."""

from __future__ import annotations

import math
import os

import pytest

from payscreen.plans import screening
from tests.reference_decode import decode_transaction, parse_object

FIELDS = ("user_id", "transaction_id", "amount", "currency", "timestamp", "location", "method", "event_time")


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decode_matches_python(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    raw = spark.read.parquet(f"{data_dir}/payment_events.parquet").select("kafka_partition", "kafka_offset", "value").collect()
    want = {}
    for r in raw:
        want.setdefault((r.kafka_partition, r.kafka_offset), decode_transaction(r.value))
    got = screening.decode_transactions(spark, data_dir).collect()
    assert len(got) == len(raw)
    mismatches = []
    for r in got:
        w = want[(r.kafka_partition, r.kafka_offset)]
        for f in FIELDS:
            if not _same(r[f], w[f]):
                mismatches.append((r.kafka_partition, r.kafka_offset, f, r[f], w[f]))
    assert not mismatches, f"{len(mismatches)} differences, e.g. {mismatches[:5]}"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quarantine_matches_python(spark, data_root, folder):
    from payscreen.plans import reports

    data_dir = os.path.join(data_root, folder)
    raw = spark.read.parquet(f"{data_dir}/payment_events.parquet").select("kafka_partition", "kafka_offset", "value").collect()
    want = {}
    for r in raw:
        obj = parse_object(r.value)
        d = decode_transaction(r.value)
        reason = ("not_object" if obj is None else "no_user" if d["user_id"] is None else
                  "no_amount" if d["amount"] is None else "no_event_time" if d["event_time"] is None else None)
        if reason:
            want[(r.kafka_partition, r.kafka_offset)] = want.get((r.kafka_partition, r.kafka_offset), []) + [reason]
    got = {}
    for r in reports.payload_quarantine(spark, data_dir).collect():
        got[(r.kafka_partition, r.kafka_offset)] = got.get((r.kafka_partition, r.kafka_offset), []) + [r.reason]
    assert got == want
