"""Streaming scenarios: window closing, late rows, restart and fan-out.

Each test writes made-up landed topic files, one file per micro-batch, with
increasing modification times, and runs the pipeline with availableNow.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

from payscreen.functions.codec import decode_alerts
from payscreen.sources.topic import Topic, read_stream

T0 = dt.datetime(2026, 3, 4, 10, 0, tzinfo=dt.timezone.utc)
ONCE = {"availableNow": True}


class TopicFolder:
    """Made-up transaction messages written as landed topic files."""

    def __init__(self, folder):
        self.folder = folder
        self.n = 0
        self.offset = 0
        os.makedirs(folder, exist_ok=True)

    def add(self, rows):
        """rows: (user, seconds after T0 or None, amount, location)."""
        values = []
        for user, sec, amount, location in rows:
            msg = {"user_id": user, "transaction_id": f"t-{self.offset}", "amount": amount, "currency": "EUR",
                   "location": location, "method": "paypal"}
            if sec is not None:
                msg["timestamp"] = (T0 + dt.timedelta(seconds=sec)).strftime("%Y-%m-%dT%H:%M:%S.%f")
            values.append(json.dumps(msg).encode())
            self.offset += 1
        k = len(values)
        table = pa.table({
            "kafka_partition": pa.array([0] * k, pa.int32()),
            "kafka_offset": pa.array(range(self.offset - k, self.offset), pa.int64()),
            "broker_time": pa.array([T0] * k, pa.timestamp("us", tz="UTC")),
            "topic": pa.array(["transactions"] * k),
            "msg_key": pa.array([None] * k, pa.binary()),
            "value": pa.array(values, pa.binary()),
        })
        path = os.path.join(self.folder, f"part-{self.n:04d}.parquet")
        pq.write_table(table, path)
        stamp = 1_700_000_000 + self.n * 10
        os.utime(path, (stamp, stamp))
        self.n += 1


def _a(sec, user="a", amount=10.0, location="x"):
    return (user, sec, amount, location)


def test_late_row_report(spark, scratch):
    from payscreen.streaming import lateness

    topic = TopicFolder(f"{scratch}/topic")
    for b in [[_a(1)], [_a(900, "z")], [_a(2)], [_a(3)]]:
        topic.add(b)
    raw = read_stream(spark, Topic("landed", topic.folder), max_per_trigger=1)
    lateness.start_late_row_report(raw, f"{scratch}/report", f"{scratch}/ckpt", trigger=ONCE).awaitTermination()
    rows = lateness.read_late_rows(spark, f"{scratch}/report").collect()
    assert [(r.batch_id, r.user_id, r.dropped_in_batch) for r in rows] == [(3, "a", 1)]
    assert rows[0].lost_rules == ["high_frequency", "location_anomaly", "country_anomaly"]
