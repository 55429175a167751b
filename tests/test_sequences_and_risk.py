"""Takeover sequences, alert follow-ups and shared-key risk against plain loops, on made-up payments."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from payscreen.operators.risk import shared_key_risk
from payscreen.sources import sinks
from payscreen.sources.topic import Topic, read_batch, read_stream
from payscreen.streaming import followups

T0 = dt.datetime(2026, 3, 4, 10, 0, tzinfo=dt.timezone.utc)
ONCE = {"availableNow": True}
PLACES = {"Arlen": "AA", "Borum": "BB", "Cast": "CC"}


def write_messages(folder, number, messages):
    """One landed file of made-up messages: (offset, seconds after T0, payload)."""
    os.makedirs(folder, exist_ok=True)
    table = pa.table({
        "kafka_partition": pa.array([0] * len(messages), pa.int32()),
        "kafka_offset": pa.array([o for o, _, _ in messages], pa.int64()),
        "broker_time": pa.array([T0 + dt.timedelta(seconds=s) for _, s, _ in messages], pa.timestamp("us", tz="UTC")),
        "topic": pa.array(["made-up"] * len(messages)),
        "msg_key": pa.array([None] * len(messages), pa.binary()),
        "value": pa.array([json.dumps(p).encode() for _, _, p in messages], pa.binary()),
    })
    path = os.path.join(folder, f"part-{number:04d}.parquet")
    pq.write_table(table, path)
    os.utime(path, (1_700_000_000 + number * 10,) * 2)


def payment(user, seconds, amount, place):
    return {"user_id": user, "amount": amount, "location": place, "timestamp": (T0 + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%dT%H:%M:%S")}


def completes(rows, row, span=3600):
    user, now, amount, _ = row
    own = [r for r in rows if r[0] == user]
    tests = [(t, PLACES[p]) for _, t, a, p in own if 0 < a < 5 and p in PLACES and now - span <= t < now]
    return amount > 1000 and any(p in PLACES and PLACES[p] != country and t < at <= now for t, country in tests for _, at, _, p in own)


def test_followups_count_each_payment_once(spark, scratch):
    alert = lambda user, kind="high_value": {"user_id": user, "fraud_type": kind}
    alerts = [[(0, 0, alert("a")), (0, 0, alert("a")), (1, 10, alert("b")), (2, 20, alert("c", None))], [(3, 700, alert("a", "high_frequency"))], [(4, 9000, alert("z"))]]
    paid = [
        [(0, 0, payment("a", 0, 10.0, "x")), (1, 1, payment("a", 0, 2000.0, "x")), (1, 1, payment("a", 0, 2000.0, "x")), (2, 30, payment("c", 0, 10.0, "x"))],
        [(3, 600, payment("a", 0, 10.0, "x")), (4, 601, payment("a", 0, 10.0, "x")), (5, 611, payment("b", 0, 10.0, "x")), (6, 701, payment("a", 0, float("nan"), "x"))],
        [(7, 9000, payment("z", 0, 10.0, "x"))],
    ]
    for number, (a, p) in enumerate(zip(alerts, paid, strict=True)):
        write_messages(f"{scratch}/alerts", number, a)
        write_messages(f"{scratch}/payments", number, p)
        if number:
            raw = [read_stream(spark, Topic("landed", f"{scratch}/{t}"), max_per_trigger=1) for t in ("alerts", "payments")]
            sinks.archive_stream(followups.alert_followups(*raw), f"{scratch}/out", f"{scratch}/checkpoint", trigger=ONCE).awaitTermination()
    got = {r.kafka_offset: (r.user_id, r.fraud_type, r.payments, r.high_value) for r in spark.read.parquet(f"{scratch}/out").collect()}
    assert got == {0: ("a", "high_value", 2, 1), 3: ("a", "high_frequency", 1, 1)}


def test_followups_meet_only_alerts_of_nearby_times(spark, scratch):
    # Made-up alerts and payments of one user, one of each a quarter of an hour, and a payment exactly ten minutes after.
    hours = range(0, 200 * 900, 900)
    write_messages(f"{scratch}/alerts", 0, [(i, t, {"user_id": "a", "fraud_type": "high_value"}) for i, t in enumerate(hours)])
    write_messages(f"{scratch}/payments", 0, [(i, t + 600, payment("a", 0, 10.0, "x")) for i, t in enumerate(hours)])
    met = followups.alert_followups(*(read_batch(spark, Topic("landed", f"{scratch}/{t}")) for t in ("alerts", "payments")))
    assert Counter(r.payments for r in met.collect()) == {1: 200}
    join = next(line for line in met._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join Inner" in line)
    assert "(stretch#" in join and "= paid_stretch#" in join


def test_risk_equals_the_dense_solution(spark):
    draw = random.Random(5)
    rows = [(f"u{draw.randint(0, 25)}", f"t{draw.randint(0, 40)}") for _ in range(70)] + [(None, "t1"), ("u1", None), ("lone", "own"), ("p", "pair"), ("q", "pair"), ("p", "pair")]
    alerts = [("u1",), ("u1",), ("u7",), ("p",), ("lone",), (None,)]
    table, raised = spark.createDataFrame(rows, "user_id string, transaction_id string"), spark.createDataFrame(alerts, "user_id string")
    keys = {k: {u for u, x in rows if x == k and u} for _, k in rows if k}
    own = {u: [k for k, m in keys.items() if u in m and len(m) > 1] for u, _ in rows if u}
    users = sorted(u for u, k in own.items() if k)
    step = np.array([[sum(1 / len(own[u]) / (len(keys[k]) - 1) for k in own[u] if v in keys[k] and v != u) for v in users] for u in users])
    start = np.array([sum(a == (u,) for a in alerts) for u in users], float)
    want = np.linalg.solve(np.eye(len(users)) - 0.85 * step.T, 0.15 * start / start.sum())
    got = {r.user_id: r for r in shared_key_risk(table, raised).collect()}
    assert sorted(got) == users and [got[u].alerts for u in users] == start.tolist()
    assert np.allclose([got[u].risk for u in users], want, rtol=0.005, atol=1e-12)
    assert {r.risk for r in shared_key_risk(table, raised.limit(0)).collect()} == {0.0}
    assert shared_key_risk(table.limit(0), raised).count() == 0


def test_rounds_bring_no_table_to_the_driver(spark, monkeypatch):
    rows = spark.range(300).selectExpr("concat('u', id % 100) as user_id", "concat('t', id % 70) as transaction_id")
    kind, plans = type(rows), []
    store = kind.checkpoint

    def checkpoint(self, *args):
        stored = store(self, *args)
        if "next" in self.columns:
            plans.append(self._jdf.queryExecution().executedPlan().toString())
        return stored

    monkeypatch.setattr(kind, "checkpoint", checkpoint)
    risks = [r.risk for r in shared_key_risk(rows, rows.where("user_id < 'u3'").select("user_id")).collect()]
    assert len(risks) == 100 and abs(sum(risks) - 1) < 0.01
    assert plans and not any("BroadcastHashJoin" in plan for plan in plans)
