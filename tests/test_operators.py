"""Skew-safe trailing windows, sessions, components and de-duplication,
checked against brute force on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F

from payscreen.functions.codec import decode_transactions_checked
from payscreen.operators import trailing
from payscreen.operators.components import connected_components, shared_key_groups
from payscreen.operators.dedup import dedup_messages

T0 = dt.datetime(2026, 3, 4, 0, 0)


def _random_payments(seed=3, n=600):
    rnd = random.Random(seed)
    rows = []
    t = 0.0
    for i in range(n):
        # A hot user holds about half the rows; gaps straddle bucket edges.
        user = "hot" if rnd.random() < 0.5 else f"u{rnd.randint(1, 4)}"
        t += rnd.choice([0, 0, 1.5, 10, 30, 59, 60, 61, 200, 599.999999, 700])
        country = rnd.choice(["FR", "IT", "NO", None])
        rows.append((user, f"t-{i}", T0 + dt.timedelta(seconds=t), country, rnd.choice([1.0, 4.99, 5.0, 20.0, float("nan")])))
        if rnd.random() < 0.1:
            rows.append(rows[-1])
    return rows


def _df(spark, rows):
    return spark.createDataFrame(rows, "user_id string, transaction_id string, event_time timestamp, country string, amount double")


def test_trailing_counts_match_brute_force(spark):
    rows = _random_payments()
    got = trailing.trailing_counts(_df(spark, rows), 60_000_000, bucket_micros=180_000_000)
    got = sorted((r.user_id, r.transaction_id, r.burst_count) for r in got.collect())
    want = []
    for u, tid, t, _, _ in rows:
        n = sum(1 for u2, _, t2, _, _ in rows if u2 == u and t - dt.timedelta(minutes=1) < t2 <= t)
        want.append((u, tid, n))
    assert got == sorted(want)


def test_trailing_distinct_matches_brute_force(spark):
    rows = _random_payments(seed=5)
    got = trailing.trailing_distinct(_df(spark, rows), "country", 300_000_000, bucket_micros=600_000_000)
    got = sorted((r.user_id, r.transaction_id, r.coverage) for r in got.collect())
    want = []
    for u, tid, t, c, _ in rows:
        if c is None:
            continue
        seen = {c2 for u2, _, t2, c2, _ in rows if u2 == u and c2 is not None and t - dt.timedelta(minutes=5) <= t2 <= t}
        want.append((u, tid, len(seen)))
    assert got == sorted(want)


def test_sessions_match_brute_force(spark):
    rows = _random_payments(seed=9)
    got = trailing.burst_sessions(_df(spark, rows).withColumn("location", F.col("country")))
    got = sorted((r.user_id, r.session_start, r.session_end, r.payments) for r in got.collect())
    by_user = defaultdict(list)
    for u, _, t, _, _ in rows:
        by_user[u].append(t)
    want = []
    for u, times in by_user.items():
        times.sort()
        start, last, n = times[0], times[0], 1
        for t in times[1:]:
            if (t - last).total_seconds() > 60:
                if n >= 2:
                    want.append((u, start, last, n))
                start, n = t, 0
            last = t
            n += 1
        if n >= 2:
            want.append((u, start, last, n))
    assert got == sorted(want)


def test_connected_components_match_brute_force(spark):
    rnd = random.Random(11)
    edges = [(f"n{rnd.randint(0, 60):02d}", f"n{rnd.randint(0, 60):02d}") for _ in range(45)]
    # A long chain makes convergence take several rounds.
    edges += [(f"c{i:02d}", f"c{i + 1:02d}") for i in range(30)]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a != b:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    nodes = {x for e in edges if e[0] != e[1] for x in e}
    want = sorted((n, find(n)) for n in nodes)
    got = connected_components(spark.createDataFrame(edges, "a string, b string"))
    assert sorted((r.node, r.component) for r in got.collect()) == want


def test_shared_key_groups(spark):
    rows = [("a", "t1"), ("b", "t1"), ("b", "t2"), ("c", "t2"), ("d", "t3"), ("e", "t4"), ("e", "t4"), ("f", "t4"), ("g", None)]
    got = shared_key_groups(spark.createDataFrame(rows, "user_id string, transaction_id string"), "user_id", "transaction_id")
    got = {r.user_id: (r.group_id, r.group_size, r.shared_ids) for r in got.collect()}
    assert got == {"a": ("a", 3, 1), "b": ("a", 3, 2), "c": ("a", 3, 1), "e": ("e", 2, 1), "f": ("e", 2, 1)}


def test_message_dedup_is_idempotent(spark):
    # Made-up landed messages: a replayed copy, a client retry, and junk.
    t = dt.datetime(2026, 3, 4, 10, 0)
    body = b'{"user_id": "u1", "transaction_id": "t-1", "amount": 5}'
    rows = [
        (0, 1, t, "transactions", None, bytearray(body)),
        (0, 1, t, "transactions", None, bytearray(body)),
        (1, 7, t + dt.timedelta(seconds=3), "transactions", None, bytearray(body)),
        (2, 2, t, "transactions", None, bytearray(b"junk")),
        (2, 3, t, "transactions", None, bytearray(b"junk")),
        (2, 3, t, "transactions", None, bytearray(b"junk")),
    ]
    raw = spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, broker_time timestamp, topic string, msg_key binary, value binary")

    def once(df):
        checked = decode_transactions_checked(df, keep=tuple(df.columns))
        return dedup_messages(checked, F.col("is_object") & F.col("transaction_id").isNotNull())

    first = once(raw)
    keys = sorted((r.kafka_partition, r.kafka_offset) for r in first.collect())
    assert keys == [(0, 1), (2, 2), (2, 3)]
    second = once(first)
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0


def test_session_crossing_buckets_then_restarting_inside_one(spark):
    times = [i * 30 for i in range(50)]          # one session over 25 minutes
    times += [times[-1] + 90 + i for i in (0, 5)]  # a new session, same bucket
    rows = [("u", f"t-{i}", T0 + dt.timedelta(seconds=s), "FR", 1.0) for i, s in enumerate(times)]
    got = trailing.burst_sessions(_df(spark, rows).withColumn("location", F.col("country")))
    got = sorted((r.session_start, r.session_end, r.payments) for r in got.collect())
    assert got == [
        (T0, T0 + dt.timedelta(seconds=times[49]), 50),
        (T0 + dt.timedelta(seconds=times[50]), T0 + dt.timedelta(seconds=times[51]), 2),
    ]


def test_sessions_are_dealt_to_more_tasks_as_payments_grow(spark, monkeypatch):
    monkeypatch.setattr(trailing, "PAYMENTS_PER_TASK", 10)
    # Each user pays every 50 seconds in two places, with a break after every fifth payment.
    tx = spark.range(400).selectExpr(
        "concat('u', id % 20) as user_id", "timestamp_seconds(1e9 + 50 * (id div 20) + 100 * (id div 100)) as event_time",
        "concat('p', id div 20 % 2) as location", "double(id div 20 % 5) as amount")
    out = trailing.burst_sessions(tx)
    assert {tuple(r)[3:] for r in out.collect()} == {(5, 2, 5, 10.0)} and out.count() == 80
    assert "hashpartitioning(user_id" in (plan := out._jdf.queryExecution().toString()) and ", 41), REPARTITION_BY_NUM" in plan
