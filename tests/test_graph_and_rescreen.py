"""Shared transaction id groups and the topic rescreen, against brute force."""

from __future__ import annotations

import os
from collections import defaultdict

import duckdb
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from payscreen.operators import components
from payscreen.plans import reports, screening
from payscreen.plans.sql import reference_queries
from tests.compare import assert_same_rows, duckdb_rows
from tests.reference_decode import decode_transaction

FOLDERS = ["sf0.01", "odd"]


def _dir(data_root, folder):
    d = os.path.join(data_root, folder)
    if not os.path.isdir(d):
        pytest.skip(f"no {folder}")
    return d


@pytest.mark.parametrize("folder", FOLDERS)
def test_shared_transaction_id_groups(spark, data_root, folder):
    d = _dir(data_root, folder)
    pay = spark.read.parquet(f"{d}/payments.parquet").select("user_id", "transaction_id").collect()
    users_of = defaultdict(set)
    for r in pay:
        if r.user_id is not None and r.transaction_id is not None:
            users_of[r.transaction_id].add(r.user_id)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    shared = defaultdict(int)
    for tid, users in users_of.items():
        if len(users) < 2:
            continue
        users = sorted(users)
        for u in users:
            shared[u] += 1
            a, b = find(users[0]), find(u)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for u in shared:
        groups[find(u)].append(u)
    want = [{"user_id": u, "group_id": min(m), "group_size": len(m), "shared_ids": shared[u]}
            for m in groups.values() for u in m]
    got = reports.shared_transaction_id_groups(spark, d)
    assert_same_rows(got, pd.DataFrame(want, columns=["user_id", "group_id", "group_size", "shared_ids"]))


@pytest.mark.parametrize("folder", FOLDERS)
def test_topic_rescreen_equals_rules_over_decoded_messages(spark, data_root, folder):
    d = _dir(data_root, folder)
    rows = spark.read.parquet(f"{d}/payment_events.parquet").select("value").collect()
    decoded = [decode_transaction(r.value) for r in rows]
    names = ("user_id", "transaction_id", "amount", "currency", "timestamp", "location", "method")
    table = pa.table({n: pa.array([x[n] for x in decoded], pa.float64() if n == "amount" else pa.string()) for n in names})
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.register("payments_frame", table)
    con.execute("CREATE TABLE payments AS SELECT * FROM payments_frame")
    con.execute(f"CREATE VIEW city_countries AS SELECT * FROM read_parquet('{d}/city_countries.parquet')")
    want = duckdb_rows(con, reference_queries()["combined_alerts"])
    got = screening.topic_dump_rescreen(spark, d)
    assert_same_rows(got, want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_delivery_reconciliation(spark, data_root, folder):

    from collections import Counter

    from tests.reference_decode import decode_alert

    d = _dir(data_root, folder)

    def key(kind, user, tid, event_time, window_start):
        if kind == "high_value":
            if event_time is not None:
                event_time = event_time.replace(microsecond=event_time.microsecond // 1000 * 1000)
            return (kind, user, tid, event_time, None)
        return (kind, user, None, None, window_start)

    expected = Counter(key(r.fraud_type, r.user_id, r.transaction_id, r.event_time, r.window_start)
                       for r in screening.topic_dump_rescreen(spark, d).collect())
    delivered = Counter()
    for r in spark.read.parquet(f"{d}/alert_messages.parquet").select("value").collect():
        a = decode_alert(r.value)
        if a["fraud_type"] is not None:
            delivered[key(a["fraud_type"], a["user_id"], a["transaction_id"], a["event_time"], a["window_start"])] += 1
    want = Counter(
        (k, expected[k], delivered[k], "missing" if delivered[k] < expected[k] else "extra")
        for k in set(expected) | set(delivered) if expected[k] != delivered[k]
    )
    got = Counter(((r.fraud_type, r.user_id, r.transaction_id, r.event_time, r.window_start), r.expected, r.delivered, r.status)
                  for r in reports.alert_delivery_reconciliation(spark, d).collect())
    assert got == want



def test_edges_of_a_busy_node_are_split_over_tasks(spark):
    hub = spark.range(1, 200_001).select(F.col("id").alias("a"), F.lit(0).cast("long").alias("b"))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        linked = components._large_star(hub.repartition(16).checkpoint())
        assert len(linked.collect()) == 200_000
        assert "skew=true" in linked._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
