"""Rendezvous sharding: placement law, weights, growth and slots."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from payscreen.llm import sharding


def _place(spark, keys, weights):
    rows = spark.createDataFrame([(k,) for k in keys], "k long")
    return {r.k: r.s for r in rows.select("k", sharding.shard_of(F.col("k"), weights).alias("s")).collect()}


def test_a_new_shard_takes_records_only_into_itself(spark):
    old, new = _place(spark, range(4000), [1.0] * 9), _place(spark, range(4000), [1.0] * 10)
    moved = {k for k in old if old[k] != new[k]}
    assert {new[k] for k in moved} == {9}
    assert 300 < len(moved) < 500


def test_weights_set_the_shares(spark):
    share = Counter(_place(spark, range(8000), [1.0, 3.0, 0.0]).values())
    assert share[2] == 0
    assert 2.7 < share[1] / share[0] < 3.3


def test_slots_are_gapless_with_null_and_repeated_keys(spark):
    keys = [None] * 50 + [7] * 70 + list(range(300))
    rows = spark.createDataFrame([(k, "x") for k in keys], "k long, slot_note string")
    placed = rows.withColumn("shard", sharding.shard_of(F.col("k"), [1.0] * 4))
    found = defaultdict(list)
    out = sharding.with_slots(placed, "shard", ["k"], blocks=5).collect()
    for r in out:
        found[r.shard].append(r.slot)
    assert len(out) == len(keys)
    assert all(sorted(v) == list(range(len(v))) for v in found.values())


def test_shards_are_written_whole(spark, scratch):
    rows = spark.range(100).withColumn("shard", sharding.shard_of(F.col("id"), [1.0] * 3))
    sharding.write_shards(rows, "shard", f"{scratch}/out", files_per_shard=2)
    assert spark.read.parquet(f"{scratch}/out").select("id", "shard").exceptAll(rows).count() == 0


def test_empty_table(spark):
    rows = spark.createDataFrame([], "k long").withColumn("shard", sharding.shard_of(F.col("k"), [1.0]))
    assert sharding.with_slots(rows, "shard", ["k"]).count() == 0
