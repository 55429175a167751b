"""Weighted rendezvous hashing of record keys over shards.

Every shard draws a cost for a key from their joint hash, and the cheapest
shard holds the record. A new shard can only win keys for itself, so growing
from ``n`` to ``n + 1`` shards moves about one record in ``n + 1`` and none
between old shards. A shard of twice the weight gets twice the records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0 to ``len(weights) - 1``) that holds ``key``.

    The key's text decides, so ``1`` as int and as long agree. Equal keys
    share a shard, null keys too. Shards of weight 0 get nothing.
    """
    if not weights or min(weights) < 0 or max(weights) == 0:
        raise ValueError("weights must hold a positive number and none below zero")
    shards = F.array(*[F.struct(F.lit(i).alias("shard"), F.lit(float(w)).alias("weight")) for i, w in enumerate(weights) if w])

    def cost(shard: Column) -> Column:
        # The top 53 bits of the hash as a number in (0, 1); -ln of it is exponential.
        bits = F.shiftrightunsigned(F.xxhash64(key.cast("string"), shard["shard"]), 11)
        return -F.ln((bits + F.lit(0.5)) / F.lit(float(1 << 53))) / shard["weight"]

    return F.array_min(F.transform(shards, lambda s: F.struct(cost(s).alias("cost"), s["shard"].alias("shard"))))["shard"]


def with_slots(rows: DataFrame, shard: str, order: Sequence[str], slot: str = "slot", blocks: int = 1024) -> DataFrame:
    """Number the rows of each shard from 0 without gaps, in a new long column ``slot``.

    A shard may hold far more rows than one task can sort, so its rows are
    numbered in ``blocks`` hash blocks, each starting where the counts of the
    blocks before it end. Rows equal in ``order`` take any order among them.
    ``rows`` is read twice; keep it narrow.
    """
    placed = rows.select(F.struct("*").alias("row"), F.col(shard).alias("s"), F.pmod(F.xxhash64(*order), F.lit(blocks)).alias("b"))
    starts = placed.groupBy("s", "b").agg(F.count(F.lit(1)).alias("n")).select(
        F.col("s").alias("s2"),
        F.col("b").alias("b2"),
        (F.sum("n").over(Window.partitionBy("s").orderBy("b")) - F.col("n")).alias("start"),
    )
    within = F.row_number().over(Window.partitionBy("s", "b").orderBy(*[F.col("row")[c] for c in order])) - 1
    numbered = placed.withColumn("i", within).join(starts, F.col("s").eqNullSafe(F.col("s2")) & (F.col("b") == F.col("b2")))
    return numbered.select("row.*", (F.col("start") + F.col("i")).alias(slot))


def write_shards(rows: DataFrame, shard: str, path: str, files_per_shard: int = 1) -> None:
    """Write each shard as ``path/<shard>=<n>/`` in ``files_per_shard`` files; ``path`` must not exist."""
    part = F.pmod(F.xxhash64(*[c for c in rows.columns if c != shard]), F.lit(files_per_shard))
    rows.repartition(shard, part).write.partitionBy(shard).parquet(path)
