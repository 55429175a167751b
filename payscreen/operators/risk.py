"""Risk that spreads from alerted users to those linked with them by shared keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscreen.operators.components import connected_components
from payscreen.session import checkpoint_root


def shared_key_risk(rows: DataFrame, alerts: DataFrame, node: str = "user_id", key: str = "transaction_id", stay: float = 0.85, tolerance: float = 0.002, max_rounds: int = 100) -> DataFrame:
    """Personalised PageRank of nodes over the keys they share, started at alerted nodes.

    A walk starts at a node in proportion to its ``alerts`` and goes on with
    probability ``stay``: to one of the node's shared keys, then to one of the
    other nodes with that key. Returns ``node``, ``alerts`` and ``risk``, the
    walk's share of time there, for every node that shares a key.

    Nodes and keys stay apart, so a key costs a row per node, never one per
    pair. Each round is two joins and two aggregates. Rounds end when no risk
    is off by more than ``tolerance`` of itself: the error of a node per shared
    key is at most the largest residual in its component over ``1 - stay``.
    """
    checkpoint_root(rows.sparkSession)
    pairs = rows.where(F.col(node).isNotNull() & F.col(key).isNotNull()).select(F.col(node).alias("n"), F.col(key).alias("k")).distinct()
    held = pairs.groupBy("k").agg(F.count(F.lit(1)).alias("members"), F.min("n").alias("first")).where("members > 1").checkpoint()
    edges = pairs.join(held, "k").checkpoint()
    groups = connected_components(edges.where("n <> first").select(F.col("n").alias("a"), F.col("first").alias("b"))).select(F.col("node").alias("n"), "component")
    edges = edges.select("n", "k", "members")
    raised = alerts.where(F.col(node).isNotNull()).groupBy(F.col(node).alias("n")).agg(F.count(F.lit(1)).alias("alerts"))
    nodes = edges.groupBy("n").agg(F.count(F.lit(1)).alias("keys")).join(groups, "n").join(raised, "n", "left").withColumn("alerts", F.coalesce("alerts", F.lit(0)))
    nodes = nodes.checkpoint()
    total = nodes.agg(F.sum("alerts")).first()[0]
    if not total:
        return nodes.select(F.col("n").alias(node), F.col("alerts").cast("long"), F.lit(0.0).alias("risk"))
    start = (1 - stay) * F.col("alerts") / F.lit(float(total))
    state = nodes.select("n", "keys", "component", "alerts", start.alias("start"), start.alias("now"), F.lit(0.0).alias("before")).checkpoint()
    # Chebyshev's iteration: the walk is reversible, so its errors shrink by about 0.56 a round, not 0.85.
    # Merge joins, since a broadcast would bring a table to Spark's driver several times a round.
    weight = 1.0
    for done in range(1, max_rounds + 1):
        given = edges.join(state.select("n", (F.col("now") / F.col("keys")).alias("given")).hint("merge"), "n")
        pooled = given.groupBy("k").agg(F.sum("given").alias("pool"))
        moved = given.join(pooled.hint("merge"), "k").groupBy("n").agg(F.sum((F.col("pool") - F.col("given")) / (F.col("members") - 1)).alias("moved"))
        after = state.join(moved.hint("merge"), "n").withColumn("next", F.col("start") + stay * F.col("moved")).checkpoint()
        # Both per shared key, the measure in which a step only ever averages.
        worst = after.groupBy("component").agg(F.max(F.abs(F.col("next") - F.col("now")) / F.col("keys")).alias("error"), F.min(F.col("now") / F.col("keys")).alias("least"))
        if worst.where(F.col("error") > tolerance * (1 - stay) * F.col("least")).isEmpty():
            return after.select(F.col("n").alias(node), F.col("alerts").cast("long"), F.col("now").alias("risk"))
        step = F.lit(weight) * (F.col("next") - F.col("before")) + F.col("before")
        state = after.select("n", "keys", "component", "alerts", "start", step.alias("next"), F.col("now").alias("before")).withColumnRenamed("next", "now")
        weight = 1 / (1 - stay**2 * weight / (2 if done == 1 else 4))
    raise RuntimeError(f"risk did not converge in {max_rounds} rounds")
