"""Connected components of a large undirected graph, as iterated DataFrame joins.

Uses the alternating large-star / small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014). Each round is a
group-by and a join over the edge list; nothing is collected to the driver
except one boolean per round, and lineage is cut with a reliable checkpoint
each round so a lost executor recomputes one round, not the whole history.

What joins the edges is stored first. A fresh aggregate on the join's key would
tie the join to its partitioning, and a node with very many edges to one task;
against a stored table, adaptive execution can split them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscreen.session import checkpoint_root


def _dedup(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("a") != F.col("b")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    mins = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m")).checkpoint()
    # Every larger neighbour of a node is re-linked to the node's smallest neighbour.
    out = both.where(F.col("b") > F.col("a")).join(mins, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _dedup(out)


def _small_star(edges: DataFrame) -> DataFrame:
    directed = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    mins = directed.groupBy("a").agg(F.min("b").alias("m")).checkpoint()
    joined = directed.join(mins, "a")
    # A node and its smaller neighbours are all linked to the smallest of them.
    out = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
        joined.select(F.col("a"), F.col("m").alias("b"))
    )
    return _dedup(out)


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every edge points from a larger node to a root (a node that
    is never a source): each component is then a star around its minimum."""
    if not edges.where(F.col("a") <= F.col("b")).isEmpty():
        return False
    sources = edges.select("a").distinct()
    targets = edges.select(F.col("b").alias("a")).distinct()
    return targets.join(sources, "a", "left_semi").isEmpty()


def connected_components(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Label every node that has an edge with the smallest node of its component.

    ``edges`` has columns ``a`` and ``b`` (any comparable type; order is
    byte order for strings). Returns ``node``, ``component``. Raises if the
    rounds do not converge within ``max_rounds`` rather than return a partial
    labelling.
    """
    checkpoint_root(edges.sparkSession)
    current = _dedup(edges.select("a", "b")).checkpoint()
    for _ in range(max_rounds + 1):
        # Edges built as stars around each group's smallest node often need
        # no round at all; otherwise each round is checked once it is done.
        if _is_star_forest(current):
            leaves = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
            roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return leaves.unionByName(roots)
        current = _small_star(_large_star(current)).checkpoint()
    raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")


def shared_key_groups(rows: DataFrame, node: str, key: str) -> DataFrame:
    """Group nodes that share a key value, directly or through other nodes.

    Each key value links its nodes as a star around the smallest of them, so
    a value shared by many nodes adds one edge per node, never all pairs.
    Output: ``node``, group_id (smallest node of the group), group_size,
    shared_ids (distinct keys the node shares with another node), for groups
    of two or more nodes.
    """
    pairs = rows.where(F.col(node).isNotNull() & F.col(key).isNotNull()).select(
        F.col(node).alias("n"), F.col(key).alias("k")
    ).distinct()
    per_key = pairs.groupBy("k").agg(F.min("n").alias("root"), F.count(F.lit(1)).alias("nodes"))
    checkpoint_root(rows.sparkSession)
    # Both the edges and the counts below read the shared pairs.
    shared = pairs.join(per_key.where(F.col("nodes") >= 2).checkpoint(), "k").checkpoint()
    edges = shared.where(F.col("n") != F.col("root")).select(F.col("n").alias("a"), F.col("root").alias("b"))
    labels = connected_components(edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("group_size")).checkpoint()
    shared_ids = shared.groupBy("n").agg(F.count(F.lit(1)).alias("shared_ids"))
    out = labels.join(sizes, "component").join(shared_ids, labels["node"] == shared_ids["n"])
    return out.select(
        F.col("node").alias(node),
        F.col("component").alias("group_id"),
        F.col("group_size").cast("long"),
        F.col("shared_ids").cast("long"),
    )
