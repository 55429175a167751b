"""Near-duplicate embeddings by an epsilon grid order join.

On the unit sphere a cosine of at least ``c`` means a distance of at most
``sqrt(2 - 2c)``. Vectors are projected on the leading principal directions,
which never lengthens a distance, and sorted by the grid cells of that width
that they fall in. The sorted sequence is cut into blocks; only blocks whose
cells touch are joined, by halving both sides again and again, leaving out
halves that lie too far apart, down to small matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payscreen.operators.components import connected_components
from payscreen.sources.tables import materialize

BLOCK, LEAF = 512, 128
GRID_DIMENSIONS = 4


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _name(*columns: Column) -> Column:
    """128 bits that stand for the columns' values."""
    return F.unhex(F.concat(*[F.lpad(F.hex(F.xxhash64(F.lit(i), *columns)), 16, "0") for i in range(2)]))


def _directions(vectors: DataFrame, sampled: int) -> np.ndarray:
    """Principal directions of a sample. They decide how much is left out, never what is found."""
    rows = vectors.orderBy("node").limit(sampled).select("vector").collect()
    sizes = [len(r.vector) for r in rows]
    size = max(set(sizes), key=sizes.count, default=0)
    if not size:
        return np.zeros((0, GRID_DIMENSIONS))
    unit = _unit(np.array([r.vector for r in rows if len(r.vector) == size], np.float64))
    found = np.linalg.svd(unit - unit.mean(axis=0), full_matrices=False)[2][:GRID_DIMENSIONS].T
    return np.pad(found, ((0, 0), (0, GRID_DIMENSIONS - found.shape[1])))


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scaling by the largest component first keeps squares of extreme values finite.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _projected(unit: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Places on the grid's axes; vectors of an unusual size are not told apart."""
    return unit @ directions if unit.shape[1] == len(directions) else np.zeros((len(unit), GRID_DIMENSIONS))


def _to_cells(directions: np.ndarray, width: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, values = [], []
            for vector in batch.column(3).to_pylist():
                unit = _unit(np.array([vector], np.float64))
                cells.append(np.floor(_projected(unit, directions)[0] / width).astype(np.int32).tolist())
                values.append(unit.tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(cells, pa.list_(pa.int32())), pa.array(values, pa.binary())], ["part", "node", "copies", "cells", "unit"])

    return run


_BLOCKS = "part binary, block binary, low array<int>, high array<int>, nodes array<binary>, copies array<bigint>, units binary"


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut sorted vectors into blocks of one part each."""
    for batch in batches:
        parts = batch.column(0).to_pylist()
        cuts = [0, *(i for i in range(1, len(parts)) if parts[i] != parts[i - 1]), len(parts)]
        out = []
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            for begin in range(start, end, BLOCK):
                rows = batch.slice(begin, min(BLOCK, end - begin))
                nodes, cells = rows.column(1).to_pylist(), np.array(rows.column(3).to_pylist())
                out.append((parts[begin], nodes[0], cells.min(axis=0).tolist(), cells.max(axis=0).tolist(), nodes, rows.column(2).to_pylist(), b"".join(rows.column(4).to_pylist())))
        kinds = [pa.binary(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.binary()), pa.list_(pa.int64()), pa.binary()]
        columns = list(zip(*out, strict=True)) or [[]] * len(kinds)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["part", "block", "low", "high", "nodes", "copies", "units"])


def close_pairs(left: np.ndarray, right: np.ndarray, left_at: np.ndarray, right_at: np.ndarray, least: float, width: float) -> tuple[np.ndarray, np.ndarray]:
    """Indices of all pairs of unit vectors with a cosine of at least ``least``, by halving both sequences."""
    gap = np.maximum(left_at.min(axis=0) - right_at.max(axis=0), right_at.min(axis=0) - left_at.max(axis=0))
    if (np.maximum(gap, 0) ** 2).sum() > width**2 * (1 + 1e-9):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    if max(len(left), len(right)) <= LEAF:
        return np.nonzero(left @ right.T >= least)
    found = []
    for i in (slice(0, len(left) // 2), slice(len(left) // 2, None)) if len(left) > 1 else (slice(0, None),):
        for j in (slice(0, len(right) // 2), slice(len(right) // 2, None)) if len(right) > 1 else (slice(0, None),):
            a, b = close_pairs(left[i], right[j], left_at[i], right_at[j], least, width)
            found.append((a + i.start, b + j.start))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _join_blocks(directions: np.ndarray, least: float, width: float):
    """The task that joins two blocks: each linked vector with the number of vectors it links, and one it is connected to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, linked, roots = [], [], []
            for row in range(len(batch)):
                same, names, copies, units, other_names, other_copies, other_units = (c[row].as_py() for c in batch.columns)
                left, right = (np.frombuffer(u).reshape(len(n), -1) for u, n in ((units, names), (other_units, other_names)))
                a, b = close_pairs(left, right, _projected(left, directions), _projected(right, directions), least, width)
                if same:
                    a, b = a[a < b], b[a < b]
                else:
                    b, names, copies = b + len(names), names + other_names, copies + other_copies
                count, group = np.zeros(len(names), np.int64), np.arange(len(names))
                np.add.at(count, a, np.array(copies)[b])
                np.add.at(count, b, np.array(copies)[a])
                # Take the smallest index among neighbours until none changes: few rounds, since blocks are small.
                while True:
                    before = group.copy()
                    np.minimum.at(group, a, group[b])
                    np.minimum.at(group, b, group[a])
                    group = group[group]
                    if (group == before).all():
                        break
                for i in np.flatnonzero(count).tolist():
                    nodes.append(names[i])
                    linked.append(int(count[i]))
                    roots.append(names[group[i]])
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(linked, pa.int64()), pa.array(roots, pa.binary())], ["node", "linked", "root"])

    return run


def near_vectors(vectors: DataFrame, least: float = 0.98, key: str = "vec_id", vector: str = "embedding", label: str = "label", sampled: int = 2048) -> DataFrame:
    """Links between vectors of the same label with a cosine of ``least`` or more; one row per row of ``vectors``.

    Returns the key, ``n_links`` (other vectors linked directly), ``component_id``
    (smallest key reachable by links) and ``kept`` (whether this is it).
    Vectors that are null, zero, or hold a null or non-finite component, and
    those with a null label, link with nothing; nor do vectors of different
    sizes. Equal vectors count as one with copies.
    """
    width = float(np.sqrt(2 - 2 * least))
    plain = F.transform(F.col(vector).cast("array<double>"), lambda x: x + F.lit(0.0))
    rows = vectors.select(F.col(key).alias("id"), F.col(label).alias("label"), plain.alias("vector"))
    usable = F.col("label").isNotNull() & _usable(F.col("vector"))
    named = rows.select("id", F.when(usable, _name(F.col("label"), F.col("vector"))).alias("node"), _name(F.col("label"), F.size("vector")).alias("part"), "vector")
    known = named.where("node is not null")
    nodes = materialize(known.groupBy("node").agg(F.first("part").alias("part"), F.count(F.lit(1)).alias("copies"), F.min("id").alias("first"), F.first("vector").alias("vector")), "distinct-vectors")
    directions = _directions(nodes, sampled)
    placed = nodes.select("part", "node", "copies", "vector").mapInArrow(_to_cells(directions, width), "part binary, node binary, copies long, cells array<int>, unit binary")
    order = ["part", "cells", "node"]
    blocks = materialize(placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_to_blocks, _BLOCKS), "vector-blocks")
    links = materialize(_block_pairs(blocks).mapInArrow(_join_blocks(directions, least, width), "node binary, linked long, root binary"), "vector-links")
    labels = connected_components(links.where("node <> root").select(F.col("node").alias("a"), F.col("root").alias("b")))
    linked = links.groupBy("node").agg(F.sum("linked").alias("linked"))
    grouped = nodes.select("node", "copies", "first").join(linked, "node", "left").join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    firsts = materialize(grouped.groupBy("component").agg(F.min("first").alias("component_id")), "component-firsts")
    found = grouped.join(firsts, "component").select(F.col("node").alias("known"), (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    out = named.select("id", "node").join(found, F.col("node") == F.col("known"), "left")
    component = F.coalesce("component_id", "id")
    return out.select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(F.col("id") == component, component.isNull()).alias("kept"))


def _block_pairs(blocks: DataFrame) -> DataFrame:
    """Each pair of blocks of one part whose cells touch, and each block with itself."""
    box = blocks.select("part", "block", "low", "high")
    one = box.select("*", F.explode(F.sequence(F.col("low")[0], F.col("high")[0])).alias("cell"))
    other = box.select("part", F.explode(F.sequence(F.col("low")[0] - 1, F.col("high")[0] + 1)).alias("cell"), *[F.col(c).alias(f"other_{c}") for c in ("block", "low", "high")])
    apart = [F.greatest(F.col("low")[i] - F.col("other_high")[i], F.col("other_low")[i] - F.col("high")[i]) > 1 for i in range(GRID_DIMENSIONS)]
    touching = one.join(other, ["part", "cell"]).where("block <= other_block").where(~F.greatest(*apart))
    pairs = touching.select("block", "other_block").distinct()
    held = blocks.select("block", "nodes", "copies", "units")
    second = held.select(*[F.col(c).alias(f"other_{c}") for c in held.columns])
    joined = pairs.join(held, "block").join(second, "other_block")
    return joined.select((F.col("block") == F.col("other_block")).alias("same"), "nodes", "copies", "units", "other_nodes", "other_copies", "other_units")
