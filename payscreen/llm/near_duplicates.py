"""Near-duplicate texts by ProbMinHash, banding and exact verification.

A text is the set of its runs of five words. Every run sends arrivals of a
Poisson process, as fast as it is heavy, to random registers, and a register
keeps its first arrival. Two texts agree in a register as often as their
probability Jaccard similarity says. All runs weigh the same, however often a
text repeats them, so this is the share of distinct runs that is verified.
Texts that agree in all registers of some band are compared in full.

Texts with the same words count as one. In each bucket of a band, every text is
first compared with up to three leaders: the member that meets most others over
all bands, which in a group of edited copies is the text closest to the
original, and two arbitrary ones. That connects large groups of copies at a few
comparisons per member.

Members of a bucket may then still be apart. Two similar texts share one of
their rarest runs, since either can miss only a small part of the other's. So
the texts of such buckets meet again by their rarest runs, and all that meet
without being connected are compared. What many unlike texts have in common, a
line that is everywhere, is never among the rarest runs of most of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscreen.llm.sieve import with_may_match
from payscreen.llm.text import ALPHANUMERIC, mixed, split_words, utf8
from payscreen.operators.components import connected_components
from payscreen.sources.tables import materialize

RUN = 5
BANDS, ROWS = 20, 5
REGISTERS = BANDS * ROWS
BLOCK = 1024
#: Texts sketched or pairs compared at once; what this takes in memory grows with it.
SMALL_BLOCK = 256
COMMON = 1 << 18
_FACTORS = np.random.default_rng(17).integers(1, 1 << 62, RUN, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def word_runs(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The runs of five words of each text, sorted: the text's index in the top 16 bits, the run's hash below.

    A text of fewer words is one run. At most 65,536 texts at once.
    """
    sizes = np.diff(bounds)
    text = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
    runs = sum(f * hashes[i : len(hashes) - RUN + 1 + i] for i, f in enumerate(_FACTORS)) if len(hashes) >= RUN else np.zeros(0, np.uint64)
    whole = text[: len(runs)] == text[RUN - 1 :][: len(runs)]
    short = np.flatnonzero((sizes > 0) & (sizes < RUN))
    small = np.array([np.sum(_FACTORS[: sizes[i]] * hashes[bounds[i] : bounds[i + 1]]) for i in short], np.uint64)
    text, runs = np.concatenate((text[: len(runs)][whole], short.astype(np.uint64))), np.concatenate((runs[whole], small))
    return np.sort(text << np.uint64(48) | mixed(runs) >> np.uint64(16))


def prob_min_hash(runs: np.ndarray, weights: np.ndarray, texts: int) -> np.ndarray:
    """The registers of each text: the run of the first arrival in each.

    ``runs`` are distinct, with the text's index in the top 16 bits. A run
    stops sending once its next arrival is too late for every register.
    """
    first = np.full(texts * REGISTERS, np.inf)
    kept = np.zeros(texts * REGISTERS, np.uint64)
    text, run, time, step = (runs >> np.uint64(48)).astype(np.int64), runs & np.uint64((1 << 48) - 1), np.zeros(len(runs)), 0
    while len(run):
        step += 1
        draw = mixed(run * np.uint64(0x9E3779B97F4A7C15) + np.uint64(step * 0x632BE59BD9B4E019 & (1 << 64) - 1))
        time = time - np.log(((draw >> np.uint64(11)) + 0.5) * 2.0**-53) / weights
        register = text * REGISTERS + ((draw & np.uint64(2047)) * np.uint64(REGISTERS) >> np.uint64(11)).astype(np.int64)
        np.minimum.at(first, register, time)
        won = first[register] == time
        kept[register[won]] = run[won]
        going = time < first.reshape(-1, REGISTERS).max(axis=1)[text]
        text, run, time, weights = text[going], run[going], time[going], weights[going]
    return kept.reshape(-1, REGISTERS)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``id`` and ``text`` become ``id``, ``node`` (the same for texts of the same words) and ``bands``."""
    for batch in batches:
        for begin in range(0, len(batch), SMALL_BLOCK):
            ids, texts = batch.column(0).slice(begin, SMALL_BLOCK), batch.column(1).slice(begin, SMALL_BLOCK)
            data, offsets = utf8(texts)
            found = split_words(data, offsets, ALPHANUMERIC)
            runs = np.unique(word_runs(found.hashes, found.bounds))
            registers = prob_min_hash(runs, np.ones(len(runs)), len(texts)).reshape(-1, BANDS, ROWS)
            bands = mixed((registers * _FACTORS).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
            nodes = []
            for i, (a, b) in enumerate(zip(found.bounds[:-1], found.bounds[1:], strict=True)):
                own = found.hashes[a:b] if b > a else data[offsets[i] : offsets[i + 1]]
                nodes.append(xxhash.xxh3_128_digest(own.tobytes(), seed=int(b > a)) if texts[i].is_valid else None)
            held = [list(x) if b > a else None for x, a, b in zip(bands.tolist(), found.bounds[:-1], found.bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([ids, pa.array(nodes, pa.binary()), pa.array(held, pa.list_(pa.int64()))], ["id", "node", "bands"])


def _similar(least: float):
    """The task that keeps the pairs whose texts share at least ``least`` of their distinct runs."""

    def runs(texts: pa.Array) -> np.ndarray:
        found = split_words(*utf8(texts), ALPHANUMERIC)
        return np.unique(word_runs(found.hashes, found.bounds))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), SMALL_BLOCK):
                part = batch.slice(begin, SMALL_BLOCK)
                left, right = runs(part.column(2)), runs(part.column(3))
                count = lambda x: np.bincount((x >> np.uint64(48)).astype(np.int64), minlength=len(part))
                shared = count(np.intersect1d(left, right, assume_unique=True))
                yield part.select([0, 1]).filter(pa.array(shared >= least * (count(left) + count(right) - shared)))

    return compare


def _text_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """The nodes of up to BLOCK texts, their distinct runs by text, and where each text's runs begin."""
    for batch in batches:
        for begin in range(0, len(batch), BLOCK):
            part = batch.slice(begin, BLOCK)
            found = split_words(*utf8(part.column(1)), ALPHANUMERIC)
            runs = np.unique(word_runs(found.hashes, found.bounds))
            bounds = np.searchsorted(runs >> np.uint64(48), np.arange(len(part) + 1, dtype=np.uint64))
            yield part.column(0), (runs & np.uint64((1 << 48) - 1)).view(np.int64), bounds


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs that several texts of a block hold, and how many do."""
    for _, runs, _ in _text_runs(batches):
        each, counts = np.unique(runs, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(each[counts > 1]), pa.array(counts[counts > 1])], ["run", "n"])


def _rarest_runs(texts: DataFrame, least: float) -> DataFrame:
    """For each ``node``, as many of its rarest runs as a text similar to it can't all miss.

    ``size`` is the text's number of runs, ``rest`` how many of them are no rarer than this one.

    Any order of the runs that is the same for all texts finds every similar
    pair; going by how common they are only keeps unlike texts apart. So it
    does no harm that only the most common runs are told from the others.
    """
    common = texts.mapInArrow(_repeated, "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))
    common = common.orderBy(F.desc("n"), "run").limit(COMMON).toPandas().sort_values("run")
    shared = texts.sparkSession.sparkContext.broadcast((common["run"].to_numpy(np.int64), common["n"].to_numpy(np.int64)))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = shared.value
        for nodes, runs, bounds in _text_runs(batches):
            sizes = np.diff(bounds)
            text = np.repeat(np.arange(len(sizes)), sizes)
            at = np.minimum(np.searchsorted(known, runs), max(len(known) - 1, 0))
            often = np.where(known[at] == runs, counts[at], 0) if len(known) else np.zeros(len(runs), np.int64)
            order = np.lexsort((runs, often, text))
            enough = sizes - np.ceil(least * sizes - 1e-9).astype(np.int64) + 1
            place = np.arange(len(runs)) - bounds[:-1][text]
            first = place < enough[text]
            own = text[first]
            columns = [nodes.take(pa.array(own)), pa.array(runs[order[first]]), pa.array(sizes[own]), pa.array(sizes[own] - place[first])]
            yield pa.RecordBatch.from_arrays(columns, ["node", "run", "size", "rest"])

    return texts.mapInArrow(choose, "node binary, run long, size long, rest long")


def _unconnected(shared: DataFrame, labels: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The pairs of nodes that may be similar, are in different components and weren't compared with leaders; stored."""
    # In buckets of up to three, the leaders have met everyone.
    placed = shared.where("n > 3").join(labels, "node", "left").select("bucket", "node", F.coalesce("component", "node").alias("component"))
    placed = materialize(placed, "placed-texts")
    apart = placed.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y").select("bucket")
    open_nodes = materialize(placed.join(apart, "bucket").select("node", "component").distinct(), "unconnected-texts")
    runs = _rarest_runs(materialize(texts.join(open_nodes, "node").select("node", "text"), "unconnected-texts"), least)
    runs = materialize(runs.join(open_nodes, "node"), "rarest-runs")
    # Members of a run's largest component needn't meet each other, only the others.
    parts = runs.groupBy("run", "component").agg(F.count(F.lit(1)).alias("n"))
    largest = parts.groupBy("run").agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.count(F.lit(1)).alias("parts"))
    split = materialize(runs.join(materialize(largest.where("parts > 1").drop("parts"), "split-runs"), "run"), "split-runs")
    others = split.where("component <> largest").select("run", *(F.col(c).alias(f"x_{c}") for c in ("node", "component", "size", "rest")))
    # From the rarest run that two similar texts share, both go on long enough to hold all that they must share.
    enough = F.least("rest", "x_rest") >= least / (1 + least) * (F.col("size") + F.col("x_size")) - 1e-6
    met = split.join(others, "run").where(enough & F.expr("component <> x_component and (component = largest or node < x_node)"))
    return materialize(met.select(F.least("node", "x_node").alias("a"), F.greatest("node", "x_node").alias("b")).distinct(), "text-pairs")


def _links(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) of nodes whose texts are similar, stored."""
    one, other = (texts.select(F.col("node").alias(n), F.col("text").alias(f"{n}_text")) for n in ("a", "b"))
    both = pairs.join(one, "a").join(other, "b").select("a", "b", "a_text", "b_text")
    return materialize(both.mapInArrow(_similar(least), "a binary, b binary"), "text-links")


def near_duplicates(documents: DataFrame, least: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The groups of near-duplicate texts; one row per row of ``documents``.

    Returns the document's key, ``class_id`` (smallest key of the texts with
    the same words), ``group_id`` (smallest key of all texts connected by
    similarities of ``least`` or more) and ``kept`` (whether this is it).
    Texts without words equal only the same text; null texts equal nothing.
    A document without a key joins its group but is kept only if none there has one.
    """
    narrow = documents.select(F.col(key).alias("id"), F.col(text).alias("text"))
    kind = narrow.schema["id"].dataType.simpleString()
    signed = materialize(narrow.mapInArrow(_sketch, f"id {kind}, node binary, bands array<bigint>"), "text-sketches")
    nodes = signed.where("node is not null").groupBy("node").agg(F.min("id").alias("class_id"), F.first("bands").alias("bands"))
    nodes = materialize(nodes, "distinct-texts")
    members = nodes.select("node", F.explode("bands").alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = materialize(members.join(sizes, "bucket"), "text-buckets")
    met = shared.join(shared.groupBy("node").agg(F.sum("n").alias("met")), "node")
    leaders = met.groupBy("bucket").agg(F.array(F.max_by("node", F.struct("met", "node")), F.min("node"), F.max("node")).alias("leaders"))
    led = shared.select("bucket", "node").join(leaders, "bucket").select("node", F.explode(F.array_distinct("leaders")).alias("leader"))
    pairs = led.where("node <> leader").select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b"))
    pairs = materialize(pairs.distinct(), "text-pairs")
    # One text for each node that shares a bucket; ids may repeat with other texts, so the words decide.
    wanted = materialize(nodes.join(shared.select("node").distinct(), "node").select(F.col("class_id").alias("id"), "node"), "wanted-texts")
    found = with_may_match(narrow, "id", wanted.select("id")).where("may_match").join(wanted, "id").select("node", "text")
    # Texts that only rows without an id hold are found by their words.
    unnamed = narrow.where("id is null").select("text").mapInArrow(_with_node, "node binary, text string")
    found = found.unionByName(unnamed.join(wanted.where("id is null").select("node"), "node"))
    texts = materialize(found.mapInArrow(_same_words, "node binary, text string").dropDuplicates(["node"]), "candidate-texts")
    links = _links(pairs, texts, least)
    labels = materialize(connected_components(links), "text-groups")
    more = _links(_unconnected(shared, labels, texts, least), texts, least)
    if not more.isEmpty():
        labels = materialize(connected_components(links.unionByName(more)), "text-groups")
    grouped = nodes.select("node", "class_id").join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    firsts = materialize(grouped.groupBy("component").agg(F.min("class_id").alias("group_id")), "group-firsts")
    named = grouped.join(firsts, "component").select(F.col("node").alias("known"), "class_id", "group_id")
    out = signed.select("id", "node").join(named, F.col("node") == F.col("known"), "left")
    class_id, group_id = F.coalesce("class_id", "id"), F.coalesce("group_id", "id")
    return out.select(F.col("id").alias(key), class_id.alias("class_id"), group_id.alias("group_id"), F.coalesce(F.col("id") == group_id, group_id.isNull()).alias("kept"))


def _word_names(texts: pa.Array) -> list[bytes]:
    """What stands for the words of each text, as in its node."""
    found = split_words(*utf8(texts), ALPHANUMERIC)
    return [xxhash.xxh3_128_digest(found.hashes[a:b].tobytes(), seed=1) for a, b in zip(found.bounds[:-1], found.bounds[1:], strict=True)]


def _with_node(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (batch.slice(i, BLOCK) for batch in batches for i in range(0, len(batch), BLOCK)):
        yield pa.RecordBatch.from_arrays([pa.array(_word_names(part.column(0)), pa.binary()), part.column(0)], ["node", "text"])


def _same_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the rows of ``node`` and ``text`` in which the text has the node's words."""
    for part in (batch.slice(i, BLOCK) for batch in batches for i in range(0, len(batch), BLOCK)):
        yield part.filter(pa.array([x == y for x, y in zip(_word_names(part.column(1)), part.column(0).to_pylist(), strict=True)], pa.bool_()))
