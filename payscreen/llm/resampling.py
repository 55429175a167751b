"""Resampling of documents towards a target distribution.

Documents and target texts are compared by their features, runs of words hashed
into buckets. A bucket gains what the target holds more of than the corpus
does, and documents are drawn by their mean gain with Gumbel noise, which
amounts to drawing by importance without putting back.

The buckets come from an Aho-Corasick automaton over the distinct words of a
block of texts, each between two delimiters. One scan of the block meets every
word once and emits its checksum and length; checksums of neighbours are then
composed to those of longer runs, without joining any text.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log
from operator import itemgetter
from zlib import crc32

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payscreen.llm.text import ALPHANUMERIC, LOWERED, utf8
from payscreen.sources.tables import materialize

#: Bytes lower-cased, with a space for each that isn't part of a word.
PLAIN = np.where(ALPHANUMERIC[LOWERED], LOWERED, 32).astype(np.uint8).tobytes()
BLOCK = 1024


def _longer(columns: np.ndarray) -> np.ndarray:
    """The linear map of twice as many zero bytes; a map is the images of the 32 single bits."""
    return _mapped(columns, columns)


def _mapped(columns: np.ndarray, sums: np.ndarray) -> np.ndarray:
    out = np.zeros_like(sums)
    for bit in range(32):
        out ^= np.where(sums >> np.uint32(bit) & np.uint32(1), columns[bit], np.uint32(0))
    return out


def _zero_bytes() -> list[np.ndarray]:
    """What 1, 2, 4, ... zero bytes do to a CRC-32 (without its outer complements)."""
    bits = np.uint32(1) << np.arange(32, dtype=np.uint32)
    for _ in range(8):
        bits = np.where(bits & 1, bits >> np.uint32(1) ^ np.uint32(0xEDB88320), bits >> np.uint32(1))
    maps = [bits]
    while len(maps) < 32:
        maps.append(_longer(maps[-1]))
    return maps


ZERO_BYTES = _zero_bytes()


def joined_checksums(first: np.ndarray, second: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The CRC-32 of two texts in a row, from those of each and the second one's length in bytes."""
    for power in range(int(lengths.max(initial=0)).bit_length()):
        first = np.where(lengths >> power & 1, _mapped(ZERO_BYTES[power], first), first)
    return first ^ second


def scan(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Checksum and length in bytes of every word of all texts in order, and where each text's words begin."""
    split = [text.encode().translate(PLAIN).split() for text in texts]
    bounds = np.concatenate(([0], np.cumsum([len(own) for own in split], dtype=np.int64)))
    words = list({word for own in split for word in own})
    if not words:
        return np.zeros(0, np.uint32), np.zeros(0, np.int64), bounds
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for place, word in enumerate(words):
        # The automaton reads strings; here each character is a byte.
        automaton.add_word(f" {word.decode('latin-1')} ", place)
    automaton.make_automaton()
    # Neighbours share a delimiter, those of different texts too.
    joined = b" ".join(word for own in split for word in own).decode("latin-1")
    met = np.fromiter(map(itemgetter(1), automaton.iter(f" {joined} ")), np.int64, bounds[-1])
    sums, lengths = np.fromiter(map(crc32, words), np.uint32, len(words)), np.fromiter(map(len, words), np.int64, len(words))
    return sums[met], lengths[met], bounds


def features(texts: list[str], longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text and bucket of every run of up to ``longest`` words, and each text's number of words."""
    sums, lengths, bounds = scan(texts)
    sizes = np.diff(bounds)
    text = np.repeat(np.arange(len(texts)), sizes)
    run, owners, found = sums, [text], [sums % buckets]
    if longest > 1:
        spaced = joined_checksums(np.full(len(sums), crc32(b" "), np.uint32), sums, lengths)
    for size in range(2, longest + 1):
        run = joined_checksums(run[:-1], spaced[size - 1 :], lengths[size - 1 :] + 1)
        whole = text[: len(run)] == text[size - 1 :]
        owners.append(text[: len(run)][whole])
        found.append(run[whole] % buckets)
    return np.concatenate(owners), np.concatenate(found).astype(np.int64), sizes


def _stored_features(texts: DataFrame, longest: int, buckets: int) -> DataFrame:
    """``id`` and ``text`` become ``id``, ``n_words`` and ``buckets``, those of the features as 32-bit numbers; stored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (batch.slice(i, BLOCK) for batch in batches for i in range(0, len(batch), BLOCK)):
            owners, found, sizes = features([text or "" for text in part.column(1).to_pylist()], longest, buckets)
            found = found[np.argsort(owners, kind="stable")] if longest > 1 else found
            each = np.split(found.astype("<u4"), np.cumsum(np.bincount(owners, minlength=len(part)))[:-1])
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sizes), pa.array([x.tobytes() for x in each], pa.binary())], ["id", "n_words", "buckets"])

    return materialize(texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, n_words long, buckets binary"), "text-features")


def bucket_counts(stored: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all texts fall in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            counts += np.bincount(utf8(batch.column(0))[0].view("<u4"), minlength=buckets)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for bucket, n in stored.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log of how much more likely each bucket is in the target, rounded down."""
    s, t, buckets = int(corpus.sum()), int(target.sum()), len(corpus)
    return np.array([floor(1000 * log((b + 1) * (s + buckets) / ((a + 1) * (t + buckets)))) for a, b in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def _noise(key: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, the same for a key on every run."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))


def resample(documents: DataFrame, target: DataFrame, share: int = 10, longest: int = 1, buckets: int = 10000, shortest: int = 20, seed: int = 2024, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Draw ``share`` percent of the documents of ``shortest`` words or more, by likeness to ``target``.

    Returns one row per document: its key, ``n_features``, ``weight`` (mean
    gain of its features), ``score`` (weight with noise) and ``rank`` among
    those drawn, else null. Both tables have a column ``text``; null texts
    have no features and weigh 0. Equal keys get equal noise, and so do null ones.
    """
    own, wanted = (
        _stored_features(t.select(name.alias("id"), F.col(text).alias("text")), longest, buckets)
        for t, name in ((documents, F.col(key)), (target, F.lit(None).cast("long")))
    )
    gained = gains(bucket_counts(own, buckets), bucket_counts(wanted, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            each = [np.frombuffer(own.as_buffer(), "<u4") for own in batch.column(2)]
            weights = [int(gained[x].sum()) // max(len(x), 1) for x in each]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array([len(x) for x in each], pa.int64()), pa.array(weights, pa.int64())], ["id", "n_words", "n_features", "weight"])

    weighed = own.mapInArrow(weigh, f"id {own.schema['id'].dataType.simpleString()}, n_words long, n_features long, weight long")
    scored = materialize(weighed.withColumn("score", F.col("weight") + _noise(F.col("id"), seed)), "document-weights")
    return _ranked(scored, F.col("n_words") >= shortest, share).select(F.col("id").alias(key), "n_features", "weight", "score", "rank")


def _ranked(scored: DataFrame, eligible: Column, share: int) -> DataFrame:
    """Number the ``share`` percent of the eligible rows with the highest scores, ties by id; stored.

    The rows are sorted over all tasks, and each task's rows are numbered on from
    those before it, so no task ranks them all.
    """
    rows = scored.where(eligible)
    drawn = share * rows.count() // 100
    # How many rows have each score tells which scores can be drawn at all; scores are few.
    held = rows.groupBy("score").count().orderBy(F.desc("score"))
    least = None
    missing = drawn
    for score, count in held.toLocalIterator():
        if missing <= 0:
            break
        least, missing = score, missing - count
    top = rows.where(F.col("score") >= least) if least is not None else rows.limit(0)
    order = [F.desc("score"), F.asc("id"), F.asc("n_features"), F.asc("weight")]
    number = F.monotonically_increasing_id()
    placed = top.repartitionByRange(*order).sortWithinPartitions(*order).select("*", F.shiftright(number, 33).alias("part"), number.bitwiseAND((1 << 33) - 1).alias("place"))
    placed = materialize(placed, "drawn-documents")
    before, starts = 0, []
    for part, count in sorted(placed.groupBy("part").count().collect()):
        starts.append((part, before))
        before += count
    offsets = placed.sparkSession.createDataFrame(starts, "part long, before long")
    rank = F.col("place") + F.col("before") + 1
    numbered = placed.join(F.broadcast(offsets), "part").withColumn("rank", F.when(rank <= drawn, rank)).drop("part", "place", "before")
    others = scored.where(~eligible | (F.col("score") < least)) if least is not None else scored
    return numbered.unionByName(others.withColumn("rank", F.lit(None).cast("long")))
