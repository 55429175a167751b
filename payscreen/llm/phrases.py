"""Frequent phrases and how strongly their words belong together.

Phrases are mined as Toivonen proposed: a sample names the phrases that seem
frequent, then a pass over all texts counts these together with their negative
border, the phrases whose longest parts all seem frequent. Where a phrase of
the border proves frequent, the sample has missed it and longer ones may be
missing too. The pass that names and counts the frequent phrases takes in all
that could follow from such failures, so it leaves none open.

What seems frequent goes to every task as a filter of fixed size. When it fills
up it lets more phrases through to be counted; it never hides one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payscreen.llm.text import mixed, split_words, utf8
from payscreen.sources.tables import materialize

NO_LANGUAGE = "und"
ENDS = np.zeros(256, bool)
ENDS[[*b".,;:!?\n\x0b\x0c\r"]] = True
#: Bytes of words: all but spaces, tabs and those that end a piece.
INSIDE = ~ENDS
INSIDE[[9, 32]] = False
#: The filter has 2 to this power bits, 8 MB.
FILTER_BITS = 26
BLOCK = 512
SALTS = 64


def known_phrases(filtered: np.ndarray | None, keys: np.ndarray) -> np.ndarray:
    at = (keys >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
    return (filtered[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) > 0


class Block:
    """The words of some texts, ready to be counted as phrases.

    ``keys[k]`` holds for each word the hash of the phrase of ``k + 1`` words
    that begins there, with its language; ``whole[k]`` tells whether that
    phrase lies within one piece of one text.
    """

    def __init__(self, texts: pa.Array, languages: pa.Array, longest: int):
        data, offsets = utf8(texts)
        self.data, self.found = data, split_words(data, offsets, INSIDE)
        text = np.repeat(np.arange(len(texts)), np.diff(self.found.bounds))
        spoken = languages.dictionary_encode()
        self.languages, self.language = spoken.dictionary, spoken.indices.to_numpy()[text]
        names = split_words(*utf8(self.languages), np.ones(256, bool))
        seeds = np.zeros(len(self.languages), np.uint64)
        # Mixed once more, so that a word spelled like its language doesn't cancel it out.
        seeds[np.diff(names.bounds) > 0] = mixed(names.hashes + np.uint64(1))
        # Both numbers only grow, so their sum changes wherever a text or a piece ends.
        piece = np.cumsum(ENDS[data], dtype=np.int32)[self.found.starts] + text if len(text) else text
        key = mixed(self.found.hashes ^ seeds[self.language])
        self.keys, self.whole = [key], [np.ones(len(key), bool)]
        for size in range(2, min(longest, len(key)) + 1):
            key = mixed(key[:-1] * np.uint64(0x9E3779B97F4A7C15) + self.found.hashes[size - 1 :])
            self.keys.append(key)
            self.whole.append(piece[: len(key)] == piece[size - 1 :])

    def bordering(self, filtered: np.ndarray, told: int) -> list[np.ndarray]:
        """Where phrases of each size begin whose two longest parts seem frequent.

        The filter knows phrases of up to ``told`` words; longer parts are judged by their own.
        """
        out = [self.whole[0]]
        for size in range(1, len(self.keys)):
            parts = known_phrases(filtered, self.keys[size - 1]) & self.whole[size - 1] if size <= told else out[-1]
            out.append(parts[:-1] & parts[1:] & self.whole[size])
        return out

    def open_phrases(self, frequent: np.ndarray, counted: list[np.ndarray]) -> list[np.ndarray]:
        """Where phrases begin that proved ``frequent``, or weren't counted and have no part that proved rare."""
        out = [known_phrases(frequent, self.keys[0])]
        for size in range(1, len(self.keys)):
            out.append(out[-1][:-1] & out[-1][1:] & self.whole[size] & (~counted[size] | known_phrases(frequent, self.keys[size])))
        return out

    def texts(self, at: np.ndarray, size: int) -> pa.Array:
        """The phrases of ``size`` words that begin ``at`` these words, lower-cased, with single spaces."""
        each = (at[:, None] + np.arange(size)).ravel()
        starts, lengths = self.found.starts[each], self.found.ends[each] - self.found.starts[each] + 1
        cuts = np.concatenate(([0], np.cumsum(lengths)))
        where = np.arange(cuts[-1]) + np.repeat(starts - cuts[:-1], lengths)
        own = self.data[np.minimum(where, len(self.data) - 1)]
        own = np.where((own >= 65) & (own <= 90), own + 32, own).astype(np.uint8)
        own[cuts[1:] - 1] = 32
        inner = np.ones(len(own), bool)
        inner[cuts[size::size] - 1] = False
        ends = np.concatenate(([0], cuts[size::size] - np.arange(1, len(at) + 1)))
        return pa.Array.from_buffers(pa.large_string(), len(at), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(own[inner])]).cast(pa.string())


def _blocks(batches: Iterator[pa.RecordBatch], longest: int) -> Iterator[Block]:
    for batch in batches:
        for begin in range(0, len(batch), BLOCK):
            part = batch.slice(begin, BLOCK)
            yield Block(part.column(0), part.column(1), longest)


def _filter(keys: DataFrame) -> np.ndarray:
    """The filter that lets through all of ``key``; at most 8 MB come to the driver."""
    at = F.shiftrightunsigned("key", 64 - FILTER_BITS)
    words = keys.select(F.shiftright(at, 6).alias("word"), F.expr(f"shiftleft(1L, int(shiftrightunsigned(key, {64 - FILTER_BITS}) & 63))").alias("bit"))
    found = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas()
    out = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    out[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64).view(np.uint64)
    return out


def _often(texts: DataFrame, filtered: np.ndarray | None, told: int, sizes: range, least: int) -> np.ndarray:
    """The filter of all phrases of these sizes that occur ``least`` times, if their longest parts seem frequent."""
    shared = texts.sparkSession.sparkContext.broadcast(filtered)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, sizes[-1]):
            wanted = block.whole if shared.value is None else block.bordering(shared.value, told)
            for keys, own in list(zip(block.keys, wanted, strict=True))[sizes[0] - 1 :]:
                found, counts = np.unique(keys[own], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], ["key", "n"])

    each = texts.mapInArrow(count, "key long, n long")
    return _filter(each.groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least))


def frequent_phrases(documents: DataFrame, least: int = 100, longest: int = 5, sampled: float = 0.125, text: str = "text", language: str = "lang") -> DataFrame:
    """All phrases of up to ``longest`` words that occur ``least`` times in a language: ``lang``, ``phrase``, ``size``, ``n``; stored.

    Phrases lie between punctuation marks and line ends; A-Z are lower-cased.
    A row of size 0 gives a language's number of words. Null texts are empty, a
    null language is ``und``. The share ``sampled`` decides how much the last
    pass has left to count, not what is found.
    """
    texts = documents.select(F.coalesce(F.col(text), F.lit("")).alias("text"), F.coalesce(F.col(language).cast("string"), F.lit(NO_LANGUAGE)).alias("lang"))
    # Far fewer than expected in the sample, so that hardly any frequent phrase is overlooked.
    sample, few = texts.sample(sampled, seed=7), max(2, int(least * sampled / 4))
    seeming = _often(sample, None, 0, range(1, min(longest, 2) + 1), few)
    if longest > 2:
        seeming |= _often(sample, seeming, 2, range(3, longest + 1), few)
    shared = texts.sparkSession.sparkContext.broadcast((seeming, _often(texts, seeming, longest, range(1, longest + 1), least)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, longest):
            totals = np.bincount(block.language, minlength=len(block.languages))
            yield pa.RecordBatch.from_arrays([block.languages, pa.array([""] * len(totals)), pa.array(np.zeros(len(totals), np.int32)), pa.array(totals)], ["lang", "phrase", "size", "n"])
            wanted = block.open_phrases(shared.value[1], block.bordering(shared.value[0], longest))
            for size, (keys, own) in enumerate(zip(block.keys, wanted, strict=True), 1):
                places = np.flatnonzero(own)
                _, first, counts = np.unique(keys[places], return_index=True, return_counts=True)
                at = places[first]
                spoken = block.languages.take(pa.array(block.language[at]))
                yield pa.RecordBatch.from_arrays([spoken, block.texts(at, size), pa.array(np.full(len(at), size, np.int32)), pa.array(counts)], ["lang", "phrase", "size", "n"])

    each = texts.mapInArrow(count, "lang string, phrase string, size int, n long")
    counts = each.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))
    return materialize(counts.where((F.col("n") >= least) | (F.col("size") == 0)), "phrase-counts")


def _part(words: Column, begin: int | Column, size: int | Column) -> Column:
    return F.array_join(F.slice(words, begin, size), " ")


def collocations(documents: DataFrame, most: int = 2000, least: int = 100, longest: int = 5, covered: int = 100, text: str = "text", language: str = "lang") -> DataFrame:
    """The ``most`` phrases of each language whose words occur together far more often than apart.

    A phrase is cut in two wherever it can be, and ``score`` is 1000 times how
    much more often its parts (``l`` and ``r`` times) stand together (``a``)
    than chance would have it among ``n`` words, at the cut where that is least.
    Phrases inside a longer one that occurs at least ``covered`` percent as
    often are left out. Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``,
    ``r``, ``n``, ``score``; see ``frequent_phrases`` for nulls.
    """
    counts = frequent_phrases(documents, least, longest, text=text, language=language)
    totals = counts.where("size = 0").select("lang", F.col("n").alias("total"))
    words = F.split("phrase", " ")
    known = counts.where("size > 0").withColumn("words", words)
    # Any longer phrase that covers this one has parts one word longer that cover it too.
    longer = known.where("size > 2").select("lang", "n", F.explode(F.array(_part(F.col("words"), 1, F.col("size") - 1), _part(F.col("words"), 2, F.col("size") - 1))).alias("phrase"))
    covering = materialize(longer.groupBy("lang", "phrase").agg(F.max("n").alias("longer")), "longer-phrases")
    open_ = known.where("size > 1").join(covering, ["lang", "phrase"], "left").where(F.expr(f"coalesce(100 * longer < {covered} * n, true)"))
    cuts = open_.select("lang", "phrase", F.col("n").alias("a"), "words", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _part(F.col("words"), 1, F.col("k")).alias("left"), _part(F.col("words"), F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    one, other = (known.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)) for side, name in (("left", "l"), ("right", "r")))
    # Decimals of 38 digits keep the products exact.
    score = F.expr("(1000BD * cast(a as decimal(17, 0)) * cast(total as decimal(17, 0))) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")
    scored = cuts.join(one, ["lang", "left"]).join(other, ["lang", "right"]).join(totals, "lang").withColumn("score", score)
    weakest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", F.col("total").alias("n"))).alias("cut")).select("lang", "phrase", "cut.*")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of each part first, so that no task ranks all phrases of a language.
    salted = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(SALTS))).orderBy(*order)
    best = weakest.withColumn("rank", F.row_number().over(salted)).where(F.col("rank") <= most)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= most)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
