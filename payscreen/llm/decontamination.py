"""Benchmark passages in training documents, found by winnowing.

Both sides are cut into words and hashed in grams of five. Of every six
neighbouring grams only the smallest hash is kept, so documents give about
two fingerprints for seven words, and still any ten words that a document
shares with a benchmark item have a kept gram in common, at the same place in
both. The fingerprints are joined, and each hit is extended word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payscreen.llm.text import words

WINDOW = 10
GRAM = 5
REACH = WINDOW - GRAM


def _fingerprints(rows: DataFrame) -> DataFrame:
    """``at``, ``gram`` and the word hashes ``near`` it, for each kept gram of ``w``; one null row if there is none.

    ``rows`` has ``key`` and ``w``, the hashes of the words.
    """

    def gram(x: Column, i: Column) -> Column:
        return F.xxhash64(x, *[F.get("w", i + j) for j in range(1, GRAM)])

    def window_minimum(x: Column, i: Column) -> Column:
        return F.least(x, *[F.get("g", i + j) for j in range(1, REACH + 1)])

    def kept(i: Column) -> Column:
        # Each gram that is smallest in a window, ties included, so that both sides keep the same places.
        return F.get("g", i) == F.greatest(*[F.get("m", i - j) for j in range(REACH + 1)])

    def described(i: Column) -> Column:
        near = [F.get("w", i + j) for j in (*range(-REACH, 0), *range(GRAM, GRAM + REACH))]
        return F.struct(i.alias("at"), F.get("g", i).alias("gram"), F.array(*near).alias("near"))

    grams = rows.select("key", "w", F.slice(F.transform("w", gram), 1, F.greatest(F.size("w") - (GRAM - 1), F.lit(0))).alias("g"))
    minima = grams.select("key", "w", "g", F.transform("g", window_minimum).alias("m"))
    places = F.when(F.size("g") > 0, F.sequence(F.lit(0), F.size("g") - 1)).otherwise(F.array().cast("array<int>"))
    found = minima.select("key", F.transform(F.filter(places, kept), described).alias("f"))
    return found.select("key", F.explode_outer("f").alias("f")).select("key", "f.*")


def _runs(rows: DataFrame, length: int) -> DataFrame:
    """Every run of ``length`` words of ``w``, hashed."""
    places = F.when(F.size("w") >= length, F.sequence(F.lit(0), F.size("w") - length)).otherwise(F.array().cast("array<int>"))
    run = F.transform(places, lambda i: F.struct(i.alias("at"), F.xxhash64(*[F.get("w", i + j) for j in range(length)]).alias("gram")))
    return rows.select("key", run.alias("f")).select("key", F.explode_outer("f").alias("f")).select("key", "f.*")


def _agreeing(steps: range) -> Column:
    """How many of the neighbours at ``steps`` agree before the first that doesn't."""
    out = F.when(F.lit(False), F.lit(0))
    for n, j in enumerate(steps):
        out = out.when(~F.coalesce(F.get("near", F.lit(j)) == F.get("item_near", F.lit(j)), F.lit(False)), F.lit(n))
    return out.otherwise(F.lit(len(steps)))


def _spans(documents: DataFrame, items: DataFrame) -> DataFrame:
    """``key``, ``item`` and the words ``first`` to ``last`` of each place where a window of the item occurs."""
    long = _fingerprints(items.where(F.size("w") >= WINDOW)).where("gram is not null").select(
        F.col("key").alias("item"), F.col("gram").alias("item_gram"), F.col("near").alias("item_near")
    )
    hits = _fingerprints(documents).join(long, F.col("gram") == F.col("item_gram"))
    before, after = _agreeing(range(REACH - 1, -1, -1)), _agreeing(range(REACH, 2 * REACH))
    spans = hits.select("key", "item", (F.col("at") - before).alias("first"), (F.col("at") + (GRAM - 1) + after).alias("last"))
    spans = spans.where(F.col("last") - F.col("first") >= WINDOW - 1)
    # Items shorter than a window are one window each; at most nine lengths.
    short = items.where(F.size("w") < WINDOW).where(F.size("w") > 0)
    for length in sorted(r[0] for r in short.select(F.size("w")).distinct().collect()):
        own = _runs(short.where(F.size("w") == length), length).select(F.col("key").alias("item"), F.col("gram").alias("item_gram"))
        found = _runs(documents, length).join(own, F.col("gram") == F.col("item_gram"))
        spans = spans.unionByName(found.select("key", "item", F.col("at").alias("first"), (F.col("at") + (length - 1)).alias("last")))
    return spans


def _hashed(rows: DataFrame, key: Column, text: str) -> DataFrame:
    return rows.select(key.alias("key"), words(F.col(text)).alias("t")).select("key", F.transform("t", lambda x: F.xxhash64(x)).alias("w"))


def text_key(document_id: str, text: str) -> Column:
    """What tells documents apart, also where an id repeats with another text."""
    return F.struct(F.col(document_id).alias("id"), F.xxhash64(F.col(text)).alias("text"))


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame, document_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """How much of each document repeats benchmark items; one row per row of ``documents``.

    Returns the document's id, ``n_words``, ``n_hit`` (words inside an
    occurrence of ten consecutive words of an item, or of a whole shorter
    item) and ``items`` (ids of the items found, as sorted strings). A null or
    empty text has no words and no hits; an item with a null id or without
    words is never found. Documents may be null in any column, and repeat.
    """
    items = _hashed(benchmark.where(F.col(item_id).isNotNull()), F.col(item_id).cast("string"), item_text)
    spans = _spans(_hashed(documents, text_key(document_id, text), text), items)
    hit = spans.select("key", "item", F.explode(F.sequence("first", "last")).alias("word"))
    found = hit.groupBy("key").agg(F.count_distinct("word").alias("n_hit"), F.sort_array(F.collect_set("item")).alias("items"))
    found = found.select(F.col("key.id").alias("found_id"), F.col("key.text").alias("found_text"), "n_hit", "items")
    counted = documents.select(text_key(document_id, text).alias("key"), F.size(words(F.col(text))).cast("long").alias("n_words"))
    joined = counted.join(found, F.col("key.id").eqNullSafe(F.col("found_id")) & (F.col("key.text") == F.col("found_text")), "left")
    return joined.select(
        F.col("key.id").alias(document_id),
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )
