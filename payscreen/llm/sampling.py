"""Bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payscreen.sources.tables import materialize


def bucket(key: Column, parts: int) -> Column:
    """A number from 0 to ``parts - 1`` that the text of ``key`` decides."""
    return F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(parts))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Up to ``rows`` documents with their ``label``, the same ones on every run: columns ``text`` and ``label``.

    Rows with a null key or label are left out, and so are labels of documents
    that aren't there. Only the chosen documents' texts move. The sample is
    stored once in the work folder, since training reads it several times.
    """
    known = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
    known = known.join(documents.select(F.col(key).alias("present")), F.col(key) == F.col("present"), "left_semi")
    chosen = known.select(F.col(key).alias("chosen"), F.col(label).alias("label")).orderBy(F.xxhash64("chosen"), "chosen", "label").limit(rows)
    rows = documents.select(F.col(key).alias("chosen"), F.col(text).alias("text")).join(chosen, "chosen")
    return materialize(rows.select("text", "label"), "labelled-sample")


def smallest_hashes(rows: DataFrame, text: str, most: int) -> DataFrame:
    """Up to ``most`` rows with different texts, the same ones on every run.

    Only hashes are sorted, so no task gathers texts that aren't chosen.
    """
    hashed = rows.withColumn("_hash", F.xxhash64(text))
    last = hashed.select("_hash").distinct().orderBy("_hash").limit(most).agg(F.max("_hash")).first()[0]
    return hashed.where(F.col("_hash") <= last).dropDuplicates(["_hash"]).drop("_hash")
