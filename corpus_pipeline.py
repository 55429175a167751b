"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns what the next one
reads; all but the last return the documents they keep, columns unchanged.
Stages work on empty tables and on nulls in any column. Those that compare
documents give each row a key of its own first, so ids may be null or repeat.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscreen.llm import decontamination, language_id, near_duplicates, packing, quality
from payscreen.llm.jobs import tokenizer_file
from payscreen.llm.sampling import labelled_sample
from payscreen.llm.sieve import with_may_match
from payscreen.sources.tables import materialize, read_table

GOOD_QUALITY = 0.3
LABELLED_ROWS = 4096


def _keyed(docs: DataFrame) -> DataFrame:
    """Each row as ``document`` with a key of its own, ``row``: its place in the stored table.

    Documents that aren't read straight from files are stored first.
    """
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("index"))
    try:
        return docs.select(F.struct("*").alias("document"), place.alias("row"))
    except AnalysisException:
        return _keyed(materialize(docs, "documents"))


def _without(keyed: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents less the rows in ``dropped``, stored first so that Spark knows their size when it plans the join.

    Only documents that may be among them take part in the join.
    """
    rows = materialize(dropped.select(F.col("row").alias("dropped")), "dropped-documents")
    told = with_may_match(keyed, "row", rows)
    left = told.where("may_match").join(rows, F.col("row") == F.col("dropped"), "left_anti")
    return told.where("not may_match").unionByName(left).select("document.*")


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents whose language is recognised, by a model of those with a language given."""
    found = language_id.identify(docs, language_id.train(docs))
    return found.where("not rejected").select("document.*")


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that resemble those labelled as good."""
    model = quality.train(labelled_sample(docs, read_table(spark, data_dir, "labels"), "quality", LABELLED_ROWS))
    return quality.score(docs, model).where(F.col("score") >= GOOD_QUALITY).select("document.*")


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    keyed = _keyed(docs)
    return _without(keyed, near_duplicates.near_duplicates(keyed, key="row", text="document.text").where("not kept"))


def not_in_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that repeat a passage of the benchmark."""
    keyed = _keyed(docs)
    overlap = decontamination.benchmark_overlap(keyed, read_table(spark, data_dir, "benchmark"), document_id="row", text="document.text")
    return _without(keyed, overlap.where("n_hit > 0"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of 2048."""
    return packing.pack(docs, tokenizer_file(), keep_ids=True)


STAGES = [
    ("language identification", known_language),
    ("quality classifier", good_quality),
    ("near-duplicate removal", one_of_each),
    ("benchmark decontamination", not_in_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents, each to the table that the one before wrote."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
