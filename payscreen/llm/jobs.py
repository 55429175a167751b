"""The corpus operators applied to the stored tables, each a function of ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscreen.llm import (
    decontamination, language_id, language_model, main_text, near_duplicates, packing, phrases,
    quality, resampling, sharding, toxicity, url_rules, vector_duplicates,
)
from payscreen.llm.sampling import bucket, labelled_sample
from payscreen.sources.tables import read_table

SHARDS = 40
URL_RULES = [
    url_rules.place_rule("allow", "org/"),
    url_rules.place_rule("block", "example.org/es/"),
    url_rules.place_rule("block", "example.org/en/1"),
    url_rules.place_rule("allow", "com/fr/"),
    url_rules.place_rule("block", "com/de/"),
]
# Gambling and pill shops, for hosts and paths that no place rule fits.
URL_WORDS = [url_rules.word_rule("block", word) for word in ("bets", "betting", "casino", "jackpot", "pills", "poker", "viagra")]


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard by its id, its slot there, and its shard if one more is added."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        sharding.shard_of(F.col("doc_id"), [1.0] * SHARDS).alias("shard"),
        sharding.shard_of(F.col("doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard"),
    )
    return sharding.with_slots(documents, "shard", ["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each crawled page may be used, by the rule that fits its URL best."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    place = F.when(F.contains("rule", F.lit("/")), F.col("rule"))
    return url_rules.judge(pages, URL_RULES + URL_WORDS).select("page.page_id", "host", "path", place.alias("rule"), "verdict")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat passages of the benchmark, and how many of their words."""
    documents, benchmark = (read_table(spark, data_dir, t) for t in ("documents", "benchmark"))
    return decontamination.benchmark_overlap(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def tokenizer_file() -> str:
    """The vocabulary in the folder that TOKENIZER_DIR names, on the driver and every executor."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2048 tokens."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return packing.pack(documents, tokenizer_file())


def toxicity_scores(spark: SparkSession, data_dir: str, labelled_rows: int = 6000) -> DataFrame:
    """How likely each document is toxic, learned from at most ``labelled_rows`` labels.

    A third of the documents, chosen by id, is held out from training.
    """
    documents, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    held_out = bucket(F.col("doc_id"), 3) == 1
    model = toxicity.train(labelled_sample(documents, labels.where(~held_out), "toxic", labelled_rows))
    return toxicity.score(documents.select("doc_id", held_out.alias("held_out"), "text"), model).select(
        "document.doc_id", "document.held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def quality_scores(spark: SparkSession, data_dir: str, labelled_rows: int = 4096) -> DataFrame:
    """How good each document's text is, by the vote of at most ``labelled_rows`` labelled ones.

    A fifth of the documents, chosen by id, is held out from training.
    """
    documents, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    held_out = bucket(F.col("doc_id"), 5) == 0
    model = quality.train(labelled_sample(documents, labels.where(~held_out), "quality", labelled_rows))
    return quality.score(documents.select("doc_id", held_out.alias("held_out"), "text"), model).select(
        "document.doc_id", "document.held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language by its text; a quarter, chosen by id, is held out from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = bucket(F.col("doc_id"), 4) == 2
    model = language_id.train(documents.where(~held_out))
    return language_id.identify(documents.select("doc_id", held_out.alias("held_out"), "text"), model).select(
        "document.doc_id", "document.held_out", F.col("language").alias("lang_pred"), "score"
    )


def duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicate texts that each document belongs to, and the one to keep of each."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many embeddings of its label each one nearly equals, and the smallest one it is connected to."""
    return vector_duplicates.near_vectors(read_table(spark, data_dir, "embeddings"))


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable each document's whole text is; a fifth, chosen by id, is held out from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = bucket(F.col("doc_id"), 5) == 1
    scored = language_model.log_likelihood(documents.select("doc_id", held_out.alias("held_out"), "text"), ~F.col("held_out"))
    return scored.select("document.doc_id", "document.held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most, with the counts that show it."""
    return phrases.collocations(read_table(spark, data_dir, "documents").select("text", "lang"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of each crawled page as plain text."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    found = main_text.main_text(pages, main_text.train(pages))
    return found.select("page.page_id", "page.url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words resemble the benchmark's."""
    documents, benchmark = (read_table(spark, data_dir, t) for t in ("documents", "benchmark"))
    return resampling.resample(documents.select("doc_id", "text"), benchmark.select("text"))
