"""The stages in a row, on the small tables with nulls and repeats and on empty ones."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_stage_keeps_part_of_the_documents(spark, data_root):
    folder = f"{data_root}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.materialize(stage(spark, docs, folder), "stage")
        assert kept.columns == docs.columns
        assert 0.5 * docs.count() < kept.count() <= docs.count(), name
        assert kept.exceptAll(docs).count() == 0
        docs = kept
    packed = corpus_pipeline.packed(spark, docs, folder)
    assert packed.where("start = 0").count() == docs.count()


def test_empty_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, f"{data_root}/odd").count() == 0


def test_copies_and_benchmark_passages_go_with_or_without_an_id(spark, scratch):
    draw = random.Random(4)
    text = lambda: " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(200))
    one, two, item, clean = text(), text(), text(), text()
    rows = [(None, f"{one} end"), (None, f"{one} stop"), (5, two), (5, two), (6, clean), (7, None), (7, None)]
    leaked = [(None, f"{text()} {item[60:400]} more"), (6, f"{text()} {item}")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows + leaked], "doc_id long, text string, dropped string, row int")
    spark.createDataFrame([("i1", item)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = corpus_pipeline.one_of_each(spark, docs, scratch)
    assert kept.columns == docs.columns
    texts = sorted(r.text or "" for r in kept.collect())
    assert len(texts) == len(rows) + len(leaked) - 2 and texts.count(two) == 1 and sum(t.startswith(one) for t in texts) == 1
    left = corpus_pipeline.not_in_benchmark(spark, docs, scratch)
    assert sorted(r.text or "" for r in left.collect()) == sorted(t or "" for _, t in rows)
