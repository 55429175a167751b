"""What the corpus jobs return, column by column, against plain Python."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from zlib import crc32

import pytest

from payscreen.llm import jobs


def test_shards_have_gapless_slots_and_grow_only_into_the_new_one(spark, data_root):
    texts = defaultdict(list)
    for r in spark.read.parquet(f"{data_root}/odd/documents.parquet").collect():
        texts[r.doc_id].append((r.text or "").encode())
    rows, slots, places = jobs.document_shards(spark, f"{data_root}/odd").collect(), defaultdict(list), defaultdict(set)
    for r in rows:
        slots[r.shard].append(r.slot)
        places[r.doc_id].add((r.shard, r.grown_shard))
        assert r.law == "key" and r.grown_shard in (r.shard, jobs.SHARDS)
        assert (r.size - 16, r.text_crc32) in {(len(t), crc32(t)) for t in texts[r.doc_id]}
    assert len(rows) == sum(map(len, texts.values()))
    assert set(slots) <= set(range(jobs.SHARDS)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(p) == 1 for p in places.values())


def test_benchmark_leaks_equal_a_search_of_every_window(spark, scratch):
    draw = random.Random(8)
    text = lambda n: " ".join(draw.choices(["Ab", "b1", "cé", "dd", "e"], k=n))
    items = [("i2", text(30)), ("i10", text(12)), ("i1", "Lone words"), ("i3", None), ("i4", "...")]
    passages = [t for _, t in items if t]
    docs = [(n, f"{text(9)}, {draw.choice(passages)}! {text(9)} {draw.choice(passages)}") for n in range(12)]
    docs += [(20, None), (21, ""), (22, "lone"), (23, "LONE-words lone words"), (24, text(40))]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")

    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    wanted = {}
    for n, t in docs:
        own, hit, found = words(t), set(), set()
        for item, passage in items:
            its = words(passage)
            size = min(10, len(its))
            windows = {tuple(its[i : i + size]) for i in range(len(its) - size + 1)} if its else set()
            for i in range(len(own) - size + 1) if size else ():
                if tuple(own[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    found.add(item)
        wanted[n] = (len(own), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit))
    assert {r[0]: tuple(r)[1:] for r in jobs.benchmark_leaks(spark, scratch).collect()} == wanted


@pytest.mark.parametrize(
    "job, parts, rest, threshold", [(jobs.toxicity_scores, 3, 1, 0.7), (jobs.quality_scores, 5, 0, 0.3), (jobs.document_languages, 4, 2, None)]
)
def test_every_document_is_scored_and_marked_if_held_out(spark, data_root, job, parts, rest, threshold):
    ids = [r.doc_id for r in spark.read.parquet(f"{data_root}/odd/documents.parquet").select("doc_id").collect()]
    rows = job(spark, f"{data_root}/odd").collect()
    assert sorted(map(str, ids)) == sorted(str(r.doc_id) for r in rows)
    for r in rows:
        assert r.doc_id is None or r.held_out == (crc32(str(r.doc_id).encode()) % parts == rest)
        assert 0 <= r.score <= 1
        assert threshold is None or r.predicted == (r.score >= threshold)
