"""Benchmark overlap against a brute-force search of all windows."""

from __future__ import annotations

import random
import re

from payscreen.llm.decontamination import benchmark_overlap

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _brute_force(text, items):
    own, hit, found = _words(text), set(), set()
    for item, other in items:
        other = _words(other)
        size = min(10, len(other))
        windows = {tuple(other[i : i + size]) for i in range(len(other) - size + 1)} if size else ()
        for i in range(len(own) - size + 1) if size else ():
            if tuple(own[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(str(item))
    return len(own), len(hit), sorted(found)


def test_matches_brute_force(spark):
    draw = random.Random(5)
    # Made-up words; few of them, so that grams repeat and tie.
    text = lambda n, kinds: " ".join(draw.choice(["Été", "b", "c9", "don't", "E"][:kinds]) for _ in range(n))
    items = [(i, text(draw.randint(10, 30), draw.randint(1, 5))) for i in range(12)] + [(50, "b c9 b"), (51, "!?"), (52, None), (53, "Été")]
    documents = [None, "", "...", "a " * 12, "b " * 25] + [text(draw.randint(1, 80), draw.randint(2, 5)) for _ in range(60)]
    documents += [f"{text(7, 5)} {items[k][1][a:]} {text(9, 5)}" for k in range(12) for a in (0, 5, 20)]
    for chosen in (items, items[:12]):
        rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(documents)], "doc_id long, text string, item string")
        bench = spark.createDataFrame(chosen, "item_id long, text string")
        got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in benchmark_overlap(rows, bench).collect()}
        assert got == {i: _brute_force(t, chosen) for i, t in enumerate(documents)}


def test_repeated_and_null_ids_keep_their_own_result(spark):
    passage = " ".join(f"w{i}" for i in range(12))
    rows = spark.createDataFrame([(None, passage), (None, "clean"), (1, passage), (1, passage), (1, None)], "doc_id long, text string")
    out = benchmark_overlap(rows, spark.createDataFrame([(9, passage)], "item_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_hit) for r in out) == [(0, 1, 0), (0, 12, 12), (1, 0, 0), (1, 12, 12), (1, 12, 12)]


def test_empty_tables(spark):
    rows, bench = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert [r.n_hit for r in benchmark_overlap(rows, bench).collect()] == [0]
    assert benchmark_overlap(rows.limit(0), bench).count() == 0
