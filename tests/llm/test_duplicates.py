"""Near-duplicate texts and vectors against brute force."""

from __future__ import annotations

import random

import numpy as np

from payscreen.llm.near_duplicates import near_duplicates
from payscreen.llm.vector_duplicates import near_vectors


def _groups(ids, linked):
    group = {i: i for i in ids}
    while True:
        before = dict(group)
        for a, b in linked:
            group[a] = group[b] = min(group[a], group[b])
        if group == before:
            return group


def test_texts_group_as_brute_force_says(spark):
    draw = random.Random(3)
    word = lambda: f"w{draw.randint(0, 9999)}"
    texts = []
    for _ in range(25):
        base = [word() for _ in range(draw.randint(30, 200))]
        texts.append(base)
        for _ in range(draw.randint(0, 6)):
            copy = list(base)
            for _ in range(draw.randint(0, 2)):
                copy[draw.randrange(len(copy))] = word()
            texts.append(copy)
    texts += [["a", "b"], ["a", "b"], ["a"]]
    runs = [{tuple(t[i : i + 5]) for i in range(max(1, len(t) - 4))} for t in texts]
    linked = [(i, j) for i, a in enumerate(runs) for j, b in enumerate(runs[:i]) if len(a & b) >= 0.8 * len(a | b)]
    rows = spark.createDataFrame([(i, " ".join(t).title(), "x") for i, t in enumerate(texts)], "doc_id int, text string, node string")
    out = {r.doc_id: r for r in near_duplicates(rows).collect()}
    assert {i: r.group_id for i, r in out.items()} == _groups(range(len(texts)), linked)
    assert all(r.kept == (i == r.group_id) for i, r in out.items())


def test_copies_are_found_among_many_texts_with_one_long_line(spark):
    draw = random.Random(5)
    some = lambda n: [f"w{draw.randint(0, 99999)}" for _ in range(n)]
    line, texts = some(104), []
    for i in range(400):
        own = some(14)
        texts.append(line + own)
        if i % 20 == 0:
            texts.append(line + own[:7] + some(7))
    runs = [{tuple(t[i : i + 5]) for i in range(len(t) - 4)} for t in texts]
    linked = [(i, j) for i, a in enumerate(runs) for j, b in enumerate(runs[:i]) if len(a & b) >= 0.8 * len(a | b)]
    assert len(linked) == 20
    out = near_duplicates(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id int, text string")).collect()
    assert {r.doc_id: r.group_id for r in out} == _groups(range(len(texts)), linked)


def test_a_line_repeated_many_times_hides_no_copy(spark):
    texts = [" ".join(f"t{k}w{i}" for i in range(104)) for k in range(5)]
    rows = [(k, t) for k, t in enumerate(texts)] + [(k + 5, t + " buy this now" * 200) for k, t in enumerate(texts)]
    out = near_duplicates(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert {r.doc_id: r.group_id for r in out} == {i: i % 5 for i in range(10)}


def test_odd_texts(spark):
    rows = [(1, None), (2, None), (3, ""), (4, ""), (5, "?!"), (6, "one two"), (6, "one two"), (6, "three"), (None, "One, two"), (None, "alone")]
    out = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = sorted((r.doc_id or 0, r.group_id or 0, r.kept) for r in out)
    assert found == [(0, 0, True), (0, 6, False), (1, 1, True), (2, 2, True), (3, 3, True), (4, 3, False), (5, 5, True), (6, 6, True), (6, 6, True), (6, 6, True)]
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_vectors_link_as_brute_force_says(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(60, 8))
    vectors = np.concatenate([c + draw.normal(scale=s, size=(12, 8)) for c, s in zip(centres, np.linspace(0, 0.4, 60))])
    labels = draw.integers(0, 3, len(vectors)).tolist()
    rows = [(i, v.tolist(), k) for i, (v, k) in enumerate(zip(vectors, labels))]
    odd = [None, [], [0.0] * 8, [None, *[1.0] * 7], [float("nan"), *[1.0] * 7], [float("inf"), *[1.0] * 7], [1.0, 2.0]]
    rows += [(len(vectors) + i, v, 0) for i, v in enumerate(odd)] + [(900, vectors[0].tolist(), None), (901, vectors[0].tolist(), labels[0])]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = [(i, j) for i in range(len(unit)) for j in range(i) if labels[i] == labels[j] and unit[i] @ unit[j] >= 0.98]
    close += [(901, 0), *((901, i) for i in range(1, len(unit)) if labels[i] == labels[0] and unit[i] @ unit[0] >= 0.98)]
    out = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows, "vec_id int, embedding array<double>, label int")).collect()}
    groups = _groups([r[0] for r in rows], close)
    for i, *_ in rows:
        assert (out[i].n_links, out[i].component_id, out[i].kept) == (sum(i in p for p in close), groups[i], groups[i] == i)


def test_no_vectors(spark):
    assert near_vectors(spark.createDataFrame([], "vec_id int, embedding array<float>, label int")).count() == 0


def test_near_copies_without_an_id_are_joined(spark):
    text = " ".join(f"word{i}" for i in range(200))
    rows = [(None, f"{text} one"), (4, f"{text} two"), (None, f"{text} three")]
    out = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r.group_id for r in out] == [4, 4, 4] and sum(r.kept for r in out) == 1
