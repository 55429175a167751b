"""Resampling against plain word loops, on small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from math import floor, log
from zlib import crc32

import numpy as np
import pytest

from payscreen.llm import resampling
from payscreen.llm.text import LOWER, UPPER


def every_feature(text, longest, buckets):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(str.maketrans(UPPER, LOWER)))
    return [crc32(" ".join(words[i : i + k]).encode()) % buckets for k in range(1, longest + 1) for i in range(len(words) - k + 1)], len(words)


def drawn(documents, target, share, longest, buckets, shortest, seed):
    own = [every_feature(t, longest, buckets) for _, t in documents]
    s, t = Counter(b for x, _ in own for b in x), Counter(b for x in target for b in every_feature(x, longest, buckets)[0])
    gain = [floor(1000 * log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)]
    rows = []
    for (key, _), (found, words) in zip(documents, own, strict=True):
        h = int(hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found) // max(len(found), 1)
        rows.append([key, len(found), weight, weight + floor(-1000 * log(-log((h + 0.5) / 2**32))), None, words])
    able = [r for r in rows if r[5] >= shortest]
    for rank, row in enumerate(sorted(able, key=lambda r: (-r[3], r[0] is not None, r[0] or 0, r[1], r[2]))[: share * len(able) // 100], 1):
        row[4] = rank
    return Counter(tuple(r[:5]) for r in rows)


@pytest.mark.parametrize("longest, share", [(1, 10), (3, 50), (2, 100)])
def test_draws_equal_those_of_a_plain_count(spark, longest, share):
    draw = random.Random(longest)
    word = lambda: draw.choice(["Ka", "to", "mi", "é7", "x"]) + draw.choice(["", "do", "re"])
    rows = [(i, draw.choice([" ", "-", ". "]).join(word() for _ in range(draw.randint(0, 60)))) for i in range(200)]
    rows += [(1000, None), (1001, ""), (1002, "ab " * 9000), (1003, " .. "), *[(7, "same text and id " * 9)] * 3, (None, "no id " * 20)]
    target = ["ka do ka to", None, "Mire mire to to"]
    documents = spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id long, text string, weight double")
    got = resampling.resample(documents, spark.createDataFrame([(t,) for t in target], "text string"), share, longest, buckets=97)
    assert Counter(map(tuple, got.collect())) == drawn(rows, target, share, longest, 97, 20, 2024)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a few words")], "doc_id long, text string")
    assert resampling.resample(none, some).count() == 0
    assert resampling.resample(some, none).first()["rank"] is None


def test_checksums_of_neighbours_compose():
    pairs = [(b"ab", b"c"), (b"", b"xyz"), (b"long " * 50, b"text " * 300), (b"q", b"")]
    one, other = (np.array([crc32(p[i]) for p in pairs], np.uint32) for i in (0, 1))
    assert resampling.joined_checksums(one, other, np.array([len(b) for _, b in pairs])).tolist() == [crc32(a + b) for a, b in pairs]
