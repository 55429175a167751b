"""Phrases against a count of every run of words, on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from payscreen.llm import phrases
from payscreen.llm.text import LOWER, UPPER

ODD = [None, "", " \t ", ".;.", "One", "ONE  two\tone two.one two", "é é é é é é", "a" * 5000, "x y " * 3000]


def every_phrase(rows, least, longest, most, covered=100):
    counts, totals, out = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").translate(str.maketrans(UPPER, LOWER))):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    for lang, own in counts.items():
        known = {p: a for p, a in own.items() if a >= least and len(p) > 1}
        inside = {q[i : i + k] for q, a in known.items() for k in range(2, len(q)) for i in range(len(q) - k + 1) if 100 * a >= covered * own[q[i : i + k]]}
        scored = []
        for p, a in known.items():
            if p not in inside:
                score, cut = min((1000 * a * totals[lang] // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), own[p[:cut]], own[p[cut:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:most], 1):
            out.append((lang, rank, p.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("least, longest, most, covered", [(5, 5, 2000, 100), (3, 3, 20, 60), (40, 2, 5, 100)])
def test_collocations_equal_those_of_a_full_count(spark, least, longest, most, covered):
    draw = random.Random(least)
    words = ["ka", "to", "Mi", "re", "é", "do", "ka.", "to,", "so"]
    rows = [(" ".join(draw.choices(words, [9, 7, 5, 4, 3, 2, 2, 1, 1], k=draw.randint(0, 40))), draw.choice(["ka", "to", None])) for _ in range(150)]
    # Languages are named like words here, which must not mix their counts.
    # Repeats within a single text are what a sample of texts misses.
    rows += [("lone words stand here. " * 50, "ka"), *((t, "to") for t in ODD), *[("many copies of one text", "")] * 60]
    table = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, n int")
    got = phrases.collocations(table, most, least, longest, covered)
    assert sorted(map(tuple, got.collect())) == every_phrase(rows, least, longest, most, covered)


def test_no_texts_have_no_phrases(spark):
    table = spark.createDataFrame([(None, "aa"), ("", None)], "text string, lang string")
    assert phrases.collocations(table).count() == phrases.collocations(table.limit(0)).count() == 0
