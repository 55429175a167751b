"""Packing, language, quality, toxicity and likelihood on small made-up texts."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from payscreen.llm import language_id, language_model, packing, quality, toxicity
from payscreen.llm.text import ALPHANUMERIC, split_words, utf8

ODD = [None, "", " ", "...", "Été  bien\n\n fait ", "a" * 3000, "x y " * 900, "it's <|endoftext|> here", "1  2  3\0 4"]


def test_words_keep_their_hash_wherever_they_stand():
    texts = pa.array(["Ab, cd", None, "", "cd ab", "éé-AB"])
    found = split_words(*utf8(texts), ALPHANUMERIC)
    assert np.diff(found.bounds).tolist() == [2, 0, 0, 2, 2]
    ab, cd = found.hashes[:2]
    assert found.hashes[2:4].tolist() == [cd, ab] and found.hashes[5] == ab


@pytest.fixture(scope="module")
def vocabulary_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_long_texts_are_encoded_in_parts_without_a_trace(vocabulary_file, monkeypatch):
    encoder = packing.Encoder(vocabulary_file)
    texts = [t or "" for t in ODD] + ["Many words,  some\n spaces <|endoftext|> and don't stop 12 345. " * 20]
    whole = [encoder.encode(t).tolist() for t in texts]
    for size in (1, 2, 7, 100):
        monkeypatch.setattr(packing, "PART", size)
        assert [encoder.encode(t).tolist() for t in texts] == whole


def test_packed_pieces_give_back_the_tokenizers_ids(spark, vocabulary_file):
    from tokenizers import Tokenizer

    texts = ODD + ["Plain words, and more of them. " * n for n in range(1, 90)]
    rows = spark.createDataFrame([(i if i else None, t, 5) for i, t in enumerate(texts)] + [(3, texts[3], 5)], "doc_id long, text string, offset int")
    out = packing.pack(rows, vocabulary_file, length=256, keep_ids=True, group_rows=40).collect()
    tokenizer = Tokenizer.from_file(vocabulary_file)
    want = Counter(tuple([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]) for t in [*texts, texts[3]])
    whole, used = {}, {}
    for r in sorted(out, key=lambda r: (r.doc_id or 0, r.start)):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.ids_crc32 == zlib.crc32(bytes(r.ids)) and len(ids) == r.length <= 256
        whole.setdefault(r.doc_id, []).extend(ids)
        used.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert Counter(i for t in want.elements() for i in t) == Counter(i for t in whole.values() for i in t)
    assert all(tuple(v) in want for k, v in whole.items() if k != 3)
    for pieces in used.values():
        ends = [0, *(a + n for a, n in sorted(pieces))]
        assert [a for a, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 256
    assert len(used) * 256 < 1.1 * sum(r.length for r in out) + 3 * 256


def test_first_fit_decreasing_takes_the_first_bin_with_room():
    draw = random.Random(2)
    for count in (0, 1, 5, 60):
        sizes, free, want = np.array([draw.randint(1, 50) for _ in range(count)], int), [], {}
        for i in sorted(range(count), key=lambda i: -sizes[i]):
            want[i] = next((b for b, room in enumerate(free) if room >= sizes[i]), len(free))
            free += [50] * (want[i] == len(free))
            free[want[i]] -= sizes[i]
        assert packing.first_fit_decreasing(sizes, 50)[0].tolist() == [want[i] for i in range(count)]


def _texts(draw, syllables, count, extra=()):
    word = lambda: "".join(draw.choice(syllables) for _ in range(draw.randint(1, 3)))
    return [" ".join([*(word() for _ in range(draw.randint(8, 60))), *extra]) for _ in range(count)]


def test_languages_of_new_texts_are_found(spark):
    draw = random.Random(4)
    kinds = {"aa": ["ka", "to", "mi"], "bb": ["sch", "ung", "er"], "cc": ["é", "ou", "re"]}
    rows = [(t, k, i) for k, s in kinds.items() for i, t in enumerate(_texts(draw, s, 120))] + [(t, None, 0) for t in ODD] + [("ka to", None, 0)] * 3
    table = spark.createDataFrame(rows, "text string, lang string, score int")
    model = language_id.train(table.where("score % 3 > 0"), rows=200)
    out = language_id.identify(table.where("score % 3 = 0"), model).collect()
    assert len(out) == sum(r[2] % 3 == 0 for r in rows)
    known = [r for r in out if r.document.lang]
    assert sum(r.language == r.document.lang and not r.rejected for r in known) > 0.97 * len(known)
    assert {r.language for r in out if r.document.text in (None, "", " ", "...")} == {"und"}
    assert language_id.train(table.limit(0)) is None
    assert language_id.identify(table, None).where("not rejected").count() == 0


def test_quality_votes_separate_debris(spark):
    draw = random.Random(6)
    good, bad = _texts(draw, ["ka", "to", "mi"], 150), [t.upper().replace(" ", "!! ") for t in _texts(draw, ["ka", "to", "mi"], 150)]
    train = spark.createDataFrame([(t, 1) for t in good[:100]] + [(t, 0) for t in bad[:100]], "text string, label int")
    model = quality.train(train)
    table = spark.createDataFrame([(t, "clash") for t in [*good[100:], *bad[100:], *ODD]], "text string, label string")
    scores = {r.document.text: r.score for r in quality.score(table, model).collect()}
    assert min(scores[t] for t in good[100:]) > 0.5 > max(scores[t] for t in bad[100:])
    assert all(0 <= s <= 1 for s in scores.values()) and scores[None] == scores[""]
    assert quality.train(train.limit(0)) is None
    assert quality.score(table, None).first().score == 0.5


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_the_automaton_finds_the_terms_within_reach():
    draw, terms = random.Random(8), ["abab", "abcab", "ccabba", "bacabcab", "cab"]
    trie = toxicity.build_trie(terms)
    for _ in range(3000):
        word = "".join(draw.choice("abc") for _ in range(draw.randint(1, 9)))
        near = [(d, t) for t in terms if (d := _distance(word, t)) <= toxicity.edits_allowed(len(t))]
        assert toxicity.nearest_term(word, trie) == min(near, default=None)


def test_misspelled_terms_count_and_quoted_ones_do_less(spark):
    # "grumbleface" and "snorkwit" are made-up insults.
    draw = random.Random(9)
    clean = [(t, 0) for t in _texts(draw, ["ka", "to", "mi"], 200)]
    toxic = [(t, 1) for t in _texts(draw, ["ka", "to", "mi"], 30, ["grumbleface"]) + _texts(draw, ["ka", "to", "mi"], 30, ["snorkwit", "to"])]
    model = toxicity.train(spark.createDataFrame(clean + toxic, "text string, label int"))
    assert set(model.terms) >= {"grumbleface", "snorkwit"}
    new = ["you Grumbelface, ka", "ka to snorkwitt mi", "ka to mi", 'they wrote "snorkwit" there', *ODD]
    out = toxicity.score(spark.createDataFrame([(t, 1.0) for t in new], "text string, score double"), model)
    scores = {r.document.text: r.score for r in out.collect()}
    assert min(scores[t] for t in new[:2]) >= 0.7 > scores[new[3]] > scores[new[2]]
    assert all(scores[t] == scores[new[2]] for t in ODD)


def test_likelihoods_count_exactly_and_beat_word_counts(spark):
    draw = random.Random(10)
    texts = [" ".join(draw.choice("abcdef" if i % 2 else "uvwxyz") for _ in range(40)) for i in range(400)] + ODD + ["never seen"]
    table = spark.createDataFrame([(i, t, i % 5 != 1, 7) for i, t in enumerate(texts)], "doc_id int, text string, learn boolean, word int")
    out = {r.document.doc_id: r for r in language_model.log_likelihood(table, F.col("learn")).collect()}
    split = lambda t: [*"".join(c.lower() if c.isascii() else c for c in t or "").translate({9: " ", 10: " ", 11: " ", 12: " ", 13: " "}).split(" "), None]
    words = {i: [w for w in split(t) if w != ""] for i, t in enumerate(texts)}
    counts = Counter(w for i, own in words.items() if i % 5 != 1 for w in own)
    total = sum(counts.values())
    for i, own in words.items():
        base = sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own)
        assert (out[i].n_tokens, out[i].n_known, out[i].train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert out[i].base_score == pytest.approx(base) and out[i].score < 0
    held = [r for i, r in out.items() if i % 5 == 1 and i < 400]
    assert sum(r.score for r in held) > 0.9 * sum(r.base_score for r in held)


def test_long_texts_and_every_partition_teach_the_network(spark):
    draw = random.Random(12)
    short = [" ".join(draw.choice("abcdef") for _ in range(40)) for _ in range(200)]
    # Only texts of over 20,000 characters tell that these words come in turn.
    long = [" ".join("uvwxyz"[i % 6] for i in range(12_000 + n)) for n in range(20)]
    table = spark.createDataFrame([(t,) for t in short + long], "text string").repartition(2)
    known = language_model.vocabulary(language_model.word_counts(table))
    words, bounds = language_model.tokens(pa.array(["u v w x y z " * 20]))
    score = lambda network: network.score(language_model._look_up(words, known)[1], bounds)[0] / len(words)
    assert score(language_model.train(table, known)) > np.log(1 / 6)
    network = language_model.Network(known.words)
    before = score(network)
    language_model._learn_everywhere(table, known, network)
    assert score(network) > before


def test_texts_share_one_unit_of_probability():
    network = language_model.Network(70)
    states = np.random.default_rng(1).normal(size=(3, language_model.HIDDEN)).astype(np.float32)
    every = range(70 + language_model.BANDS + 1)
    total = sum(np.exp(network.predict(states, np.full(3, i))[0]) for i in every)
    assert total == pytest.approx(np.ones(3), abs=1e-4)


def test_the_networks_gradient_equals_a_numeric_one():
    draw = np.random.default_rng(2)
    network = language_model.Network(70)
    network.weights = {k: draw.normal(0, 0.4, w.shape) for k, w in network.weights.items()}
    words, first = draw.integers(0, 75, (5, 3)), np.zeros((5, 3), bool)
    first[2, 1] = first[0, 0] = True
    start = draw.normal(0, 0.5, (3, language_model.HIDDEN))
    slopes = {k: np.zeros_like(w) for k, w in network.weights.items()}
    network.learn(words, first, start, slopes)

    def loss():
        state, total = start, 0.0
        for now, fresh in zip(words, first, strict=True):
            state = np.where(fresh[:, None], 0, state)
            total -= network.predict(state, now)[0].sum()
            state = network.step(now, state)[0]
        return total

    for name, weights in network.weights.items():
        flat, own = weights.reshape(-1), slopes[name].reshape(-1)
        for i in [int(np.abs(own).argmax()), *draw.integers(0, len(flat), 6)]:
            kept = flat[i]
            up, down = (loss() for flat[i] in (kept + 1e-4, kept - 1e-4))
            flat[i] = kept
            assert np.isclose((up - down) / 2e-4, own[i], rtol=1e-3, atol=1e-5), name


def test_a_single_very_long_text_teaches_its_language(spark):
    draw = random.Random(12)
    rows = [(t, "aa") for t in _texts(draw, ["ka", "to"], 40)] + [(" ".join(_texts(draw, ["sch", "ung"], 2500)), "bb")]
    table = spark.createDataFrame([*rows, *[(f"{rows[-1][0]} {i}", "bb") for i in range(4)]], "text string, lang string")
    assert len(rows[-1][0]) > 200_000
    model = language_id.train(table)
    new = spark.createDataFrame([(t,) for t in _texts(draw, ["sch", "ung"], 5)], "text string")
    assert {r.language for r in language_id.identify(new, model).collect()} == {"bb"}


def test_a_rare_kind_of_abuse_yields_terms(spark):
    # "grumbleface" and "zworkel" are made-up insults; the second marks 1 % of the toxic texts.
    draw = random.Random(13)
    calm = [(t, 0) for t in _texts(draw, ["ka", "to", "mi"], 300)]
    toxic = [(t, 1) for t in _texts(draw, ["ka", "to", "mi"], 495, ["grumbleface"])] + [(t, 1) for t in _texts(draw, ["ka", "to", "mi"], 5, ["zworkel"])]
    model = toxicity.train(spark.createDataFrame(calm + toxic, "text string, label int"))
    assert {"grumbleface", "zworkel"} <= set(model.terms)


def test_small_token_ids_move_in_half_the_bytes():
    for top, size in ((65_535, 2), (65_536, 4)):
        ids = np.array([0, 1, top], "<u4").tobytes()
        moved = packing._narrow(ids)
        assert len(moved) == 3 * size and packing._widen(moved, 3) == ids
