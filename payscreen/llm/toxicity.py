"""Toxic documents, by abusive terms in any spelling and the words around them.

The terms are learned from labelled documents and kept in a trie. A word that
isn't a term itself may be a misspelled one: its Levenshtein automaton, which
accepts all strings within a few edits, walks the trie and ends at the terms
it accepts. Terms between quotation marks count as quoted, not as abuse.

Some languages build abuse into compounds. Besides whole words, the terms
therefore hold stems, written ``stem*``, which tell only where a text is
dense with words that begin so.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscreen.llm.text import ALPHANUMERIC, LOWERED, split_words, utf8, with_texts, words

QUOTES = frozenset('"“”„«»‹›')
WINDOW = 8
ENOUGH = 4
STEMS, DENSE = (4, 5), 0.006
#: A text's evidence. "Misspelled" comes on top of "term", so what labels say of terms holds for other spellings too.
KINDS = ("term", "misspelled", "quoted_term", "quoted_misspelled", "stem")
#: What each kind is taken to mean until labels say otherwise (log odds), and that of no match.
PRIOR = np.array([6.0, -0.5, 1.0, -0.5, 5.0, -3.0])
#: A bit for each letter, and one for all other bytes of words.
LETTER_BITS = np.full(256, 1 << 26, np.uint32)
LETTER_BITS[97:123] = 1 << np.arange(26, dtype=np.uint32)


def edits_allowed(length: int) -> int:
    return 0 if length < 4 else 1 if length < 6 else 2


def build_trie(terms: Iterable[str]) -> dict:
    """Nested dictionaries by letter; the empty key holds the term that ends there."""
    trie: dict = {}
    for term in terms:
        node = trie
        for letter in term:
            node = node.setdefault(letter, {})
        node[""] = term
    return trie


def nearest_term(word: str, trie: dict) -> tuple[int, str] | None:
    """The fewest edits from ``word`` to a term, and that term, if the term's length allows as many.

    The automaton's states are bit sets: bit ``i`` of row ``d`` says that the
    path through the trie can equal the first ``i`` letters after ``d`` edits.
    """
    at = {letter: sum(1 << i for i, x in enumerate(word) if x == letter) for letter in set(word)}
    full, found = 1 << len(word), []

    def walk(node: dict, rows: list[int]) -> None:
        for letter, child in node.items():
            if not letter:
                edits = next((d for d, row in enumerate(rows) if row & full), None)
                if edits is not None and edits <= edits_allowed(len(child)):
                    found.append((edits, child))
                continue
            after = [(rows[0] & at.get(letter, 0)) << 1]
            for d in range(1, len(rows)):
                after.append((rows[d] & at.get(letter, 0)) << 1 | rows[d - 1] | rows[d - 1] << 1 | after[-1] << 1)
            if any(row & (2 * full - 1) for row in after):
                walk(child, after)

    walk(trie, [(2 << d) - 1 for d in range(3)])
    return min(found, default=None)


class ToxicityModel(NamedTuple):
    """``innocent`` words resemble a term but occur in harmless texts; ``weights`` go with KINDS, then the constant."""

    terms: list[str]
    innocent: frozenset[str]
    weights: np.ndarray


def _letters(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The set of letters of each word, as bits."""
    out = np.zeros(len(starts), np.uint32)
    for i in range(int(lengths.max(initial=0))):
        longer = np.flatnonzero(lengths > i)
        out[longer] |= LETTER_BITS[LOWERED[data[starts[longer] + i]]]
    return out


def matches(data: np.ndarray, offsets: np.ndarray, terms: list[str]) -> Iterator[tuple[int, str, int, bool]]:
    """Text, word, edits and whether it's quoted, for each word that is or resembles a term."""
    found = split_words(data, offsets, ALPHANUMERIC)
    if not terms or not len(found.hashes):
        return
    _, first, which = np.unique(found.hashes, return_index=True, return_inverse=True)
    starts, ends = found.starts[first], found.ends[first]
    for stem in (t[:-1] for t in terms if t.endswith("*")):
        begun, own = np.flatnonzero(ends - starts > len(stem.encode())), np.frombuffer(stem.encode(), np.uint8)
        for i, byte in enumerate(own):
            begun = begun[LOWERED[data[starts[begun] + i]] == byte]
        hits = np.zeros(len(first), np.int64)
        hits[begun] = 1
        counts = np.diff(np.concatenate(([0], np.cumsum(hits[which])))[found.bounds])
        for text in np.flatnonzero((counts > 0) & (counts >= DENSE * np.diff(found.bounds))).tolist():
            yield text, stem + "*", 0, False
    terms = [t for t in terms if not t.endswith("*")]
    short = np.flatnonzero(ends - starts <= max((len(t.encode()) for t in terms), default=0) + 8)
    letters, likely = _letters(data, starts[short], (ends - starts)[short]), np.zeros(len(short), bool)
    for term in terms:
        own = np.bitwise_or.reduce(LETTER_BITS[np.frombuffer(term.encode(), np.uint8)])
        # An edit adds one letter and removes one at most, which rules out most words at once.
        edits, other = edits_allowed(len(term)), (letters | own) >> 26 > 0
        close = np.abs((ends - starts)[short] - len(term.encode())) <= np.where(other, 4 * edits, edits)
        likely |= close & (np.bitwise_count(letters & ~own) <= edits) & (np.bitwise_count(own & ~letters) <= edits)
    trie, near = build_trie(terms), {}
    for i in short[likely].tolist():
        word = LOWERED[data[starts[i] : ends[i]]].tobytes().decode(errors="replace")
        if match := nearest_term(word, trie):
            near[i] = word, match[0]
    hit = np.zeros(len(first), bool)
    hit[list(near)] = True
    for k in np.flatnonzero(hit[which]).tolist():
        text = int(np.searchsorted(found.bounds, k, "right")) - 1
        word, edits = near[int(which[k])]
        begin, end = found.starts[max(found.bounds[text], k - WINDOW)], found.ends[min(found.bounds[text + 1] - 1, k + WINDOW)]
        # The window takes in the marks at its outer words.
        before = data[max(offsets[text], begin - 3) : found.starts[k]].tobytes().decode(errors="ignore")
        after = data[found.ends[k] : min(offsets[text + 1], end + 3)].tobytes().decode(errors="ignore")
        yield text, word, edits, not QUOTES.isdisjoint(before) and not QUOTES.isdisjoint(after)


def _evidence(found: Iterable[tuple[str, int, bool]], innocent: frozenset[str]) -> np.ndarray:
    """Which of KINDS a text has, and 1 for the constant."""
    out = np.array([0.0] * len(KINDS) + [1.0])
    # Terms in their own spelling come first; they settle the matter.
    for word, edits, quoted in sorted(found, key=lambda m: m[1]):
        if word.endswith("*"):
            out[KINDS.index("stem")] = 1
        elif (edits == 0 or word not in innocent) and not out[2 * quoted]:
            out[2 * quoted], out[2 * quoted + 1] = 1, edits > 0
    return out


def _learn_terms(sample: DataFrame, most: int, least: int) -> list[str]:
    """The words that mark toxic texts, each in at least ``least`` of them that few others explain.

    The best word is taken first, and texts that hold ENOUGH chosen words are
    set aside. That keeps out the words that merely came along in many copies
    of one toxic text.
    """
    texts = sample.select(F.monotonically_increasing_id().alias("n"), "label", words(F.col("text")).alias("w"))
    each = texts.select("n", "label", F.size("w").alias("size"), F.explode("w").alias("word")).where(F.length("word") >= 4)
    stems = [F.when(F.length("word") > n, F.concat(F.substring("word", 1, n), F.lit("*"))) for n in STEMS]
    either = each.select("n", "label", "size", F.explode(F.array("word", *stems)).alias("word")).where("word is not null")
    counted = either.groupBy("n", "label", "size", "word").count()
    held = counted.where(~F.endswith("word", F.lit("*")) | (F.col("count") >= DENSE * F.col("size")))
    telling = held.groupBy("word").agg(F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("all")).where((F.col("toxic") >= least) & (F.col("toxic") >= 0.9 * F.col("all")))
    texts = [set(r[0]) for r in held.where("label = 1").join(telling, "word").groupBy("n").agg(F.collect_list("word")).select(F.col("collect_list(word)")).collect()]
    support, terms = Counter(w for t in texts for w in t), []
    # A stem that one word accounts for adds nothing to that word.
    told = {w for w in support if w.endswith("*") and any(v.startswith(w[:-1]) and support[v] >= 0.8 * support[w] for v in support if not v.endswith("*"))}
    texts = [t - told for t in texts]
    while texts and len(terms) < most:
        word, count = min(Counter(w for t in texts for w in t if isinstance(w, str)).items(), key=lambda x: (-x[1], x[0]), default=("", 0))
        if count < least:
            break
        terms.append(word)
        for text in (t for t in texts if word in t):
            text.remove(word)
            text.add(len(terms))
        texts = [t for t in texts if sum(isinstance(w, int) for w in t) < ENOUGH]
    return terms


def _fit(evidence: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, drawn to PRIOR where labels say little."""
    weights = PRIOR.copy()
    for _ in range(25):
        chance = 1 / (1 + np.exp(-evidence @ weights))
        slope = evidence.T @ (chance - labels) + (weights - PRIOR)
        curve = (evidence * (chance * (1 - chance))[:, None]).T @ evidence + np.eye(len(weights))
        weights = weights - np.linalg.solve(curve, slope)
    return weights


def train(sample: DataFrame, most_terms: int = 500, least: int = 4) -> ToxicityModel:
    """Fit on a bounded, stored sample with columns ``text`` and ``label`` (0 or 1).

    The driver gets the matches found in the sample, not its texts. An empty
    sample gives a model without terms.
    """
    terms = _learn_terms(sample, most_terms, least)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[list] = [[] for _ in range(len(batch))]
            for text, word, edits, quoted in matches(*utf8(batch.column(0)), terms):
                found[text].append((word, edits, quoted))
            kind = pa.list_(pa.struct([("word", pa.string()), ("edits", pa.int32()), ("quoted", pa.bool_())]))
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array([[dict(zip(("word", "edits", "quoted"), m, strict=True)) for m in x] for x in found], kind)], ["label", "found"])

    rows = sample.select("text", F.col("label").cast("double")).mapInArrow(find, "label double, found array<struct<word: string, edits: int, quoted: boolean>>").collect()
    harmless = [frozenset(m.word for r in part for m in r.found if m.edits and not r.label) for part in (rows[::2], rows[1::2])]
    # Each half is judged with the other's innocent words, as new texts will be.
    evidence = np.array([_evidence(map(tuple, r.found), harmless[1 - i % 2]) for i, r in enumerate(rows)]).reshape(-1, len(PRIOR))
    return ToxicityModel(terms, harmless[0] | harmless[1], _fit(evidence, np.array([r.label for r in rows])))


def score(documents: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """All columns of ``documents`` as ``document``, with ``score``, the probability from 0 to 1 that the text is toxic.

    Null and empty texts score like any text without a match.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for documents, texts in with_texts(batches, text):
            found: dict[int, list] = {}
            for i, *match in matches(*utf8(texts), model.terms):
                found.setdefault(i, []).append(match)
            evidence = np.array([_evidence(found.get(i, ()), model.innocent) for i in range(len(texts))]).reshape(-1, len(PRIOR))
            yield pa.RecordBatch.from_arrays([documents, pa.array(1 / (1 + np.exp(-evidence @ model.weights)), pa.float64())], ["document", "score"])

    rows = documents.select(F.struct("*").alias("document"))
    return rows.mapInArrow(predict, f"document {rows.schema['document'].dataType.simpleString()}, score double")
