"""Language identification from averaged subword embeddings.

Three-letter groups, hashed into buckets, each have an embedding; a text is
the mean of its groups' embeddings, and a linear softmax over it gives the
language. Since the model is linear in the mean, a text is scored with one
table of a logit per bucket and language.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscreen.llm.sampling import smallest_hashes
from payscreen.llm.text import LOWERED, trigram_counts, utf8, with_texts

UNKNOWN = "und"
BUCKETS = 4096
#: Lower-cased letters; every other ASCII byte is a word's edge.
SYMBOLS = np.where((LOWERED >= 128) | ((LOWERED >= 97) & (LOWERED <= 122)), LOWERED, 32).astype(np.uint8)


class LanguageModel(NamedTuple):
    """``logits`` has a row for each bucket; ``floor`` is the probability below which a text is rejected."""

    languages: list[str]
    logits: np.ndarray
    floor: float


def _means(data: np.ndarray) -> np.ndarray:
    # A space at either end marks the first and last word's edges.
    counts = trigram_counts(np.concatenate(([32], data, [32])).astype(np.uint8), SYMBOLS, BUCKETS)
    counts[_EDGES] = 0
    return (counts / max(counts.sum(), 1)).astype(np.float32)


_EDGES = int(np.flatnonzero(trigram_counts(np.full(3, 32, np.uint8), SYMBOLS, BUCKETS))[0])


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp / exp.sum(axis=-1, keepdims=True)


def fit(x: np.ndarray, labels: list[str], dimensions: int = 16, epochs: int = 12, rejected: float = 0.001) -> LanguageModel | None:
    """Train on a row of bucket shares and a language for each text, with stochastic gradient descent; None without any.

    A fifth of the texts is held back to calibrate: a temperature that makes
    the probabilities honest, and the ``floor`` that rejects the share
    ``rejected`` of correctly recognised texts, but never a probability over a
    half. Texts that the model misreads don't count, so bad labels can't lower it.
    """
    languages = sorted(set(labels))
    if not languages:
        return None
    y = np.array([languages.index(language) for language in labels])
    draw = np.random.default_rng(3)
    held = np.arange(len(y)) % 5 == 4
    embedded = draw.normal(0, 0.1, (BUCKETS, dimensions)).astype(np.float32)
    weights = draw.normal(0, 0.1, (dimensions, len(languages))).astype(np.float32)
    rows, one_hot = np.flatnonzero(~held), np.eye(len(languages), dtype=np.float32)
    for epoch in range(epochs):
        rate = 8 * (1 - epoch / epochs)
        for batch in np.array_split(draw.permutation(rows), max(1, len(rows) // 16)):
            hidden = x[batch] @ embedded
            error = (_softmax(hidden @ weights) - one_hot[y[batch]]) / len(batch)
            down = error @ weights.T
            weights -= rate * (hidden.T @ error)
            embedded -= rate * 8 * (x[batch].T @ down)
    logits = embedded @ weights
    if not held.any():
        return LanguageModel(languages, logits, 0.0)
    own = x[held] @ logits
    chance = lambda t: _softmax(own * t)[np.arange(len(own)), y[held]]
    scale = max((0.25, 0.5, 1, 2, 4, 8), key=lambda t: np.log(chance(t) + 1e-6).mean())
    right = chance(scale)[own.argmax(axis=1) == y[held]]
    return LanguageModel(languages, (logits * scale).astype(np.float32), float(min(0.5, np.quantile(right, rejected))) if len(right) else 0.5)


def train(labelled: DataFrame, rows: int = 4096, text: str = "text", language: str = "lang") -> LanguageModel | None:
    """Fit on up to ``rows`` labelled texts of any length, the same ones on every run.

    The texts are counted where they are; the driver gets the bucket shares of
    each, 8 KB. Null texts and languages teach nothing.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(0))
            means = [_means(data[a:b]).astype(np.float16).tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(means, pa.binary()), batch.column(1)], ["means", "language"])

    known = labelled.select(F.col(text).alias("text"), F.col(language).alias("language")).where("text is not null and language is not null")
    chosen = smallest_hashes(known, "text", rows).select("text", "language").mapInArrow(count, "means binary, language string").collect()
    # Sorted, and dealt by a hash of the counts, so that every run trains in the same order.
    chosen = sorted((crc32(r.means), bytes(r.means), r.language) for r in chosen)
    return fit(np.array([np.frombuffer(m, np.float16) for _, m, _ in chosen], np.float32), [name for _, _, name in chosen]) if chosen else None


def identify(documents: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """All columns of ``documents`` as ``document``, with ``language``, ``score`` and ``rejected``.

    ``language`` is the likeliest one, or ``und`` with score 0 for null texts
    and texts without a letter, and for all texts without a model; ``score`` is
    its calibrated probability. Unknown languages and scores under the model's
    floor are rejected.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for documents, texts in with_texts(batches, text):
            data, offsets = utf8(texts)
            languages, scores = [], []
            for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
                own = data[a:b]
                letters = model and ((SYMBOLS[own] != 32) & (own < 128)).any() or any(c.isalpha() for c in texts[i].as_py() or "")
                chances = _softmax(_means(own) @ model.logits) if model and letters else [0.0]
                best = int(np.argmax(chances))
                languages.append(model.languages[best] if model and letters else UNKNOWN)
                scores.append(float(chances[best]))
            rejected = [name == UNKNOWN or score < model.floor for name, score in zip(languages, scores, strict=True)]
            yield pa.RecordBatch.from_arrays([documents, pa.array(languages), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())], ["document", "language", "score", "rejected"])

    rows = documents.select(F.struct("*").alias("document"))
    return rows.mapInArrow(predict, f"document {rows.schema['document'].dataType.simpleString()}, language string, score double, rejected boolean")
