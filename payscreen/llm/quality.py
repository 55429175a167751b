"""Text quality by a vote of the nearest labelled documents in a latent space.

Documents are vectors of weighted terms: hashed words, and groups of three
characters with letters reduced to their case, which show layout, shouting
and debris. A singular value decomposition of a labelled sample gives the
latent space. Every document is compared with every labelled vector, in
blocks of matrix products, and the most similar ones vote.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscreen.llm.text import ALPHANUMERIC, split_words, trigram_counts, utf8, with_texts

WORD_TERMS, SHAPE_TERMS = 1024, 2048
BLOCK = 256
#: Letters reduced to their case, digits to one digit, non-ASCII bytes to one symbol.
SHAPES = np.arange(256, dtype=np.uint8)
SHAPES[65:91], SHAPES[97:123], SHAPES[48:58], SHAPES[128:] = 65, 97, 48, 128


class QualityModel(NamedTuple):
    """Term weights, the projection into the latent space, and the labelled vectors with their labels."""

    weights: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def _terms(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Damped term counts, a row for each text. The last term counts words that repeat the one before."""
    found = split_words(data, offsets, ALPHANUMERIC)
    out = np.zeros((len(offsets) - 1, WORD_TERMS + SHAPE_TERMS + 1), np.float32)
    for i, (a, b, v, w) in enumerate(zip(offsets[:-1], offsets[1:], found.bounds[:-1], found.bounds[1:], strict=True)):
        own = found.hashes[v:w]
        out[i, :WORD_TERMS] = np.bincount(own % np.uint64(WORD_TERMS), minlength=WORD_TERMS)
        out[i, WORD_TERMS:-1] = trigram_counts(data[a:b], SHAPES, SHAPE_TERMS)
        out[i, -1] = (own[1:] == own[:-1]).sum()
    return np.log1p(out)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _blocks(texts: pa.Array) -> Iterator[np.ndarray]:
    for begin in range(0, len(texts), BLOCK):
        yield _terms(*utf8(texts.slice(begin, BLOCK)))


def fit(terms: np.ndarray, labels: np.ndarray, dimensions: int = 48) -> QualityModel:
    """Build the latent space from a row of damped term counts for each labelled text."""
    weights = np.log((len(terms) + 1) / ((terms > 0).sum(axis=0) + 1)).astype(np.float32) + 0.1
    weighted = _unit(terms * weights)
    # The leading right singular vectors, by a few rounds of subspace iteration.
    basis = np.random.default_rng(5).normal(size=(terms.shape[1], min(dimensions, *terms.shape))).astype(np.float32)
    for _ in range(6):
        basis = np.linalg.qr(weighted.T @ (weighted @ basis))[0]
    return QualityModel(weights, basis, _unit(weighted @ basis), labels.astype(np.float32))


def train(sample: DataFrame, dimensions: int = 48) -> QualityModel | None:
    """Fit on a bounded sample with columns ``text`` and ``label`` (0 or 1); None if it is empty.

    The terms are counted where the texts are; the driver gets a sparse row for each text.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row.astype(np.float16) for block in _blocks(batch.column(0)) for row in block]
            yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in rows], pa.binary()), batch.column(1)], ["terms", "label"])

    rows = sample.select("text", F.col("label").cast("double")).mapInArrow(count, "terms binary, label double").collect()
    if not rows:
        return None
    terms = np.stack([np.frombuffer(r.terms, np.float16) for r in rows]).astype(np.float32)
    return fit(terms, np.array([r.label for r in rows]), dimensions)


def votes(model: QualityModel, terms: np.ndarray, neighbours: int = 24) -> np.ndarray:
    """The share of label 1 among each row's nearest labelled vectors, weighted by similarity."""
    near = _unit((_unit(terms * model.weights)) @ model.projection) @ model.vectors.T
    count = min(neighbours, near.shape[1])
    best = np.argpartition(near, near.shape[1] - count, axis=1)[:, -count:]
    # Similarities are high throughout, so the weights stress their differences.
    similar = np.take_along_axis(near, best, axis=1).astype(np.float64)
    weight = np.exp(20 * (similar - 1))
    return (weight * model.labels[best]).sum(axis=1) / weight.sum(axis=1)


def score(documents: DataFrame, model: QualityModel | None, text: str = "text") -> DataFrame:
    """All columns of ``documents`` as ``document``, with ``score`` from 0 to 1, higher for better texts.

    Null texts score like empty ones. Without a model every score is a half.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for documents, texts in with_texts(batches, text):
            scores = [votes(shared.value, block) for block in _blocks(texts)] if shared.value else [np.full(len(texts), 0.5)]
            yield pa.RecordBatch.from_arrays([documents, pa.array(np.concatenate([*scores, []]), pa.float64())], ["document", "score"])

    rows = documents.select(F.struct("*").alias("document"))
    return rows.mapInArrow(predict, f"document {rows.schema['document'].dataType.simpleString()}, score double")
