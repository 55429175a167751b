"""Texts as words and letter groups: as Spark columns, and as numpy arrays over Arrow batches.

The numpy side works on the UTF-8 bytes of a whole batch at once, never on
one Python string per word, and cuts large batches into pieces of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PIECE = 1 << 20

LOWERED = np.arange(256, dtype=np.uint8)
LOWERED[65:91] += 32
#: Bytes of words made of digits, letters and non-ASCII characters, after lower-casing.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True
#: Bytes of words that end at ASCII white space only.
PRINTED = np.ones(256, bool)
PRINTED[[32, *range(9, 14)]] = False


def words(text: Column) -> Column:
    """The lower-cased words of a text: runs of digits, ASCII letters and non-ASCII characters; none for null."""
    parts = F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.array_remove(parts, "")


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each begins (with the end last); null texts are empty."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.fill_null("") if texts.null_count else texts
    _, offsets, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def with_texts(batches: Iterator[pa.RecordBatch], text: str, rows: int = 2048) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Rows kept as one struct column, and their texts, a bounded number at a time."""
    for batch in batches:
        for begin in range(0, len(batch), rows):
            part = batch.column(0).slice(begin, rows)
            yield part, part.field(text)


class Words(NamedTuple):
    """All words of a batch in order: their 64-bit hashes, their bytes' start and end,
    and for each text the index of its first word (with the count of all last)."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    hashes = hashes ^ (hashes >> np.uint64(32))
    hashes = hashes * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    base = 0x9E3779B97F4A7C15
    with np.errstate(over="ignore"):
        return tuple(np.cumprod(np.full(size, x, np.uint64)) for x in (base, pow(base, -1, 1 << 64)))


_BYTE_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)


def split_words(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray) -> Words:
    """Words of lower-cased texts: the longest runs of bytes that ``letters`` marks.

    A word's hash is a polynomial in its bytes, taken from running sums over
    the piece, so it costs the same few passes however many words there are.
    """
    hashes, starts, ends, begin = [], [], [], 0
    while begin < len(data):
        end = min(begin + PIECE, len(data))
        while end < len(data) and letters[LOWERED[data[end]]]:
            end += 1
        piece = LOWERED[data[begin:end]]
        inside = np.concatenate(([False], letters[piece], [False]))
        first, last = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
        edges = offsets[np.searchsorted(offsets, begin) : np.searchsorted(offsets, end, "right")] - begin
        first[edges] |= inside[edges + 1]
        last[edges] |= inside[edges]
        first, last = np.flatnonzero(first), np.flatnonzero(last)
        powers, inverse = _powers(PIECE * -(-(len(piece) + 1) // PIECE) + 1)
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[piece] * powers[: len(piece)], out=sums[1:])
        hashes.append(mixed((sums[last] - sums[first]) * inverse[first]))
        starts.append(first + begin)
        ends.append(last + begin)
        begin = end
    join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
    starts = join(starts, np.int64)
    return Words(join(hashes, np.uint64), starts, join(ends, np.int64), np.searchsorted(starts, offsets))


def trigram_counts(data: np.ndarray, symbols: np.ndarray, buckets: int) -> np.ndarray:
    """How many groups of three neighbouring bytes of one text, read as ``symbols``, fall in each hash bucket."""
    counts = np.zeros(buckets, np.int64)
    for begin in range(0, max(len(data) - 2, 0), PIECE):
        s = symbols[data[begin : begin + PIECE + 2]].astype(np.uint32)
        keys = (s[:-2] << 16 | s[1:-1] << 8 | s[2:]) * np.uint32(2654435769)
        counts += np.bincount((keys >> np.uint32(7)) % np.uint32(buckets), minlength=buckets)
    return counts
