"""Packing of tokenised documents into sequences of fixed length.

Documents are tokenised and cut into pieces no longer than a sequence. The
pieces are dealt into random groups of some thousands, and each group is
packed by itself with first-fit decreasing: longest piece first, each into
the first sequence with room. Groups this large waste almost nothing, and no
task ever sees more than one of them.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The split pattern of byte-level BPE vocabularies of this family.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer texts are encoded in parts of about this many characters.
PART = 1 << 20


class Encoder:
    """Token ids of texts by a byte-level BPE vocabulary in JSON."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        # Printable bytes stand for themselves in the file, the others for the characters from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
        special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in stored["model"]["vocab"].items() if token not in special}
        self.model = tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        # A single space between two visible characters always begins a new token.
        self.cut = re.compile(r"(?<=\S) (?=\S)")

    def encode(self, text: str) -> np.ndarray:
        parts, begin = [], 0
        while begin < len(text) or not parts:
            found = self.cut.search(text, begin + PART)
            end = found.start() if found else len(text)
            parts.append(self.model.encode_to_numpy(text[begin:end], allowed_special="all"))
            begin = end
        return np.concatenate(parts)


_encoders: dict[str, Encoder] = {}


def _narrow(ids: bytes) -> bytes:
    """32-bit numbers as 16-bit ones, if all are small enough: half as much to move and hold."""
    numbers = np.frombuffer(ids, "<u4")
    return numbers.astype("<u2").tobytes() if numbers.max() < 1 << 16 else ids


def _widen(ids: bytes, count: int) -> bytes:
    """The 32-bit numbers that ``_narrow`` was given."""
    return np.frombuffer(ids, f"<u{len(ids) // count}").astype("<u4").tobytes()


def _cut(path: str, end_id: int, length: int, keep_ids: bool):
    """The task that turns (id, text) into pieces."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoders.get(path) or _encoders.setdefault(path, Encoder(path))
        end, lane = np.array([end_id], "<u4").tobytes(), 0
        # A bounded number of documents at a time, since ids take more room than text.
        for batch in (b.slice(i, 512) for b in batches for i in range(0, len(b), 512)):
            rows, starts, lengths, sums, totals, ids = [], [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                tokens = encoder.encode(text.as_py() or "").astype("<u4").tobytes() + end
                for start in range(0, len(tokens), 4 * length):
                    piece = tokens[start : start + 4 * length]
                    rows.append(row)
                    starts.append(start // 4)
                    lengths.append(len(piece) // 4)
                    sums.append(zlib.crc32(piece))
                    totals.append(len(tokens) // 4)
                    if keep_ids:
                        ids.append(_narrow(piece))
            numbers = [pa.array(x, pa.int64()) for x in (starts, lengths, sums, totals, range(lane, lane + len(rows)))]
            lane += len(rows)
            columns = [batch.column(0).take(pa.array(rows, pa.int64())), *numbers, *([pa.array(ids, pa.binary())] if keep_ids else [])]
            yield pa.RecordBatch.from_arrays(columns, ["id", "start", "length", "ids_crc32", "doc_tokens", "lane", *["ids"] * keep_ids])

    return cut


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each item and its offset there.

    The bins are the leaves of a tournament tree in which every match is won
    by the larger free capacity; walking down from the root, left where
    there is room, finds the first bin that fits in logarithmic time.
    """
    leaves = 1 << max(len(sizes) - 1, 0).bit_length()
    free = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for item in np.argsort(-sizes, kind="stable").tolist():
        size, node = int(sizes[item]), 1
        while node < leaves:
            node *= 2
            if free[node] < size:
                node += 1
        bins[item], offsets[item] = node - leaves, capacity - free[node]
        free[node] -= size
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
    return bins, offsets


def pack(documents: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1, group_rows: int = 2048, keep_ids: bool = False, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of all documents, packed into sequences of ``length`` tokens.

    ``tokenizer`` is the path of a vocabulary file that every executor can
    read. Each document's ids are followed by ``end_id``; a null or empty text
    is that id alone. Returns for each piece: the document's key, ``start``
    (ids before it in the document), ``length``, ``ids_crc32``, ``doc_tokens``,
    ``sequence_id``, ``offset`` there and, with ``keep_ids``, the ``ids``
    themselves as little-endian 32-bit numbers. Keys may be null or repeat.
    """
    kind = documents.schema[key].dataType.simpleString()
    ids = ", ids binary" if keep_ids else ""
    fields = "start long, length long, ids_crc32 long, doc_tokens long"
    pieces = documents.select(F.col(key).alias("id"), F.col(text).alias("text")).mapInArrow(
        _cut(tokenizer, end_id, length, keep_ids), f"id {kind}, {fields}, lane long{ids}"
    )
    groups = max(1, -(-documents.count() // group_rows))
    # The lane tells apart rows that repeat a key, so no group outgrows the others.
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("lane", "id", "ids_crc32"), F.lit(groups)))

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "ids_crc32", "id", "start"], ascending=False, kind="stable")
        bins, offsets = first_fit_decreasing(rows["length"].to_numpy(), length)
        rows["sequence_id"], rows["offset"] = (rows["group"].to_numpy() << 32) + bins, offsets
        if keep_ids:
            rows["ids"] = [_widen(x, n) for x, n in zip(rows["ids"], rows["length"], strict=True)]
        return rows.drop(columns=["group", "lane"])

    packed = dealt.groupBy("group").applyInPandas(fill, f"id {kind}, {fields}{ids}, sequence_id long, offset long")
    return packed.withColumnRenamed("id", key)
