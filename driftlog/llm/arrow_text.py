"""Vectorised text work inside Spark tasks.

Spark partitions the documents; a task walks its Arrow batches in blocks of
bounded size and works on the UTF-8 bytes of a whole block at once with numpy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of text a task works on at once; a longer text is a block of its own.
BLOCK_BYTES = 2 << 20
#: White space that separates words: blank and the ASCII controls 9 to 13.
SEPARATORS = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)

IS_WORD = np.ones(256, dtype=bool)
IS_WORD[list(SEPARATORS)] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def whole_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the id and the text; a null text is empty."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches with their text as (rows, offsets, bytes); offsets start at 0."""
    for batch in batches:
        if not batch.num_rows:
            continue
        text = batch.column(column).cast(pa.large_binary())
        offsets = np.frombuffer(text.buffers()[1], dtype=np.int64)[text.offset : text.offset + len(text) + 1]
        data = np.frombuffer(text.buffers()[2] or b"", dtype=np.uint8)
        at = 0
        while at < len(text):
            end = int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1
            end = min(max(end, at + 1), len(text))
            yield batch.slice(at, end - at), offsets[at : end + 1] - offsets[at], data[offsets[at] : offsets[end]]
            at = end


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others; one to one."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


class ByteHasher:
    """64-bit hashes of any ranges of a block, from one running sum over its bytes.

    The hash of a range depends on its bytes alone, not on where it lies.
    """

    BASE = 0x9E3779B97F4A7C13

    def __init__(self, fold: np.ndarray | None = None):
        values = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
        self._values = values if fold is None else values[fold]
        self._grow(BLOCK_BYTES + 1)

    def _grow(self, n: int) -> None:
        inverse = pow(self.BASE, -1, 2**64)
        self._powers, self._inverse = (
            np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(n, base, dtype=np.uint64))]) for base in (self.BASE, inverse)
        )

    def sums(self, data: np.ndarray) -> np.ndarray:
        if len(data) >= len(self._powers):
            self._grow(len(data))
        out = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(self._values[data] * self._powers[: len(data)], out=out[1:])
        return out

    def ranges(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((sums[ends] - sums[starts]) * self._inverse[starts])

    def windows(self, sums: np.ndarray, length: int) -> np.ndarray:
        """Hashes of the ranges of one length, at every start."""
        n = max(0, len(sums) - length)
        return mix((sums[length:] - sums[:n]) * self._inverse[:n])


def words(offsets: np.ndarray, data: np.ndarray, in_word: np.ndarray = IS_WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words of a block, and where each document's words begin in them."""
    inside = in_word[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[heads] = inside[heads]
    tails = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    last[tails] = inside[tails]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def lists(values: np.ndarray, offsets: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A list column from flat values and the offsets of its rows."""
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values, type=kind))


def signed(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def white_space_folded(text: Column) -> Column:
    """The text with every run of white space as one space."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
