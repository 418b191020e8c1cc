"""Repeated passages found by content-defined chunks.

A gear hash rolls over the bytes of each text and cuts where its top bits are
zero.  A cut depends on the 32 bytes before it alone, so the chunks inside a
passage are the same wherever the passage stands.  From each chunk on, the fewest
chunks that reach the length of a passage form a window.  Windows with equal
digests are copies, and the first of them stays whole.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftlog.llm.arrow_text import ByteHasher, blocks, signed, whole_text

_GEAR = np.random.default_rng(19937).integers(0, 2**32, 256, dtype=np.uint32)
#: Bytes that a 32-bit gear hash depends on.
REACH = 32
#: Places in a text need no more bits; the number of the text stands above them.
_TEXT_BITS = 40


@dataclass(frozen=True)
class Chunking:
    """Mean chunk length as a power of two, and the least length of a repeated passage, in bytes."""

    mean_bits: int = 5
    passage: int = 80


def chunk_ends(offsets: np.ndarray, data: np.ndarray, mean_bits: int) -> np.ndarray:
    """Ends of all chunks of a block, never inside a character; the end of a text ends its last chunk."""
    h = _GEAR[data]
    for step in (1, 2, 4, 8, 16):
        h[step:] = h[step:] + (h[:-step] << np.uint32(step))
    cut = h >> np.uint32(32 - mean_bits) == 0
    early = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets)) < REACH - 1
    cut[early] = False
    cut[:-1] &= data[1:] & 0xC0 != 0x80
    cut[offsets[1:][np.diff(offsets) > 0] - 1] = True
    return np.flatnonzero(cut) + 1


def _windows(chunking: Chunking) -> Callable:
    """The windows of each text that begin at a chunk and just reach the length of a passage."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ByteHasher()
        for rows, offsets, data in blocks(batches):
            chunks = chunk_ends(offsets, data, chunking.mean_bits)
            starts = np.append(0, chunks[:-1])[: len(chunks)]
            doc = np.searchsorted(offsets, starts, side="right") - 1
            last = np.searchsorted(chunks, starts + chunking.passage)
            whole = np.flatnonzero(starts + chunking.passage <= offsets[doc + 1])
            starts, ends, doc = starts[whole], chunks[last[whole]], doc[whole]
            digest = hasher.ranges(hasher.sums(data), starts, ends)
            first = np.searchsorted(doc, np.arange(rows.num_rows + 1))
            windows = pa.StructArray.from_arrays([pa.array(signed(digest)), pa.array(starts - offsets[doc]), pa.array(ends - offsets[doc])], ["digest", "start", "end"])
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), windows)], ["doc_id", "windows"])

    return run


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the copied windows of each text cover; of that, what no first copy covers goes."""
    for batch in batches:
        if not batch.num_rows:
            continue
        windows = batch.column("windows")
        flat, n = windows.flatten(), batch.num_rows
        shift = np.repeat(np.arange(n), windows.value_lengths().to_numpy()) << _TEXT_BITS
        original = flat.field("original").to_numpy(zero_copy_only=False)
        bounds, at = np.unique(np.concatenate([flat.field(f).to_numpy() + shift for f in ("start", "end")]), return_inverse=True)
        begins, ends = at[: len(shift)], at[len(shift) :]

        def covered(begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
            return np.cumsum(np.bincount(begins, minlength=len(bounds)) - np.bincount(ends, minlength=len(bounds))) > 0

        repeated = covered(begins, ends)
        gone = repeated & ~covered(begins[original], ends[original])
        length, doc = np.diff(bounds, append=bounds[-1]), bounds >> _TEXT_BITS
        before = np.append(False, gone[:-1])
        start, end = bounds[gone & ~before], bounds[before & ~gone]
        counts = [np.bincount(doc[x], length[x], n).astype(np.int64) for x in (repeated, gone)]
        first = np.searchsorted(start >> _TEXT_BITS, np.arange(n + 1)).astype(np.int32)
        spans = pa.StructArray.from_arrays([pa.array(x & ((1 << _TEXT_BITS) - 1)) for x in (start, end)], ["start", "end"])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *map(pa.array, counts), pa.ListArray.from_arrays(pa.array(first), spans)], ["doc_id", "n_repeated", "n_removed", "removed"]
        )


def repeated_passages(docs: DataFrame, chunking: Chunking = Chunking(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that hold a repeated passage, the one with its first copy included.

    Returns doc_id, n_repeated (bytes in repeated passages), n_removed and removed
    (the byte spans to cut so that one copy stays whole, the one with the smallest
    id and place).  Documents without such a passage, empty and null texts do not
    appear, nor do rows with a null id.  Up to a chunk at either end of a passage stays.
    """
    text = whole_text(docs, id_col, text_col).where("doc_id is not null")
    windows = text.mapInArrow(_windows(chunking), "doc_id long, windows array<struct<digest: long, start: long, end: long>>").select("doc_id", F.inline("windows"))
    copied = windows.groupBy("digest").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "start")).alias("first")).where("n > 1").select("digest", "first")
    found = windows.join(copied, "digest").select("doc_id", F.struct("start", "end", (F.struct("doc_id", "start") == F.col("first")).alias("original")).alias("window"))
    by_doc = found.groupBy("doc_id").agg(F.collect_list("window").alias("windows"))
    return by_doc.mapInArrow(_passages, "doc_id long, n_repeated long, n_removed long, removed array<struct<start: long, end: long>>")


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """The repeated passages of ``documents``."""
    return repeated_passages(spark.read.parquet(os.path.join(folder, "documents.parquet")))
