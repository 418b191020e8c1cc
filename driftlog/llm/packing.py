"""Packing of documents into training sequences under several limits at once.

A sequence has a limit on tokens, on segments and on tokens that bear loss.
Each piece of a document is a vector of these three sizes, and the piece that
joins a sequence is the one whose vector has the largest dot product with what
the sequence has left, each dimension in shares of its limit.  Documents may be
cut: full sequences are cut off long ones first, and when nothing fits whole,
the best piece is cut to fill the sequence.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftlog.llm.arrow_text import blocks
from driftlog.llm.tokens import encoder, read_definition, with_end

#: Pieces that a task chooses among; it holds the ids of no more.
CHOICE = 512

PIECES = "doc_id long, start long, doc_tokens long, sequence_id long, offset long, ids binary"


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048


class _Packer:
    """Packs the pieces of one task; rows of finished sequences gather in ``done``."""

    def __init__(self, limits: Limits, first_sequence: int):
        self.limits, self.sequence = limits, first_sequence
        self.cap = np.array([limits.tokens, limits.segments, limits.loss_tokens], dtype=np.float64)
        self.size = np.zeros((CHOICE, 3))
        self.items: list = [None] * CHOICE
        self.free = list(range(CHOICE))
        self.done: list[tuple] = []

    def _put(self, slot: int, item: tuple) -> None:
        doc, start, total, prompt, ids = item
        self.items[slot] = item
        self.size[slot] = len(ids), 1, len(ids) - min(len(ids), max(0, prompt - start))

    def add(self, doc: int | None, ids: np.ndarray, prompt: int) -> None:
        """Take a document; ``prompt`` of its first ids bear no loss."""
        start, total = 0, len(ids)
        whole = min(self.limits.tokens, self.limits.loss_tokens)
        while total - start >= whole:
            self._emit([(doc, start, total, prompt, ids[start : start + whole])])
            start += whole
        if start < total:
            if not self.free:
                self._fill()
            self._put(self.free.pop(), (doc, start, total, prompt, ids[start:].copy()))

    def _emit(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc, start, total, _, ids in pieces:
            self.done.append((doc, start, total, self.sequence, offset, ids.astype("<u4").tobytes()))
            offset += len(ids)
        self.sequence += 1

    def _take(self, slot: int, room: np.ndarray) -> tuple:
        """The piece, or as much of its front as there is room for."""
        doc, start, total, prompt, ids = self.items[slot]
        n = int(min(len(ids), room[0], max(0, prompt - start) + room[2]))
        if n < len(ids):
            self._put(slot, (doc, start + n, total, prompt, ids[n:]))
        else:
            self.items[slot], self.size[slot] = None, 0
            self.free.append(slot)
        return doc, start, total, prompt, ids[:n]

    def _fill(self) -> bool:
        """Close one sequence; false when it could not be filled with tokens."""
        room, pieces = self.cap.copy(), []
        while room[0] > 0 and room[1] > 0 and len(self.free) < CHOICE:
            share = (self.size / self.cap) @ (room / self.cap)
            fits = (self.size <= room).all(axis=1) & (self.size[:, 0] > 0)
            best = int(np.argmax(np.where(fits, share, 0) if fits.any() else share))
            piece = self._take(best, room)
            if not len(piece[4]):
                break
            pieces.append(piece)
            bears = len(piece[4]) - min(len(piece[4]), max(0, piece[3] - piece[1]))
            room -= (len(piece[4]), 1, bears)
        if room[0] > 0 and len(self.free) == CHOICE:
            self._tail(pieces)
            return False
        self._emit(pieces)
        return True

    def _tail(self, pieces: list[tuple]) -> None:
        """The last tokens of a task, as sequences whose lengths are powers of two and need no padding."""
        left = sum(len(p[4]) for p in pieces)
        pieces = pieces[::-1]
        while left:
            room, own = 1 << (left.bit_length() - 1), []
            left -= room
            while room:
                doc, start, total, prompt, ids = pieces.pop()
                if len(ids) > room:
                    pieces.append((doc, start + room, total, prompt, ids[room:]))
                own.append((doc, start, total, prompt, ids[:room]))
                room -= len(own[-1][4])
            self._emit(own)

    def finish(self) -> None:
        while len(self.free) < CHOICE:
            self._fill()


def _packed(definition, end_id: int, limits: Limits) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition.value).encode
        packer = _Packer(limits, TaskContext.get().partitionId() << 40)

        def rows() -> Iterator[pa.RecordBatch]:
            if packer.done:
                columns = list(zip(*packer.done))
                packer.done.clear()
                kinds = [pa.int64()] * 5 + [pa.binary()]
                names = ["doc_id", "start", "doc_tokens", "sequence_id", "offset", "ids"]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for docs, offsets, data in blocks(batches):
            ids, at = with_end(*encode(offsets, data), end_id)
            for doc, prompt, a, b in zip(docs.column("doc_id").to_pylist(), docs.column("prompt_tokens").to_pylist(), at.tolist(), at[1:].tolist()):
                packer.add(doc, ids[a:b], prompt)
            yield from rows()
        packer.finish()
        yield from rows()

    return run


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    limits: Limits = Limits(),
    id_col: str = "doc_id",
    text_col: str = "text",
    prompt_tokens_col: str | None = None,
) -> DataFrame:
    """Pack all documents into sequences; one row for each piece.

    Returns doc_id, start (ids of the document before the piece), doc_tokens (all
    ids of the document, with the end id), sequence_id, offset (in the sequence,
    without gaps) and ids (little-endian unsigned 32-bit).  Every id is in one
    piece.  A null or empty text is its end id alone; null ids are carried along;
    rows with the same id are packed one by one.  ``prompt_tokens_col`` names how
    many ids at the front of a document bear no loss (null: 0).

    Each scan partition is packed on its own, without a shuffle.  Its last tokens
    become sequences with a power of two as length, so they need no padding.
    """
    prompt = F.coalesce(F.col(prompt_tokens_col).cast("long"), F.lit(0)) if prompt_tokens_col else F.lit(0).cast("long")
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), prompt.alias("prompt_tokens"))
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_file))
    return rows.mapInArrow(_packed(definition, end_id, limits), PIECES)


def pieces_report(pieces: DataFrame) -> DataFrame:
    """The pieces with their length and the CRC-32 of their ids instead of the ids."""
    return pieces.select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """``documents`` packed into sequences of at most 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pieces_report(pack(spark.read.parquet(os.path.join(folder, "documents.parquet")), tokenizer, end_id=1))
