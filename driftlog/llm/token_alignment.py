"""How the tokens of two tokenizers line up over the same bytes, for all documents.

A byte-level BPE (A) and a sentencepiece model (B) encode the same text.  Where a
token of each ends at the same byte, a group ends; two tokens are linked where
their bytes overlap.  Corpus-wide counts of linked ids tell which id of A stands
for which id of B.

The groups come from interval coalescing: the tokens of both sides are sorted by
their first byte, a running maximum follows their ends, and a group breaks where
a token starts at that maximum.  Both tokenizers start a new token at a lone
blank before a visible character, so every distinct piece between such blanks is encoded
and aligned once for each chunk of text, and the documents put their pieces together.

Counts go to the documents through the chunks: each chunk sends every id pair once
and gets its corpus-wide count back, so a very common pair is one row for each
chunk, not one for each occurrence.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from driftlog.llm.arrow_text import blocks, whole_text
from driftlog.llm.tokens import read_definition, surely_visible
from driftlog.workspace import fresh_dir

#: Bytes of text that are aligned at once; a longer text is a chunk of its own.
CHUNK_BYTES = 3 << 20
#: Pieces that the tokenizers get at once; what they return takes far more memory than its ids.
PIECES_AT_ONCE = 5_000
_B_BITS = 32
_CHUNKS = (
    "chunk long, doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, "
    "groups_sha256 array<string>, pairs array<long>, times array<long>, detail binary"
)
_ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def _byte_of_character() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Visible Latin-1 characters stand for themselves, the other bytes follow from U+0100 on.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(0x100 + i): b for i, b in enumerate(others)}


class TwoTokenizers:
    """Token ids of both tokenizers for pieces of text, and the bytes of every id."""

    def __init__(self, definition: str, model: bytes):
        self._a = Tokenizer.from_str(definition)
        self._a.encode_special_tokens = True
        self._b = sentencepiece.SentencePieceProcessor(model_proto=model)
        byte = _byte_of_character()
        entries = [self._a.id_to_token(i) or "" for i in range(self._a.get_vocab_size())]
        self.a_bytes = pa.array([bytes(byte[c] for c in e if c in byte) for e in entries], pa.large_binary())
        pieces = [(i, self._b.id_to_piece(i)) for i in range(self._b.get_piece_size())]
        self.b_bytes = pa.array(
            [bytes([int(p[3:-1], 16)]) if self._b.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces], pa.large_binary()
        )

    def encode(self, pieces: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """For A and B, the ids of all pieces and where each piece's begin.

        Pieces begin with a blank, which B adds itself.
        """
        ids, counts = ([], []), ([], [])
        for at in range(0, len(pieces), PIECES_AT_ONCE):
            text = [p.decode(errors="replace") for p in pieces.slice(at, PIECES_AT_ONCE).to_pylist()]
            a = [e.ids for e in self._a.encode_batch_fast(text, add_special_tokens=False)]
            for side, found in enumerate((a, self._b.encode([t[1:] for t in text], num_threads=1))):
                ids[side].append(np.fromiter(chain.from_iterable(found), np.int64))
                counts[side].append(np.fromiter(map(len, found), np.int64, len(found)))
        return [(np.concatenate([np.zeros(0, np.int64), *i]), _borders(np.concatenate([np.zeros(0, np.int64), *n]))) for i, n in zip(ids, counts)]


_loaded: dict[int, TwoTokenizers] = {}


def _tokenizers(definition: str, model: bytes) -> TwoTokenizers:
    """The worker's tokenizers, kept for its next tasks."""
    key = hash((definition, model))
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = TwoTokenizers(definition, model)
    return _loaded[key]


def _slices(data: pa.Array, at: np.ndarray) -> pa.Array:
    """Neighbouring values of a large binary array joined, ``at`` giving the borders."""
    ends = np.frombuffer(data.buffers()[1], np.int64)[data.offset : data.offset + len(data) + 1]
    return pa.Array.from_buffers(pa.large_binary(), len(at) - 1, [None, pa.py_buffer(np.ascontiguousarray(ends[at])), data.buffers()[2]])


def _borders(counts: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(counts)).astype(np.int64)


def coalesce(start: np.ndarray, end: np.ndarray, is_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the tokens by start, and in that order the group of each."""
    order = np.lexsort((is_b, start))
    reached = np.maximum.accumulate(end[order])
    breaks = np.append(True, start[order][1:] >= reached[:-1]) if len(order) else np.zeros(0, bool)
    return order, np.cumsum(breaks) - 1


def overlaps(a_start: np.ndarray, a_end: np.ndarray, b_start: np.ndarray, b_end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all overlapping pairs; the tokens of each side are in order and do not overlap."""
    first, last = np.searchsorted(b_end, a_start, "right"), np.searchsorted(b_start, a_end, "left")
    n = last - first
    return np.repeat(np.arange(len(n)), n), np.arange(n.sum()) + np.repeat(first - _borders(n)[:-1], n)


class _Pieces:
    """Distinct pieces aligned: counts, written groups and linked id pairs of each."""

    def __init__(self, both: TwoTokenizers, pieces: pa.Array):
        (a, a_at), (b, b_at) = both.encode(pieces)
        n = len(pieces)
        a_bytes, b_bytes = both.a_bytes.take(pa.array(a)), both.b_bytes.take(pa.array(b))
        same = [pc.equal(_slices(x, at), pieces).to_numpy(zero_copy_only=False) for x, at in ((a_bytes, a_at), (b_bytes, b_at))]
        self.whole = same[0] & same[1]
        a_piece, b_piece = np.repeat(np.arange(n), np.diff(a_at)), np.repeat(np.arange(n), np.diff(b_at))
        keep_a, keep_b = self.whole[a_piece], self.whole[b_piece]
        a, a_piece, b, b_piece = a[keep_a], a_piece[keep_a], b[keep_b], b_piece[keep_b]
        a_ends = np.cumsum(pc.binary_length(a_bytes).to_numpy()[keep_a])
        b_ends = np.cumsum(pc.binary_length(b_bytes).to_numpy()[keep_b])
        a_starts, b_starts = np.append(0, a_ends)[:-1], np.append(0, b_ends)[:-1]
        self.n_a, self.n_b = np.bincount(a_piece, minlength=n), np.bincount(b_piece, minlength=n)

        is_b = np.repeat([0, 1], [len(a), len(b)])
        order, group = coalesce(np.append(a_starts, b_starts), np.append(a_ends, b_ends), is_b)
        side, ids, piece = is_b[order], np.append(a, b)[order], np.append(a_piece, b_piece)[order]
        by_side = np.argsort(group * 2 + side, kind="stable")
        side, ids, piece, group = side[by_side], ids[by_side], piece[by_side], group[by_side]
        last = np.append(group[1:] != group[:-1], True)[: len(group)]
        turns = np.append(side[1:] != side[:-1], True)[: len(group)]
        mark = pa.array([",", "|", ";"]).take(pa.array(np.where(last, 2, np.where(turns, 1, 0))))
        written = pc.binary_join_element_wise(pa.array(ids).cast(pa.string()), mark, "").cast(pa.large_binary())
        self.n_groups = np.bincount(piece[last], minlength=n)
        self.groups = _slices(written, np.searchsorted(piece, np.arange(n + 1)))

        left, right = overlaps(a_starts, a_ends, b_starts, b_ends)
        self.link_pair = a[left] << _B_BITS | b[right]
        self.link_piece = a_piece[left]
        self.n_links = np.bincount(self.link_piece, minlength=n)


def _cut(offsets: np.ndarray, data: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The pieces of a chunk as a dictionary array, and where each document's begin.

    Every text but an empty one gets a blank before it; a piece starts there and at
    each lone blank before a visible character.
    """
    filled = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][filled], 0x20)
    offsets = offsets + _borders(filled)
    blank = data == 0x20
    cut = np.zeros(len(data), dtype=bool)
    cut[1:-1] = blank[1:-1] & ~blank[:-2] & surely_visible(data)[2:]
    cut[offsets[:-1][filled]] = True
    starts = np.flatnonzero(cut)
    bounds = np.append(starts, len(data)).astype(np.int64)
    pieces = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
    return pieces.dictionary_encode(), np.searchsorted(starts, offsets)


def _packed(**columns: np.ndarray) -> bytes:
    """Arrays of any lengths in one compressed buffer."""
    sink = pa.BufferOutputStream()
    batch = pa.record_batch({k: pa.array([v.astype(np.int32)]) for k, v in columns.items()})
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpacked(buffer: pa.Buffer) -> dict[str, np.ndarray]:
    batch = pa.ipc.open_stream(buffer).read_next_batch()
    return {name: batch.column(name).values.to_numpy() for name in batch.schema.names}


def _aligned(definition, model) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, chunk = _tokenizers(definition.value, model.value), TaskContext.get().partitionId() << 32
        for rows, offsets, data in blocks(batches, size=CHUNK_BYTES):
            coded, at = _cut(offsets, data)
            pieces, used = _Pieces(both, coded.dictionary), coded.indices.to_numpy()
            doc = np.repeat(np.arange(rows.num_rows), np.diff(at))
            differs = np.bincount(doc, weights=~pieces.whole[used], minlength=rows.num_rows) > 0
            used = used[~differs[doc]]
            at = _borders(np.where(differs, 0, np.diff(at)))
            counts = [np.diff(_borders(n[used])[at]) for n in (pieces.n_a, pieces.n_b, pieces.n_groups, pieces.n_links)]
            written = _slices(pieces.groups.take(pa.array(used)), at)
            shas = [hashlib.sha256(memoryview(w.as_buffer())[:-1]).hexdigest() if len(w.as_buffer()) else "" for w in written]
            pairs, link = np.unique(pieces.link_pair, return_inverse=True)
            often = np.bincount(used, minlength=len(pieces.whole))
            times = np.bincount(link, weights=often[pieces.link_piece], minlength=len(pairs)).astype(np.int64)
            detail = _packed(at=at, used=used, link=link, n_links=pieces.n_links)
            values = [rows.column("doc_id").to_pylist(), *counts, shas, pairs, times]
            names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"]
            yield pa.record_batch({"chunk": pa.array([chunk]), **{k: pa.array([v], pa.list_(pa.string() if k == "groups_sha256" else pa.int64())) for k, v in zip(names, values)}, "detail": pa.array([detail], pa.binary())})
            chunk += 1

    return run


def _counted(chunk: pa.Table, graded: pa.Table) -> pa.Table:
    """The documents of a chunk with the corpus-wide counts of their links."""
    row = chunk.combine_chunks().to_batches()[0]
    value = {name: row.column(name).flatten() for name in ("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")}
    detail = _unpacked(row.column("detail")[0].as_buffer())
    graded = graded.sort_by("pair")
    total, best = (graded.column(c).to_numpy()[detail["link"]] if graded.num_rows else np.zeros(0, np.int64) for c in ("total", "best"))
    links, at, used = _borders(detail["n_links"]), detail["at"], detail["used"]
    sums = [np.diff(_borders(np.diff(_borders(x.astype(np.int64))[links])[used])[at]) for x in (best, total)]
    return pa.table({**value, "n_best": pa.array(sums[0]), "count_sum": pa.array(sums[1])}).select([c.split()[0] for c in _ALIGNED.split(", ")])


def align_tokenizers(docs: DataFrame, byte_bpe_file: str, sentencepiece_file: str, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Alignment of every document, and the count of every linked id pair.

    The first result has, for each row of ``docs``: doc_id, n_a and n_b (tokens),
    n_groups, n_links, n_best (links whose count is the highest of their B id, ties
    included), count_sum (over the links) and groups_sha256 (of the groups written as
    ``a1,a2|b1;a3|b2,b3``).  The second has a_id, b_id, total and best (1 for the
    highest count of the B id, else 0).

    Texts that are null or empty, and texts that a tokenizer does not give back byte
    for byte, have no tokens: zeros and an empty groups_sha256.  Strings of special
    tokens in a text are plain text.  Repeated rows count each; a table without rows
    gives none.
    """
    spark = docs.sparkSession
    with open(sentencepiece_file, "rb") as file:
        model = spark.sparkContext.broadcast(file.read())
    definition = spark.sparkContext.broadcast(read_definition(byte_bpe_file))
    path = fresh_dir(spark, "aligned-chunks")
    whole_text(docs, id_col, text_col).mapInArrow(_aligned(definition, model), _CHUNKS).write.parquet(path)
    chunks, again = (spark.read.schema(_CHUNKS).parquet(path) for _ in range(2))

    seen = again.select("chunk", F.explode(F.arrays_zip("pairs", "times")).alias("of")).select("chunk", F.col("of.pairs").alias("pair"), F.col("of.times").alias("times"))
    totals = seen.groupBy("pair").agg(F.sum("times").alias("total")).withColumn("b_id", F.col("pair").bitwiseAND((1 << _B_BITS) - 1))
    highest = F.max("total").over(Window.partitionBy("b_id"))
    graded = totals.withColumn("best", (F.col("total") == highest).cast("long"))
    back = seen.select("chunk", "pair").join(graded.select("pair", "total", "best"), "pair")
    documents = chunks.drop("pairs", "times").groupBy("chunk").cogroup(back.groupBy("chunk")).applyInArrow(_counted, _ALIGNED)
    return documents, graded.where("total > 0").select(F.shiftright("pair", _B_BITS).alias("a_id"), "b_id", "total", "best")


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of ``documents`` with its alignment between two public vocabularies."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return align_tokenizers(spark.read.parquet(os.path.join(folder, "documents.parquet")), *files)[0]
