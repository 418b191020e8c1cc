"""Ranked search for words, with Bloom signatures in bit slices.

``sign`` makes an index: documents of similar size share a table of bit slices, in
which slice j tells for each of them whether one of its terms hashes to bit j.  The
slices of a term, ANDed, show every document that holds it and a few that do not.
Terms that a document holds twice, three times and so on are hashed again for each of
these counts, so the slices also bound how often it holds them.

``search`` adds up the weights of the slices, which gives each document an upper bound
of its score.  The documents with the highest bounds are scored exactly; their last
score is the bar for all others, and every document whose bound reaches that of some
item is scored exactly.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftlog.llm.arrow_text import LOWER, ByteHasher, blocks, mix, whole_text, words
from driftlog.llm.bitmaps import BITS, bitmap, may_hold
from driftlog.llm.top_scores import TopScores
from driftlog.workspace import fresh_dir

#: Letters, digits and every character beyond ASCII make up terms.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
IS_TERM = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
#: Counts of a term that have hashes of their own.
COUNTS = np.array([1, 2, 3, 4, 6, 8, 12, 16, 24, 32, 48, 64, 96, 128, 192, 256])
#: Least bits of a signature for each hashed count, and bits that each of them sets.
BITS_EACH, BITS_SET = 12, 4
#: Bytes of text that are signed or scored at once, and items that meet them.
TEXT_BYTES, ITEMS_AT_ONCE = 2 << 20, 256
#: Rows of the index that a block of items meets in one group.
ROWS_AT_ONCE = 128
#: Weight of document length in the score, in hundredths.
LENGTH_SHARE = 50
_INDEX = "doc_id array<long>, n_terms array<long>, bits int, slices binary, terms array<string>, holders array<long>"
_FOUND = "item long, doc_id long, score long"
_COUNTED = "doc_id array<long>, n_terms array<long>, terms array<string>, doc array<int>, term array<int>, times array<long>"


def _bits(hashes: np.ndarray, level: np.ndarray | int, bits: int) -> np.ndarray:
    """The bits of a signature of 2**``bits`` that terms set for having a count of some level."""
    own = mix(hashes + np.asarray(level).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    step = (own >> np.uint64(32)) | np.uint64(1)
    return ((own[:, None] + np.arange(BITS_SET, dtype=np.uint64) * step[:, None]) & np.uint64((1 << bits) - 1)).astype(np.int64)


def _hashes(terms: pa.Array, hasher: ByteHasher) -> np.ndarray:
    """A hash of each string, from its bytes alone."""
    terms = pa.concat_arrays([terms.cast(pa.large_binary())])
    at = np.frombuffer(terms.buffers()[1], np.int64)[: len(terms) + 1] if len(terms) else np.zeros(1, np.int64)
    sums = hasher.sums(np.frombuffer(terms.buffers()[2] or b"", np.uint8)[: at[-1]])
    return hasher.ranges(sums, at[:-1], at[1:])


def _counts(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Terms of each text, distinct terms of all, and how often which text holds which: (text, term, times)."""
    starts, ends, at = words(offsets, data, IS_TERM)
    bounds, text = np.append(0, np.cumsum(ends - starts)), LOWER[data[IS_TERM[data]]]
    coded = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(text)]).dictionary_encode()
    n_terms = np.diff(at)
    held, times = np.unique(np.repeat(np.arange(len(n_terms)), n_terms) << 32 | coded.indices.to_numpy(), return_counts=True)
    return n_terms, coded.dictionary, held >> 32, held & 0xFFFFFFFF, times


def _row(schema: str, *values) -> pa.RecordBatch:
    """One row of lists and single values, typed as ``schema`` says."""
    kinds = {"array<long>": pa.list_(pa.int64()), "array<int>": pa.list_(pa.int32()), "array<string>": pa.list_(pa.string()), "int": pa.int32(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    return pa.record_batch([pa.array([v], kinds[kind]) for v, (_, kind) in zip(values, fields)], names=[name for name, _ in fields])


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = ByteHasher()
    for rows, offsets, data in blocks(batches, size=TEXT_BYTES):
        n_terms, terms, doc, term, times = _counts(offsets, data)
        if not len(terms):
            continue
        holders, levels = np.bincount(term), np.searchsorted(COUNTS, times, "right")
        first = np.cumsum(levels) - levels
        hashes, doc = np.repeat(_hashes(terms, hasher)[term], levels), np.repeat(doc, levels)
        level = np.arange(len(doc)) - np.repeat(first, levels)
        hashed = np.bincount(doc, minlength=len(n_terms))
        size = np.where(hashed > 0, np.ceil(np.log2(np.maximum(hashed, 1) * BITS_EACH)), -1).astype(int)
        terms, ids = terms.cast(pa.large_string()).to_pylist(), rows.column("doc_id")
        for bits in np.unique(size[size >= 0]).tolist():
            chosen, inside = np.flatnonzero(size == bits), size[doc] == bits
            place, slots = np.searchsorted(chosen, doc[inside]), _bits(hashes[inside], level[inside], bits)
            table = np.zeros((1 << bits, -(-len(chosen) // 8)), dtype=np.uint8)
            for k in range(8):
                mine = place % 8 == k
                table[slots[mine], (place[mine] // 8)[:, None]] |= np.uint8(0x80 >> k)
            yield _row(_INDEX, ids.take(pa.array(chosen)).to_pylist(), n_terms[chosen], bits, table.tobytes(), terms, holders)
            terms, holders = [], []


def sign(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the signatures of all whole texts to ``path``, a new folder.

    A row holds documents of similar size; the terms of a chunk of text, with the
    documents that hold each, stand in one of its rows.
    """
    whole_text(docs, id_col, text_col).mapInArrow(_signed, _INDEX).write.parquet(path)


class _Asked:
    """The terms of a block of items, with their weights."""

    def __init__(self, asked: pa.Table):
        asked = asked.combine_chunks().sort_by("item")
        coded = asked["term"].combine_chunks().dictionary_encode()
        self.items, self._first = np.unique(asked["item"].to_numpy(), return_index=True)
        self.terms, self._term = coded.dictionary, coded.indices.to_numpy()
        self._weight, self.bar = asked["weight"].to_numpy()[:, None], asked["bar"].to_numpy()[self._first]

    def totals(self, worth: np.ndarray) -> np.ndarray:
        """The score of each item for each document, from the worth of (term, document)."""
        return np.add.reduceat(worth[self._term] * self._weight, self._first, axis=0)


def _sizes(n_terms: np.ndarray, all_docs: int, all_terms: int) -> np.ndarray:
    return 100 - LENGTH_SHARE + LENGTH_SHARE * n_terms * all_docs // all_terms


def _bounds(table: np.ndarray, bits: int, hashes: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The most that each term can be worth for each document, from the bit slices."""
    worth, left, found = np.zeros((len(hashes), len(size))), np.arange(len(hashes)), np.uint8(0xFF)
    before = np.zeros(len(size))
    for level in range(len(COUNTS)):
        found = np.bitwise_and.reduce(table[_bits(hashes[left], level, bits)], axis=1) & found
        some = found.any(axis=1)
        left, found = left[some], found[some]
        if not len(left):
            break
        times = COUNTS[level + 1] - 1 if level + 1 < len(COUNTS) else None
        most = 10**9 * times // (1000 * times + 20 * size) if times else np.full(len(size), 10**6)
        worth[left] += np.unpackbits(found, axis=1, count=len(size)) * (most - before)
        before = most
    return worth


def _each(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """The rows one by one."""
    for batch in rows.to_batches():
        yield from (batch.slice(i, 1) for i in range(batch.num_rows))


def _bounded(all_docs: int, all_terms: int, keep: int | None) -> Callable:
    """Documents of the index whose bounds are among the ``keep`` highest of an item in a group.

    Without ``keep``, those that reach the bar of an item.
    """

    def run(rows: pa.Table, items: pa.Table) -> pa.Table:
        found, top = [np.zeros(0, np.int64)], TopScores(np.zeros(0, np.int64), 1)
        if rows.num_rows and items.num_rows:
            asked = _Asked(items)
            hashes, top = _hashes(asked.terms, ByteHasher()), TopScores(asked.items, keep or 1)
            for row in _each(rows):
                ids, bits = row.column("doc_id").flatten(), row.column("bits")[0].as_py()
                table = np.frombuffer(row.column("slices")[0].as_buffer(), np.uint8).reshape(1 << bits, -1)
                size = _sizes(row.column("n_terms").flatten().to_numpy(), all_docs, all_terms)
                bound = asked.totals(_bounds(table, bits, hashes, size)).astype(np.int64)
                usable, ids = ids.is_valid().to_numpy(zero_copy_only=False), ids.fill_null(0).to_numpy()
                if keep is None:
                    found.append(ids[(bound >= asked.bar[:, None]).any(axis=0) & usable])
                else:
                    item, doc = np.nonzero((bound > np.maximum(top.reached, 0)[:, None]) & usable)
                    top.add(item, ids[doc], bound[item, doc])
        return pa.table({"doc_id": np.unique(np.concatenate(found))}) if keep is None else pa.table(top.rows("item", "doc_id"))

    return run


def _counted(wanted) -> Callable:
    """Counts of terms in the documents that may be wanted, by a bitmap of their ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        some = (b.filter(pa.array(may_hold(wanted.value, id_keys(b.column("doc_id").to_numpy())))) for b in batches)
        for rows, offsets, data in blocks(some, size=TEXT_BYTES):
            n_terms, terms, doc, term, times = _counts(offsets, data)
            yield _row(_COUNTED, rows.column("doc_id").to_pylist(), n_terms, terms.cast(pa.large_string()).to_pylist(), doc, term, times)

    return run


def id_keys(ids: np.ndarray) -> np.ndarray:
    """Hashes whose first bits are the last ones of each id, as in ``bitmap``."""
    return ids.view(np.uint64) << np.uint64(64 - BITS)


def _scored(all_docs: int, all_terms: int, keep: int) -> Callable:
    """The ``keep`` highest exact scores of a group for each item."""

    def run(rows: pa.Table, items: pa.Table) -> pa.Table:
        if not rows.num_rows or not items.num_rows:
            return pa.table(TopScores(np.zeros(0, np.int64), keep).rows("item", "doc_id"))
        asked = _Asked(items)
        top = TopScores(asked.items, keep)
        for row in _each(rows):
            ids, n_terms, doc, term, times = (row.column(c).flatten().to_numpy() for c in ("doc_id", "n_terms", "doc", "term", "times"))
            known = pc.index_in(row.column("terms").flatten(), asked.terms).fill_null(-1).to_numpy()[term]
            doc, known, times = doc[known >= 0], known[known >= 0], times[known >= 0]
            worth = np.zeros((len(asked.terms), len(ids)), dtype=np.int64)
            worth[known, doc] = 10**9 * times // (1000 * times + 20 * _sizes(n_terms, all_docs, all_terms)[doc])
            score = asked.totals(worth)
            item, doc = np.nonzero(score >= np.maximum(top.reached, 1)[:, None])
            top.add(item, ids[doc], score[item, doc])
        return pa.table(top.rows("item", "doc_id"))

    return run


def _terms(text: Column) -> Column:
    """The terms of a text in order, A to Z in lower case."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.regexp_extract_all(F.translate(text, capitals, capitals.lower()), F.lit(TERM), F.lit(0))


def search(docs: DataFrame, index: str, items: DataFrame, k: int = 50, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``k`` highest-scoring documents of each item: item_id, rank (from 1), doc_id and score.

    ``index`` is the folder that ``sign`` wrote for the same ``docs``.  A term counts once for
    an item; its weight falls with the share of documents that hold it, and its worth for a
    document rises with its count there and falls with the document's length.  Scores are
    above 0; equal ones are in ascending order of doc_id.  Texts that are null or hold no term
    find nothing and are not found.  Repeated items are one; repeated documents are one result
    each.  Documents without an id only count in the statistics.
    """
    spark = docs.sparkSession
    signed = spark.read.schema(_INDEX).parquet(index)
    sizes = signed.select(F.explode("n_terms").alias("n")).agg(F.count("*").alias("docs"), F.sum("n").alias("terms")).first()
    items = items.select(F.col(item_col).alias("item_id"), F.xxhash64(item_col, item_text_col).alias("item"), F.col(item_text_col).alias("text")).distinct()
    wanted = items.select("item", F.explode(F.array_distinct(_terms(F.col("text")))).alias("term"))
    holders = signed.select(F.explode(F.arrays_zip("terms", "holders")).alias("of")).select(F.col("of.terms").alias("term"), F.col("of.holders").alias("n"))
    holders = holders.join(wanted.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("n").alias("n"))
    weight = F.floor(1000 * F.log((2.0 * (sizes.docs + 1)) / (2 * F.col("n") + 1)))
    work = fresh_dir(spark, "lexical-search")

    def kept(rows: DataFrame, name: str) -> DataFrame:
        """Written, so that later joins know its size."""
        rows.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    asked = kept(wanted.join(holders, "term").select("item", "term", weight.alias("weight")).where("weight > 0"), "asked")
    texts = whole_text(docs, id_col, text_col).where("doc_id is not null")
    item_blocks = -(-items.count() // ITEMS_AT_ONCE) or 1
    slots, totals = -(-signed.count() // ROWS_AT_ONCE) or 1, (sizes.docs, sizes.terms or 1)

    def met(rows: DataFrame, apply: Callable, result: str, bars: DataFrame | None = None) -> DataFrame:
        """``apply`` on every group of rows, which hold many documents each, beside every block of items."""
        terms = asked.withColumn("bar", F.lit(1).cast("long")) if bars is None else asked.join(bars, "item", "left").fillna(1, "bar")
        terms = terms.select("*", F.pmod("item", F.lit(item_blocks)).alias("block"), F.explode(F.sequence(F.lit(0), F.lit(slots - 1))).alias("slot"))
        slot = F.pmod(F.xxhash64("doc_id"), F.lit(slots)).cast("int").alias("slot")
        rows = rows.select("*", slot, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(item_blocks - 1).cast("long"))).alias("block"))
        return rows.groupBy("slot", "block").cogroup(terms.groupBy("slot", "block")).applyInArrow(apply, result)

    def ranked(scores: DataFrame) -> DataFrame:
        order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    def exact(chosen: DataFrame) -> DataFrame:
        """The best exact scores among the chosen documents, and a few more that share their place in a bitmap."""
        wanted = spark.sparkContext.broadcast(bitmap(chosen.select(F.shiftleft("doc_id", 64 - BITS).alias("key")), "key"))
        return ranked(met(texts.mapInArrow(_counted(wanted), _COUNTED), _scored(*totals, k), _FOUND))

    slices = signed.select("doc_id", "n_terms", "bits", "slices")
    likely = kept(ranked(met(slices, _bounded(*totals, k), _FOUND)).select("doc_id").distinct(), "likely")
    bars = kept(exact(likely).where(F.col("rank") == k).select("item", F.col("score").alias("bar")), "bars")
    possible = kept(met(slices, _bounded(*totals, None), "doc_id long", bars).distinct(), "possible")
    return exact(possible).join(items.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")


def benchmark_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents of ``documents`` that share most with each item of ``benchmark``."""
    docs, items = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "benchmark"))
    index = fresh_dir(spark, "signatures")
    sign(docs, index)
    return search(docs, index, items)
