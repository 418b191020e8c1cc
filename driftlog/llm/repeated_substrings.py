"""Removal of byte strings that occur more than once anywhere in the corpus.

Suffixes are ordered by radix passes, most significant digits first, and only as
deep as the threshold; groups that stay equal are exactly the repeated strings
of that length.

1. The first digit of a string is one long gram inside it, picked by content:
   the one with the smallest hash.  Equal strings pick the same gram at the same
   place, so about one suffix in fifty takes part.  Only the hashes of grams are
   sent to be counted.
2. Suffixes whose gram is unique are done.  A bitmap of the other grams goes to
   all tasks, which read the texts again and send the text around these grams;
   the remaining digits decide every string through a gram.  A unique gram that
   the bitmap lets through is a group of one and repeats nothing.
   Small groups of one gram are decided side by side in a task.  Of large ones,
   equal contexts become one row; groups that are still large are dealt again by
   longer digits until they are small, so no task holds such a group.

Copies of a whole text are found by their digest and pass as one text.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftlog.llm.arrow_text import ByteHasher, blocks, mix, signed, whole_text
from driftlog.llm.bitmaps import BITS, bitmap, bits_for, may_hold

#: Places of one gram above which its group is dealt again by longer digits.
LARGE_GROUP = 2_000
#: Contexts that one step decides at once; a larger group of one gram is decided alone.
STEP_ROWS = 5_000
#: Strings that one step compares at once.
STEP_KEYS = 600_000


@dataclass(frozen=True)
class Depth:
    """Length of the strings, and of the gram that is their first digit (both in bytes)."""

    length: int = 200
    gram: int = 100

    @property
    def rest(self) -> int:
        return self.length - self.gram


def _sliding(values: np.ndarray, width: int, best: Callable) -> np.ndarray:
    """``best`` over each run of ``width`` values."""
    have = 1
    while have * 2 <= width:
        values = best(values[:-have], values[have:])
        have *= 2
    more = width - have
    return best(values[: len(values) - more], values[more:]) if more else values


def picked_grams(hasher: ByteHasher, offsets: np.ndarray, data: np.ndarray, depth: Depth) -> tuple[np.ndarray, np.ndarray]:
    """Positions in a block of the smallest gram of each string of full length, and their hashes."""
    if len(data) < depth.length:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    gram = hasher.windows(hasher.sums(data), depth.gram) | np.uint64(1)
    width = depth.rest + 1
    lowest = _sliding(gram, width, np.minimum)
    ends = np.repeat(offsets[1:], np.diff(offsets))
    lowest[np.arange(len(lowest)) + depth.length > ends[: len(lowest)]] = 0
    edge = np.zeros(width - 1, dtype=np.uint64)
    at = np.flatnonzero(_sliding(np.concatenate([edge, lowest, edge]), width, np.maximum) == gram)
    return at, gram[at]


def _anchors(batches: Iterator[pa.RecordBatch], hasher: ByteHasher, depth: Depth) -> Iterator[tuple]:
    """Blocks with the places of their picked grams, the grams and the rows they stand in.

    A text that the task has met before has none.  The hashes of grams are spread
    evenly here, as the keys of bitmaps must be.
    """
    seen = set()
    for rows, offsets, data in blocks(batches):
        at, gram = picked_grams(hasher, offsets, data, depth)
        new = np.zeros(rows.num_rows, dtype=bool)
        for d, (a, b) in enumerate(zip(offsets.tolist(), offsets[1:].tolist())):
            if b - a >= depth.length and (key := hashlib.md5(data[a:b]).digest()) not in seen:
                seen.add(key)
                new[d] = True
        count = np.diff(np.searchsorted(at, offsets))
        keep, row = np.repeat(new, count), np.repeat(np.arange(rows.num_rows), count)
        yield rows, offsets, data, at[keep], mix(gram[keep]), row[keep]


def _first_digits(depth: Depth) -> Callable:
    """The picked grams, with how often a block has them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, _, _, gram, _ in _anchors(batches, ByteHasher(), depth):
            distinct, count = np.unique(gram, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(signed(distinct)), pa.array(count, pa.int64())], ["gram", "n"])

    return run


def _contexts(depth: Depth, wanted, other=None) -> Callable:
    """The text before and after each gram of one bitmap but not the other, as far as a string through it can reach."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, offsets, data, at, gram, row in _anchors(batches, ByteHasher(), depth):
            use = may_hold(wanted.value, gram)
            if other is not None:
                use &= ~may_hold(other.value, gram)
            at, gram, row = at[use], gram[use], row[use]
            begin, end = offsets[row], offsets[row + 1]
            left = np.maximum(begin, at - depth.rest)
            right = np.minimum(end, at + depth.length)
            text = data.tobytes()
            around = [text[a:b] + text[b + depth.gram : c] for a, b, c in zip(left.tolist(), at.tolist(), right.tolist())]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").take(pa.array(row)), pa.array(signed(gram)), pa.array(at - begin), pa.array(at - left), pa.array(around, pa.binary())],
                ["doc_id", "gram", "at", "before", "around"],
            )

    return run


def _around(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of the contexts."""
    around = (column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column).cast(pa.large_binary())
    offsets = np.frombuffer(around.buffers()[1], np.int64)[around.offset : around.offset + len(around) + 1]
    data = np.frombuffer(around.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return offsets - offsets[0], data


def _hashed(hasher: ByteHasher, offsets: np.ndarray, data: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Running sums over a bounded number of contexts at a time, with their offsets in them."""
    for a in range(0, len(offsets) - 1, STEP_ROWS):
        own = offsets[a : a + STEP_ROWS + 1]
        yield slice(a, a + len(own) - 1), own - own[0], hasher.sums(data[own[0] : own[-1]])


def _strings(hasher: ByteHasher, depth: Depth, gram: np.ndarray, before: np.ndarray, around: tuple[np.ndarray, np.ndarray], back: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Context, reach and hash of the strings that reach back from their gram by one of ``back``."""
    offsets, data = around
    most, least = np.minimum(before, depth.rest), np.maximum(0, before - (np.diff(offsets) - depth.rest))
    row, column = np.nonzero((back >= least[:, None]) & (back <= most[:, None]))
    reach = back[column]
    key = np.empty(len(row), dtype=np.uint64)
    for part, own, sums in _hashed(hasher, offsets, data):
        a, b = np.searchsorted(row, (part.start, part.stop))
        start = own[row[a:b] - part.start] + before[row[a:b]] - reach[a:b]
        key[a:b] = hasher.ranges(sums, start, start + depth.rest)
    return row, reach, mix(key ^ (gram[row] + reach.astype(np.uint64)))


def _repeated(table: pa.Table, hasher: ByteHasher, depth: Depth) -> pa.RecordBatch:
    """For contexts with their whole groups: the stretch that repeated strings through the gram cover.

    Equal contexts count as one that is repeated throughout.  The others are
    compared by how far a string reaches back from its gram, some reaches at a
    time, so memory is in proportion to the contexts and not to their strings.
    """
    rest = depth.rest
    offsets, data = _around(table["around"])
    gram, before, at = mix(table["gram"].to_numpy().view(np.uint64)), table["before"].to_numpy(), table["at"].to_numpy()
    whole = np.empty(len(at), dtype=np.uint64)
    for part, own, sums in _hashed(hasher, offsets, data):
        whole[part] = hasher.ranges(sums, own[:-1], own[1:])
    _, first, context, count = np.unique(mix(whole ^ (gram + before.astype(np.uint64))), return_index=True, return_inverse=True, return_counts=True)
    offsets, data = _around(table["around"].combine_chunks().take(pa.array(first)))
    gram, before = gram[first], before[first]
    most, least = np.minimum(before, rest), np.maximum(0, before - (np.diff(offsets) - rest))
    far, near = np.where(count > 1, most, -1), np.where(count > 1, least, rest + 1)
    width = max(1, STEP_KEYS // len(first))
    for low in range(0, rest + 1, width):
        back = np.arange(low, min(low + width, rest + 1))
        row, reach, key = _strings(hasher, depth, gram, before, (offsets, data), back)
        order = np.argsort(key)
        same = key[order][1:] == key[order][:-1]
        twice = np.zeros(len(key), dtype=bool)
        twice[order[1:]] |= same
        twice[order[:-1]] |= same
        np.maximum.at(far, row[twice], reach[twice])
        np.minimum.at(near, row[twice], reach[twice])
    found = np.flatnonzero((far >= near)[context])
    ids = table["doc_id"].combine_chunks().take(pa.array(found))
    start, end = at[found] - far[context[found]], at[found] - near[context[found]] + depth.length
    return pa.RecordBatch.from_arrays([ids, pa.array(start), pa.array(end)], ["doc_id", "start", "end"])


def _last_digits(depth: Depth) -> Callable:
    """Decide groups of equal grams, which arrive side by side."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, held, n = ByteHasher(), [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            gram = batch.column("gram").to_numpy()
            cuts = np.append(np.flatnonzero(np.diff(gram)) + 1, batch.num_rows).tolist()
            if held and held[-1].column("gram")[-1].as_py() != gram[0]:
                cuts.insert(0, 0)
            a = 0
            for b in cuts:
                if n + b - a >= STEP_ROWS and (b < batch.num_rows):
                    held.append(batch.slice(a, b - a))
                    yield _repeated(pa.Table.from_batches(held), hasher, depth)
                    held, n, a = [], 0, b
            if a < batch.num_rows:
                held.append(batch.slice(a))
                n += batch.num_rows - a
        if held:
            yield _repeated(pa.Table.from_batches(held), hasher, depth)

    return run


def _halves(contexts: DataFrame, depth: Depth) -> DataFrame:
    """Each context once for either half of its strings, cut to what they reach and with all that they share as their gram."""
    middle = F.floor((F.col("low") + F.col("high")) / 2)
    ranges = F.array(F.struct("low", middle.alias("high")), F.struct((middle + 1).alias("low"), "high"))
    halves = contexts.select(F.col("context").alias("whole"), "gram", "before", "around", "n", F.explode(ranges).alias("half")).select("*", "half.low", "half.high")
    after = F.octet_length("around") - F.col("before")
    halves = halves.where(F.greatest("low", depth.rest - after) <= F.least("high", "before"))
    left, right = F.least("before", "high"), F.least(after, depth.rest - F.col("low"))
    shared = F.substring("around", F.col("before") - F.col("low") + 1, F.col("low") + depth.rest - F.col("high"))
    cut = F.substring("around", F.col("before") - left + 1, left + right)
    return _keyed(halves.select("whole", F.xxhash64("gram", "low", shared).alias("gram"), left.alias("before"), cut.alias("around"), "n", "low", "high"))


def _keyed(places: DataFrame) -> DataFrame:
    return places.withColumn("context", F.xxhash64("gram", "before", "around"))


def _reaches(places: DataFrame, depth: Depth) -> DataFrame:
    """How far the nearest and the farthest repeated string reach back from the gram, for each context that has any.

    Equal contexts become one row, which is repeated throughout.  Groups that are
    still large are dealt again by a longer digit: half of the strings through a
    gram share the text before it, the other half the text after it.  In the end
    a digit is a whole string, and all its places are one row.
    """
    contexts = places.groupBy("context", "gram", "before", "around", "low", "high").agg(F.sum("n").alias("n")).checkpoint()
    sizes = contexts.groupBy("gram").agg(F.count("*").alias("size")).where("size > 1")
    alike = contexts.join(sizes, "gram")
    near, far = F.greatest(F.lit(0), depth.rest - F.octet_length("around") + F.col("before")), F.least("before", F.lit(depth.rest))
    found = contexts.where("n > 1").select("context", near.cast("long").alias("near"), far.cast("long").alias("far"))
    small = alike.where(F.col("size") <= LARGE_GROUP).select(F.col("context").alias("doc_id"), "gram", F.lit(0).cast("long").alias("at"), "before", "around")
    # By a hash of the gram: Spark drops a shuffle by the join's own key, and may then turn that join into one that splits groups.
    decided = small.repartition(F.xxhash64("gram")).sortWithinPartitions("gram").mapInArrow(_last_digits(depth), "doc_id long, start long, end long")
    found = found.unionByName(decided.select(F.col("doc_id").alias("context"), (depth.length - F.col("end")).alias("near"), (-F.col("start")).alias("far")))
    large = alike.where((F.col("size") > LARGE_GROUP) & (F.col("low") < F.col("high")))
    if not large.isEmpty():
        halves = _halves(large, depth)
        found = found.unionByName(halves.select("whole", "context").join(_reaches(halves, depth), "context").select(F.col("whole").alias("context"), "near", "far"))
    return found.groupBy("context").agg(F.min("near").alias("near"), F.max("far").alias("far"))


def _of_large_groups(contexts: DataFrame, depth: Depth) -> DataFrame:
    """The stretches that repeated strings cover, as ``_last_digits`` gives them."""
    whole = _keyed(contexts).withColumns({"n": F.lit(1).cast("long"), "low": F.lit(0).cast("long"), "high": F.lit(depth.rest).cast("long")})
    reaches = _reaches(whole, depth)
    return whole.select("doc_id", "at", "context").join(reaches, "context").select("doc_id", (F.col("at") - F.col("far")).alias("start"), (F.col("at") - F.col("near") + depth.length).alias("end"))


def _without(depth: Depth) -> Callable:
    """Spans to remove, merged, and the digest of what is left."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, offsets, data in blocks(batches):
            out = []
            copied, found = rows.column("copied").to_pylist(), rows.column("spans").to_pylist()
            for a, b, whole, spans in zip(offsets.tolist(), offsets[1:].tolist(), copied, found):
                text, merged = data[a:b].tobytes(), []
                if whole and len(text) >= depth.length:
                    spans = [{"start": 0, "end": len(text)}]
                for span in sorted((s["start"], s["end"]) for s in spans or ()):
                    if merged and span[0] <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], span[1])
                    else:
                        merged.append(list(span))
                digest, at = hashlib.sha256(), 0
                for start, end in merged:
                    digest.update(text[at:start])
                    at = end
                digest.update(text[at:])
                out.append((len(text), sum(e - s for s, e in merged), len(merged), digest.hexdigest(), [{"start": s, "end": e} for s, e in merged]))
            kinds = [pa.int64()] * 3 + [pa.string(), pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), *(pa.array(c, k) for c, k in zip(zip(*out), kinds))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"],
            )

    return run


def without_repeats(docs: DataFrame, depth: Depth = Depth(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What is left of each text without strings of ``depth.length`` bytes that start at two places.

    Returns doc_id, n_bytes, n_removed, n_spans, kept_sha256 and the removed byte
    spans.  Texts are their UTF-8 bytes; a null text is empty; strings do not
    cross documents and are judged on the input.  Shorter texts stay whole.  Ids
    must tell documents apart; rows with a null id are copies or sources like
    others, but only a copy of their whole text removes anything from them.
    """
    text = whole_text(docs, id_col, text_col)
    digests = text.select("doc_id", F.md5(F.col("text").cast("binary")).alias("digest"), F.octet_length("text").alias("n")).where(f"n >= {depth.length}")
    copies = digests.groupBy("digest").agg(F.count("*").alias("n")).where("n > 1")
    copied = digests.join(copies.select("digest"), "digest", "left_semi").select("doc_id", F.lit(True).alias("copied")).distinct()

    grams = text.mapInArrow(_first_digits(depth), "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).where("n > 1").checkpoint()
    bits = bits_for(grams.count())
    several, large = (text.sparkSession.sparkContext.broadcast(bitmap(grams.where(F.col("n") > n), "gram", b)) for n, b in ((1, bits), (LARGE_GROUP, BITS)))
    context = "doc_id long, gram long, at long, before long, around binary"
    grouped = text.mapInArrow(_contexts(depth, several, large), context).repartition("gram").sortWithinPartitions("gram")
    small = grouped.mapInArrow(_last_digits(depth), "doc_id long, start long, end long")
    stretches = small.unionByName(_of_large_groups(text.mapInArrow(_contexts(depth, large), context).checkpoint(), depth))
    spans = stretches.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    marked = spans.join(copied, "doc_id", "full_outer")
    return text.join(marked, "doc_id", "left").mapInArrow(
        _without(depth), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, spans array<struct<start: long, end: long>>"
    )


def repeats_removed(spark: SparkSession, folder: str) -> DataFrame:
    """``documents`` without 200-byte strings that occur elsewhere."""
    return without_repeats(spark.read.parquet(os.path.join(folder, "documents.parquet"))).drop("spans")
