"""Similarity join of documents on word shingles, with partition signatures.

Two documents link when the Jaccard similarity of their sets of word shingles
reaches a threshold.  The domain of shingle hashes is cut into partitions, as
many as suit the size of a set, and a set gets one signature for each partition
that holds some of its shingles.  Sets that are similar enough differ in fewer
partitions than they fill, so they share a signature; no link is lost:

* a set of n shingles and a partner at similarity t differ in at most
  (1/t - 1) * n shingles, so in no more partitions.  With more unshared
  signatures than that, a document has no partner at all and is done;
* of the others, only the rarest signatures are needed: one more than the
  number that a partner can miss;
* sets too small, or too crowded in few partitions, for that bound use every
  shingle as a partition of its own.

Each set has a sketch, the parity of its members in each of 512 cells.  Two sets
differ in at least as many members as their sketches in cells, so most candidates
that are not similar enough go before any set is sent.  The others are compared
by their full sets.  In a group of sets that share a
signature, all are first compared with its hub, the member that has least of its own.
After the components are known, the members of all groups of one hub are taken together,
and only those outside their largest component are compared with the rest, so a large
group of near copies costs a few comparisons for each member.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftlog.llm.arrow_text import LOWER, ByteHasher, blocks, lists, mix, signed, whole_text, words
from driftlog.llm.bitmaps import BITS, bitmap, may_hold
from driftlog.llm.components import connected_components

#: Sets below this size use each shingle as a partition.
SMALL = 20
#: Shingles for each partition lie between this and twice this.
FILL = 1.2
#: The level of a signature stands in its last bits; 0: a partition for each shingle.
LEVEL_BITS = 6
#: 64-bit words of a sketch, as a power of two.
SKETCH_BITS = 3


@dataclass(frozen=True)
class Likeness:
    """Links are pairs with ``100 * |both| >= percent * |either|`` over shingles of ``width`` words."""

    width: int = 5
    percent: int = 75

    def missed(self, size: np.ndarray, level: np.ndarray) -> np.ndarray:
        """The most signatures of a set that a partner can lack."""
        return np.where(level == 0, size * (100 - self.percent) // 100, size * (100 - self.percent) // self.percent)


def shingle_sets(hasher: ByteHasher, offsets: np.ndarray, data: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each document, flat, and their offsets."""
    starts, ends, first = words(offsets, data)
    word = hasher.ranges(hasher.sums(data), starts, ends)
    count = np.diff(first)
    step = np.uint64(0xC2B2AE3D27D4EB4F)
    whole = np.zeros(max(0, len(word) - width + 1), dtype=np.uint64)
    for k in range(width):
        whole = whole * step + word[k : k + len(whole)]
    whole = mix(whole)
    n = np.where(count >= width, count - width + 1, count > 0)
    at = np.concatenate([[0], np.cumsum(n)])
    index = np.arange(at[-1]) + np.repeat(first[:-1] - at[:-1], n)
    flat = np.empty(at[-1], dtype=np.uint64)
    long = np.repeat(count >= width, n)
    flat[long] = whole[index[long]]
    for d in np.flatnonzero((count > 0) & (count < width)):
        h = np.array([count[d]], dtype=np.uint64)
        for w in word[first[d] : first[d + 1]]:
            h = mix(h * step + w)
        flat[at[d]] = h[0]
    for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
        flat[a:b].sort()
    new = np.ones(len(flat), dtype=bool)
    new[1:] = flat[1:] != flat[:-1]
    new[at[:-1][n > 0]] = True
    return flat[new], np.concatenate([[0], np.cumsum(new)])[at]


def _level(size: np.ndarray) -> np.ndarray:
    """Binary logarithm of the number of partitions for sets of this size; 0 for small ones."""
    return np.where(size < SMALL, 0, np.log2(np.maximum(size, 1) / FILL).astype(np.int64))


def signatures(flat: np.ndarray, at: np.ndarray, like: Likeness) -> tuple[np.ndarray, np.ndarray]:
    """Signatures, flat, and the number of the set each belongs to."""
    size = np.diff(at)
    own, next_ = _level(size), _level(size * 100 // like.percent)
    found, whose = [], []
    crowded = np.zeros(len(size), dtype=bool)

    def add(level: np.ndarray, use: np.ndarray) -> None:
        nonlocal crowded
        rows = np.flatnonzero(np.repeat(use, size))
        if not len(rows):
            return
        feature, doc = flat[rows], np.repeat(np.arange(len(size)), size)[rows]
        bits = level[doc]
        part = np.where(bits > 0, feature >> (64 - np.maximum(bits, 1)).astype(np.uint64), feature)
        new = np.ones(len(rows), dtype=bool)
        new[1:] = (part[1:] != part[:-1]) | (doc[1:] != doc[:-1])
        heads = np.flatnonzero(new)
        value = mix(np.add.reduceat(mix(feature), heads)) << np.uint64(LEVEL_BITS) | bits[heads].astype(np.uint64)
        found.append(value)
        whose.append(doc[heads])
        filled = np.bincount(doc[heads], minlength=len(size))
        crowded |= use & (level > 0) & (filled <= like.missed(size, level))

    add(own, size > 0)
    add(next_, (size > 0) & (next_ != own))
    add(np.zeros_like(own), crowded & (own > 0))
    if not found:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    return np.concatenate(found), np.concatenate(whose)


def _sums(flat: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For each set, a hash that does not depend on the order of its members."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(flat), dtype=np.uint64)])[at]
    return total[1:] - total[:-1]


def _sketches(flat: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For each set, the parity of the number of members in each cell; flat words."""
    size = np.diff(at)
    out = np.zeros(len(size) << SKETCH_BITS, dtype=np.uint64)
    if len(flat):
        word = np.repeat(np.arange(len(size)), size) << SKETCH_BITS | (flat >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)
        heads = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        cell = np.uint64(1) << (flat >> np.uint64(58 - SKETCH_BITS) & np.uint64(63))
        out[word[heads]] = np.bitwise_xor.reduceat(cell, heads)
    return out


def _measured(like: Likeness) -> Callable:
    """For each document: set size, a 128-bit digest of its set, its sketch, and how many signatures it has by level."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ByteHasher(LOWER)
        for rows, offsets, data in blocks(batches):
            flat, at = shingle_sets(hasher, offsets, data, like.width)
            size = np.diff(at)
            value, doc = signatures(flat, at, like)
            levels, n = np.unique(doc << LEVEL_BITS | (value & np.uint64((1 << LEVEL_BITS) - 1)).astype(np.int64), return_counts=True)
            ends = np.searchsorted(levels >> LEVEL_BITS, np.arange(len(size) + 1))
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id"),
                    pa.array(size, pa.int64()),
                    *(pa.array(signed(_sums(flat ^ np.uint64(salt), at))) for salt in (0x5BD1E995, 0x27D4EB2F)),
                    lists(signed(_sketches(flat, at)), np.arange(len(at)) << SKETCH_BITS, pa.int64()),
                    lists(levels & ((1 << LEVEL_BITS) - 1), ends, pa.int64()),
                    lists(n, ends, pa.int64()),
                ],
                ["doc_id", "n_shingles", "digest_a", "digest_b", "sketch", "levels", "counts"],
            )

    return run


def _signed_sets(like: Likeness) -> Callable:
    """Signatures of each distinct set that a task meets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, seen = ByteHasher(LOWER), set()
        for rows, offsets, data in blocks(batches):
            flat, at = shingle_sets(hasher, offsets, data, like.width)
            value, doc = signatures(flat, at, like)
            order = np.argsort(doc, kind="stable")
            value, ends = value[order], np.concatenate([[0], np.cumsum(np.bincount(doc, minlength=rows.num_rows))])
            new = np.zeros(rows.num_rows, dtype=bool)
            for d, key in enumerate(_sums(flat, at).tolist()):
                if key not in seen:
                    seen.add(key)
                    new[d] = True
            count = np.diff(ends)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").filter(pa.array(new)), lists(signed(value[np.repeat(new, count)]), np.concatenate([[0], np.cumsum(count[new])]), pa.int64())],
                ["doc_id", "signatures"],
            )

    return run


def _id_hashes(ids: pa.Array) -> np.ndarray:
    """The last bits of each id, as the keys of a bitmap."""
    return ids.to_numpy().view(np.uint64) << np.uint64(64 - BITS)


def _full_sets(like: Likeness, wanted) -> Callable:
    """The whole set of each document that may be wanted."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ByteHasher(LOWER)
        some = (b.filter(pa.array(may_hold(wanted.value, _id_hashes(b.column("doc_id"))))) for b in batches)
        for rows, offsets, data in blocks(some):
            flat, at = shingle_sets(hasher, offsets, data, like.width)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), lists(signed(flat), at, pa.int64())], ["doc_id", "shingles"])

    return run


def _may_link(a: str, b: str, like: Likeness) -> Column:
    """Whether two sets, as structs of size and sketch, may be similar enough."""
    cells = [F.bit_count(F.col(f"{a}.sketch")[i].bitwiseXOR(F.col(f"{b}.sketch")[i])) for i in range(1 << SKETCH_BITS)]
    both_sizes = F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles")
    return (100 + like.percent) * reduce(Column.__add__, cells) <= (100 - like.percent) * both_sizes


def _linked(pairs: DataFrame, sets: DataFrame, like: Likeness) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    with_b = pairs.join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b")), "b")
    with_both = with_b.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a")), "a")

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = batch.column("of_a"), batch.column("of_b")
            keep = np.zeros(batch.num_rows, dtype=bool)
            left, right = (np.asarray(x.values) for x in (a, b))
            ends_a, ends_b = (np.asarray(x.offsets) for x in (a, b))
            for i in range(batch.num_rows):
                x, y = left[ends_a[i] : ends_a[i + 1]], right[ends_b[i] : ends_b[i + 1]]
                n = len(x) + len(y)
                if min(len(x), len(y)) * 100 < like.percent * max(len(x), len(y)):
                    continue
                merged = np.concatenate([x, y])
                merged.sort()
                both = int(np.count_nonzero(merged[1:] == merged[:-1]))
                keep[i] = 100 * both >= like.percent * (n - both)
            yield pa.RecordBatch.from_arrays([batch.column(c).filter(pa.array(keep)) for c in ("a", "b")], ["a", "b"])

    return with_both.select("a", "b", "of_a", "of_b").mapInArrow(similar, "a long, b long")


def _candidates(text: DataFrame, classes: DataFrame, like: Likeness) -> DataFrame:
    """Groups (signature, doc_id) of sets that may have a partner, with rare signatures only.

    ``common`` is larger the fewer signatures of a set are its own.
    """
    rows = text.mapInArrow(_signed_sets(like), "doc_id long, signatures array<long>").select("doc_id", F.explode("signatures").alias("signature"))
    same = Window.partitionBy("signature")
    several = rows.withColumn("n", F.count("*").over(same)).where("n > 1").select("signature", "doc_id")

    level = F.col("signature").bitwiseAND(F.lit((1 << LEVEL_BITS) - 1))
    rest = 100 - like.percent
    missed = F.when(F.col("level") == 0, F.expr(f"n_shingles * {rest} div 100")).otherwise(F.expr(f"n_shingles * {rest} div {like.percent}"))
    all_of_level = F.element_at("counts", F.array_position("levels", F.col("level")).cast("int"))
    sized = several.join(classes, "doc_id").withColumn("level", level).select("signature", "doc_id", "class_id", "level", (missed + 1 - all_of_level).alias("spare"))
    alive = sized.withColumn("shared", F.count("*").over(Window.partitionBy("doc_id", "level"))).where("shared + spare > 0")

    members = alive.select("signature", "class_id", "level", "spare").repartition("signature").distinct()
    counted = members.withColumn("n", F.count("*").over(same)).where("n > 1")
    own = Window.partitionBy("class_id", "level")
    ranked = counted.withColumns({"shared": F.count("*").over(own), "turn": F.row_number().over(own.orderBy("n", "signature"))})
    return ranked.where("turn <= shared + spare").select("signature", F.col("class_id").alias("doc_id"), (F.col("shared") + F.col("spare")).alias("common"))


def _across(stars: DataFrame, components: DataFrame, sketches: DataFrame, like: Likeness) -> DataFrame:
    """Pairs of one hub's members that are in different components, not yet compared, and may link.

    Near copies share most of their signatures.  Members meet once for each hub that they
    have in common and not for each signature, so a pair comes up a few times at most.
    """
    placed = stars.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    parts = placed.groupBy("hub", "component").count()
    largest = parts.groupBy("hub").agg(F.max_by("component", F.struct("count", "component")).alias("largest"), F.count("*").alias("parts")).where("parts > 1")
    members = placed.join(largest, "hub").join(sketches, "doc_id")
    outside = members.where("component <> largest").select("hub", F.col("doc_id").alias("other"), F.col("component").alias("apart"), F.col("set").alias("other_set"))
    # Of two members outside the largest component, each would meet the other.
    once = (F.col("component") == F.col("largest")) | (F.col("doc_id") > F.col("other"))
    pairs = members.join(outside, "hub").where((F.col("component") != F.col("apart")) & once & _may_link("set", "other_set", like))
    return pairs.select(F.greatest("doc_id", "other").alias("a"), F.least("doc_id", "other").alias("b")).distinct()


def jaccard_components(docs: DataFrame, like: Likeness = Likeness(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents that links connect.

    Returns for each document: doc_id, n_shingles, component_id (the smallest id
    reachable over links, its own included) and class_id (the smallest id with
    the same set).  Words are split at white space after A-Z became lower case.
    A text with fewer words than a shingle has is one shingle; a text without
    words, empty or null, has none and links with nothing.  Rows with a null id
    come back alone, with a null component.
    """
    text = whole_text(docs, id_col, text_col)
    measured = text.mapInArrow(_measured(like), "doc_id long, n_shingles long, digest_a long, digest_b long, sketch array<long>, levels array<long>, counts array<long>").checkpoint()
    digest = ["digest_a", "digest_b"]
    smallest = measured.where("n_shingles > 0").groupBy(*digest).agg(F.min("doc_id").alias("class_id"))
    classes = measured.where("n_shingles > 0").join(smallest, digest).select("doc_id", "class_id", "n_shingles", "sketch", "levels", "counts").checkpoint()
    groups = _candidates(text.where("doc_id is not null"), classes, like)
    central = F.max_by("doc_id", F.struct("common", -F.col("doc_id"))).over(Window.partitionBy("signature"))
    stars = groups.select("doc_id", central.alias("hub")).where("doc_id <> hub").distinct().checkpoint()
    sketches = classes.where("doc_id = class_id").select("doc_id", F.struct("n_shingles", "sketch").alias("set"))
    with_hub = stars.select(F.greatest("doc_id", "hub").alias("a"), F.least("doc_id", "hub").alias("b")).distinct()
    sketched = with_hub.join(sketches.toDF("a", "set_a"), "a").join(sketches.toDF("b", "set_b"), "b")
    first = sketched.where(_may_link("set_a", "set_b", like)).select("a", "b").checkpoint()
    hashed = stars.select(F.explode(F.array("doc_id", "hub")).alias("doc_id")).distinct().select(F.shiftleft("doc_id", 64 - BITS).alias("hash"))
    wanted = text.sparkSession.sparkContext.broadcast(bitmap(hashed, "hash"))
    sets = text.where("doc_id is not null").mapInArrow(_full_sets(like, wanted), "doc_id long, shingles array<long>").checkpoint()
    links = _linked(first, sets, like).checkpoint()
    components = connected_components(links)
    more = _linked(_across(stars, components, sketches, like), sets, like).checkpoint()
    if not more.isEmpty():
        components = connected_components(links.union(more))
    classed = classes.select("doc_id", "class_id").join(components.withColumnRenamed("node", "class_id"), "class_id", "left")
    return measured.join(classed, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "class_id", "doc_id").alias("component_id"), F.coalesce("class_id", "doc_id").alias("class_id")
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of ``documents`` with its component of near duplicates."""
    return jaccard_components(spark.read.parquet(os.path.join(folder, "documents.parquet")))
