"""Benchmark items found in documents, also with other numbers and names.

Texts become templates: numbers, names and units after numbers are typed
placeholders, other words are lower-cased without punctuation around them.
Windows of words are joined by hash with those of the benchmark, by their exact
words and, where enough words are plain, as templates.  What stood in the
placeholders decides over a match: windows with the item's own values count in
any case, and among the others of one copy each value of the item must always
have become the same value.  An item shorter than a window is
one window of its own length.

A bitmap of fixed size with the benchmark's window hashes drops most windows of
the documents before the join; it lets some through, and never a match out.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftlog.llm.arrow_text import LOWER, ByteHasher, blocks, mix, signed, whole_text, words
from driftlog.llm.bitmaps import bitmap, may_hold

#: Words that are units after a number.
UNITS = (
    "mm cm m km in ft yd mi inches feet yards miles meters metres kilometers kilometres "
    "mg g kg t oz lb lbs grams kilograms pounds ounces tons ml cl l liters litres gallons "
    "s sec min h hr hrs seconds minutes hours days weeks months years "
    "percent dollars cents euros usd eur w kw v a hz khz mhz ghz k c f degrees mph kmh"
).split()

_NUMBER, _NAME, _UNIT = 1, 2, 3
_DIGIT = np.zeros(256, dtype=bool)
_DIGIT[ord("0") : ord("9") + 1] = True
_UPPER = np.zeros(256, dtype=bool)
_UPPER[ord("A") : ord("Z") + 1] = True
_INNER = _DIGIT | _UPPER | _UPPER[np.arange(256) & 0xDF] | (np.arange(256) >= 0x80)
_CLOSES = np.zeros(256, dtype=bool)
_CLOSES[[ord(c) for c in ".!?:;\"'|)"]] = True


@dataclass(frozen=True)
class Matching:
    """Words of a window, and how many windows of an item make a leak (all, if it has fewer).

    Templates are compared where half of ``width`` words are plain.
    """

    width: int = 8
    windows: int = 4


def template(hasher: ByteHasher, offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Template hash, own hash and kind (0: plain) of every word of a block, and the documents' first words."""
    starts, ends, first = words(offsets, data)
    inner = np.flatnonzero(_INNER[data])
    a, b = np.searchsorted(inner, starts), np.searchsorted(inner, ends)
    real = b > a
    first = np.append(0, np.cumsum(real))[first]
    outer_end, start, end = ends[real], inner[a[real]], inner[b[real] - 1] + 1
    own = hasher.ranges(hasher.sums(data), start, end)
    digits, breaks = (np.append(0, np.cumsum(x)) for x in (_DIGIT[data], data == ord("\n")))
    letters = np.append(0, np.cumsum(_INNER[data])) - digits
    number = _DIGIT[data[start]] & (letters[end] - letters[start] <= 4)
    follows = np.ones(len(start), dtype=bool)
    follows[first[:-1][np.diff(first) > 0]] = False
    previous = np.roll(number, 1) & follows
    units = np.array(UNITS, dtype=object)
    text = "".join(units).encode()
    at = np.append(0, np.cumsum([len(u) for u in units]))
    of_units = hasher.ranges(hasher.sums(np.frombuffer(text, np.uint8)), at[:-1], at[1:])
    closed = np.roll(_CLOSES[data[outer_end - 1]] if len(outer_end) else number, 1)
    same_line = breaks[start] == breaks[np.roll(outer_end, 1)] if len(start) else number
    kind = np.zeros(len(start), dtype=np.int64)
    kind[_UPPER[data[start]] & follows & same_line & ~closed] = _NAME
    kind[previous & np.isin(own, of_units)] = _UNIT
    kind[number] = _NUMBER
    return np.where(kind == 0, own, kind.astype(np.uint64)), own, kind, first


def _windows(width: int, widths: list[int], wanted=None) -> Callable:
    """Windows of each text: hash, first word's number, and what its placeholders held (null: exact words).

    Texts are cut into windows of each of ``widths``.  Without ``wanted`` they are items,
    which have windows of ``width`` or, if they are shorter, one of their own length.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ByteHasher(LOWER)
        for rows, offsets, data in blocks(batches):
            shape, own, kind, first = template(hasher, offsets, data)
            doc_of = np.repeat(np.arange(rows.num_rows), np.diff(first))
            for w in widths:
                n = max(0, len(shape) - w + 1)
                doc = doc_of[:n]
                fits = np.arange(n) + w <= first[doc + 1]
                if wanted is None and w < width:
                    fits &= np.diff(first)[doc] == w
                # A short item begins its text, where a capital does not make a name.
                lead = (kind == _NAME) & (w < width)
                plain = np.append(0, np.cumsum(kind == 0))
                enough = 2 * (plain[w:] - plain[:n] + lead[:n]) >= width
                for exact in (True, False):
                    hashed = np.full(n, 2 * w + exact, np.uint64)
                    for k in range(w):
                        values = own if exact else np.where(lead, own, shape) if k == 0 else shape
                        hashed = hashed * np.uint64(0xC2B2AE3D27D4EB4F) + values[k : k + n]
                    hashed = mix(hashed)
                    keep = fits if exact else fits & enough
                    if wanted is not None:
                        keep = keep & may_hold(wanted.value, hashed)
                    at = np.flatnonzero(keep)
                    if not len(at):
                        continue
                    slots = [None if exact else own[i + lead[i] : i + w][kind[i + lead[i] : i + w] > 0].view(np.int64) for i in at.tolist()]
                    yield pa.RecordBatch.from_arrays(
                        [rows.column("doc_id").take(pa.array(doc[at])), pa.array(signed(hashed[at])), pa.array(at - first[doc[at]]), pa.array(np.full(len(at), w)), pa.array(slots, pa.list_(pa.int64()))],
                        ["doc_id", "window", "at", "width", "slots"],
                    )

    return run


def benchmark_leaks(
    docs: DataFrame, benchmark: DataFrame, matching: Matching = Matching(), id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """Which documents hold which benchmark items.

    Returns doc_id, item_id, n_windows (of the item, found) and item_windows.  Null
    texts are empty; items without words are never found; rows with a null id are
    left out; an item that stands in the benchmark twice under one id counts once.
    """
    kind = "doc_id long, window long, at long, width long, slots array<long>"
    every = list(range(1, matching.width + 1))
    items = whole_text(benchmark, item_col, item_text_col).where("doc_id is not null").mapInArrow(_windows(matching.width, every), kind).withColumnsRenamed({"doc_id": "item_id", "at": "item_at", "slots": "item_slots"}).distinct()
    widths = sorted(r.width for r in items.select("width").distinct().collect())
    wanted = docs.sparkSession.sparkContext.broadcast(bitmap(items, "window"))
    ours = whole_text(docs, id_col, text_col).where("doc_id is not null").mapInArrow(_windows(matching.width, widths, wanted), kind).drop("width")
    pairs = F.arrays_zip(F.col("item_slots").alias("item"), F.col("slots").alias("own"))
    window = F.struct("item_at", F.col("slots").isNotNull().alias("shaped"))
    changed = ~F.col("slots").eqNullSafe(F.col("item_slots"))
    copies = (
        ours.join(items, "window")
        .groupBy("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift"))
        .agg(
            F.collect_set(F.when(~changed, window)).alias("same"),
            F.collect_set(F.when(changed, window)).alias("changed"),
            F.array_distinct(F.flatten(F.collect_set(F.when(changed, pairs)))).alias("values"),
        )
    )
    consistent = F.size("values") == F.size(F.array_distinct(F.col("values.item")))
    kept = copies.select("doc_id", "item_id", F.when(consistent, F.concat("same", "changed")).otherwise(F.col("same")).alias("found"))
    found = kept.groupBy("doc_id", "item_id").agg(F.array_distinct(F.flatten(F.collect_set("found"))).alias("found"))
    counted = found.select("doc_id", "item_id", F.size(F.array_distinct("found.item_at")).cast("long").alias("n_windows"), F.size(F.filter("found", lambda w: w["shaped"])).alias("n_shaped"))
    sizes = items.groupBy("item_id").agg(F.count_distinct("item_at").alias("item_windows"), F.count_distinct(F.when(F.col("item_slots").isNotNull(), F.col("item_at"))).alias("item_shaped"))
    enough = (F.col("n_windows") >= F.least(F.lit(matching.windows), "item_windows")) | ((F.col("n_shaped") > 0) & (F.col("n_shaped") >= F.least(F.lit(matching.windows), "item_shaped")))
    return counted.join(sizes, "item_id").where(enough).select("doc_id", "item_id", "n_windows", "item_windows")


def leaked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of ``documents`` that hold items of ``benchmark``."""
    docs, benchmark = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "benchmark"))
    return benchmark_leaks(docs, benchmark)
