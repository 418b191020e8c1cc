"""Exact duplicates by sorting the corpus on its content.

Texts are equal when they are identical after each run of white space has
become one space.  Sampled splitters deal the texts into ranges, each range is
sorted externally, which puts equal texts side by side, and every text is
compared in full with its neighbour.  The ranges are cut on the first
characters, a hash and the id, so a group of copies of any size spreads over
several ranges; its parts meet again as one short row for each stretch.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftlog.llm.arrow_text import white_space_folded, whole_text

#: Ids in one row of a stretch of equal texts.
STRETCH_IDS = 10_000

_STRETCHES = "sha binary, first long, ids array<long>"


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each stretch of equal neighbours: digest, first id and all ids."""
    last, sha, ids = None, b"", []
    out: list[tuple[bytes, list]] = []

    def rows() -> pa.RecordBatch:
        shas, groups = zip(*out)
        first = [g[0] for g in groups]
        out.clear()
        return pa.RecordBatch.from_arrays([pa.array(shas, pa.binary()), pa.array(first, pa.int64()), pa.array(groups, pa.list_(pa.int64()))], ["sha", "first", "ids"])

    for batch in batches:
        if not batch.num_rows:
            continue
        text, own = batch.column("text"), batch.column("doc_id").to_pylist()
        new = np.ones(len(text), dtype=bool)
        new[1:] = pc.not_equal(text[1:], text[:-1]).to_numpy(zero_copy_only=False)
        new[0] = last is None or text[0].as_py() != last
        cuts = [*np.flatnonzero(new).tolist(), len(text)]
        if cuts[0] > 0:
            ids.extend(own[: cuts[0]])
        for a, b in zip(cuts, cuts[1:]):
            if ids:
                out.append((sha, ids))
            sha, ids = hashlib.sha256(text[a].as_py().encode()).digest(), own[a:b]
        while len(ids) > STRETCH_IDS:
            out.append((sha, ids[:STRETCH_IDS]))
            ids = ids[STRETCH_IDS:]
        last = text[len(text) - 1].as_py()
        if len(out) >= STRETCH_IDS:
            yield rows()
    if ids:
        out.append((sha, ids))
    if out:
        yield rows()


def content_sort(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which document of each group of equal texts stays.

    Returns for every row of ``docs``: doc_id, keep_id (the smallest id among
    equal texts), group_size, kept, text_sha256 (of the normalised text).  A
    null text is empty.  Where a row is repeated with its id, one of the
    repetitions is kept.  Null ids rank last: such a row stays only if no row
    of its group has an id.
    """
    text = whole_text(docs, id_col, text_col).withColumn("text", white_space_folded(F.col("text")))
    keyed = text.withColumns({"head": F.substring("text", 1, 16), "hash": F.xxhash64("text")})
    order = [F.col("head"), F.col("hash")]
    by_id = F.col("doc_id").asc_nulls_last()
    dealt = keyed.repartitionByRange(*order, by_id).sortWithinPartitions(*order, "text", by_id)
    runs = dealt.select("doc_id", "text").mapInArrow(_stretches, _STRETCHES)
    group = Window.partitionBy("sha")
    whole = runs.withColumns(
        {
            "keep_id": F.min("first").over(group),
            "group_size": F.sum(F.size("ids").cast("long")).over(group),
            "turn": F.row_number().over(group.orderBy(F.col("first").asc_nulls_last(), F.size("ids"))),
        }
    )
    return whole.select("*", F.posexplode("ids").alias("at", "doc_id")).select(
        "doc_id", "keep_id", "group_size", ((F.col("turn") == 1) & (F.col("at") == 0)).alias("kept"), F.lower(F.hex("sha")).alias("text_sha256")
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of ``documents`` with the equal one that stays."""
    return content_sort(spark.read.parquet(os.path.join(folder, "documents.parquet")))
