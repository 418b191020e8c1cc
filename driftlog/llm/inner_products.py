"""The vectors with the largest inner products, exactly, by reading sorted lists.

A block of vectors holds one sorted list for each dimension.  Queries read all
lists step by step, from the end that adds most to their product, and never look up
a single value.  What was read gives each vector a lower bound of its score, the last
values read an upper one.  Reading stops when a vector that no list has shown yet
cannot reach the best scores; those whose upper bound still can get their final scores.

Blocks of queries meet blocks of vectors, so no task holds all of either, and the best
scores of one block let the next one stop earlier.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftlog.llm.top_scores import TopScores

#: Vectors and queries that meet at once.
VECTOR_ROWS, QUERY_ROWS = 4096, 512
#: Shares of the lists that are read before bounds are compared; the last reads them whole.
DEPTHS = (0.125, 0.25, 0.375, 0.5, 1.0)
#: Blocks of queries whose best scores a task remembers.
REMEMBERED = 64
_BLOCK = "size int, ids array<long>, vectors array<long>, fronts array<long>"


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors of one length as a block, with the values last read at each depth.

    ``fronts`` holds, for each depth, the last value from the top of every list and
    that from the bottom.
    """
    for batch in batches:
        vectors = batch.column("vector")
        length = np.diff(vectors.offsets.to_numpy())
        flat = vectors.flatten().to_numpy()
        for size in np.unique(length):
            rows = flat[np.repeat(length == size, length)].reshape(np.count_nonzero(length == size), size)
            lists, last = np.sort(rows, axis=0), len(rows) - 1
            read = [int(depth * last) for depth in DEPTHS]
            fronts = np.array([[lists[last - at], lists[at]] for at in read])
            ids = batch.column("id").filter(pa.array(length == size))
            values = [pa.array([x.reshape(-1)], pa.list_(pa.int64())) for x in (rows, fronts)]
            yield pa.RecordBatch.from_arrays([pa.array([size], pa.int32()), pa.array([ids.to_pylist()], pa.list_(pa.int64())), *values], ["size", "ids", "vectors", "fronts"])


def candidates(vectors: np.ndarray, fronts: np.ndarray, own: np.ndarray, queries: np.ndarray, k: int, reached: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows, queries and scores of all vectors that may be among the ``k`` best of a query.

    ``own`` marks rows that a query must not find; ``reached`` is a score that ``k`` vectors
    of other blocks have for each query.
    """
    largest = int(np.abs(vectors).max(initial=0)) * int(np.abs(queries).max(initial=0)) * vectors.shape[1]
    if largest < 1 << 53:
        vectors, fronts, queries = (x.astype(np.float64) for x in (vectors, fronts, queries))
    lowest = -float(1 << 62) if vectors.dtype == np.float64 else -(1 << 62)
    left = np.arange(len(queries))
    least, most = fronts[-1]
    for step, (top, bottom) in enumerate(fronts):
        up, down = np.maximum(queries[left].T, 0), np.minimum(queries[left].T, 0)
        lower = np.where(vectors >= top, vectors, least) @ up + np.where(vectors <= bottom, vectors, most) @ down
        lower[own[:, left]] = lowest
        bar = reached[left]
        if len(vectors) >= k:
            bar = np.maximum(bar, np.partition(lower, len(vectors) - k, axis=0)[len(vectors) - k])
        stops = (top @ up + bottom @ down < bar) | (step == len(fronts) - 1)
        if stops.any():
            upper = np.maximum(vectors, top) @ up[:, stops] + np.minimum(vectors, bottom) @ down[:, stops]
            may = (upper >= bar[stops]) & ~own[:, left[stops]]
            rows = np.flatnonzero(may.any(axis=1))
            row, query = np.nonzero(may[rows])
            yield rows[row], left[stops][query], (vectors[rows] @ queries[left[stops]].T)[row, query].astype(np.int64)
        left = left[~stops]
        if not len(left):
            return


def _met(k: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, TopScores] = {}
        for row in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
            size = row.column("size")[0].as_py()
            ids, vectors, fronts, query_ids, queries = (row.column(c).flatten().to_numpy() for c in ("ids", "vectors", "fronts", "query_ids", "queries"))
            vectors, fronts, queries = vectors.reshape(len(ids), size), fronts.reshape(len(DEPTHS), 2, size), queries.reshape(len(query_ids), size)
            block = row.column("query_block")[0].as_py()
            if block not in best:
                if len(best) == REMEMBERED:
                    yield from (b.rows("query_id", "vec_id") for b in best.values())
                    best.clear()
                best[block] = TopScores(query_ids, k)
            own = ids[:, None] == query_ids[None, :]
            for found, query, score in candidates(vectors, fronts, own, queries, k, best[block].reached):
                best[block].add(query, ids[found], score)
        yield from (b.rows("query_id", "vec_id") for b in best.values())

    return run


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "id", vector_col: str = "vector") -> DataFrame:
    """The ``k`` vectors with the largest inner product with each query, ties to smaller ids.

    Both tables hold an integer id and an array of integers; scores must fit a long.  Returns
    query_id, rank (from 1), vec_id and score; fewer than ``k`` rows where there are fewer
    vectors.  A query does not find the rows of its own id, and only vectors of its length.
    Rows with a null id, a null vector or a null in it take no part; repeated rows count each.
    """
    slots = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def packed(rows: DataFrame, at_once: int) -> tuple[DataFrame, int]:
        rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<long>").alias("vector"))
        rows = rows.where("id is not null and vector is not null and not exists(vector, x -> x is null)")
        n = -(-rows.count() // at_once) or 1
        return rows.repartition(n).mapInArrow(_blocks, _BLOCK), n

    lists, n = packed(vectors, VECTOR_ROWS)
    asked, _ = packed(queries, QUERY_ROWS)
    slots = min(n, slots)
    lists = lists.withColumn("slot", F.spark_partition_id() % slots)
    asked = asked.select(
        "size", F.monotonically_increasing_id().alias("query_block"), F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"),
        F.explode(F.sequence(F.lit(0), F.lit(slots - 1))).alias("slot"),
    )
    # Copies of the queries for every slot grow with both tables, so they are shuffled; a size
    # estimated before they are copied would let them be collected for a broadcast.
    asked, lists = (rows.repartition(slots, "size", "slot") for rows in (asked, lists))
    met = asked.hint("merge").join(lists, ["size", "slot"]).mapInArrow(_met(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def in_steps(vector: Column, steps: int = 1024) -> Column:
    """The components as whole numbers of 1/``steps``, rounded down; null if one is null or not finite."""
    usable = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * steps)))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest products of every hundredth vector of ``embeddings`` with all others."""
    vectors = spark.read.parquet(os.path.join(folder, "embeddings.parquet")).select(F.col("vec_id").alias("id"), in_steps(F.col("embedding")).alias("vector"))
    return largest_products(vectors, vectors.where("id % 100 = 0"), k=10)
