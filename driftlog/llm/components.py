"""Connected components of a graph of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _towards_smallest(pairs: DataFrame, keep: str) -> DataFrame:
    """Link the neighbours ``b`` of every ``a`` to the smallest node among a and its neighbours."""
    smallest = pairs.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    linked = pairs.join(smallest, "a")
    if keep == "larger":
        return linked.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    own = smallest.where("low < a").select("a", F.col("low").alias("b"))
    return linked.where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b")).union(own)


def connected_components(links: DataFrame) -> DataFrame:
    """Columns node, component (the smallest node reachable) for every node of ``links`` (a, b).

    Null ends, repeated links and links of a node to itself are ignored.  Each
    round moves all links towards smaller nodes until every node points at the
    smallest of its component; the number of rounds grows with the logarithm of
    the longest chain.  Links are checkpointed in every round and never leave
    the executors.
    """
    edges = (
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
        .checkpoint()
    )
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _towards_smallest(both, "larger").distinct()
        edges = _towards_smallest(large, "smaller").where("a <> b").distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    found = edges.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "node")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return found.union(roots)
