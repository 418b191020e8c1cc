"""Basic operations on message logs.

A message is identified by (topic, part_id, msg_offset).  Log dumps are
at-least-once, so the same message can appear more than once; the copies are
identical, which lets any copy stand for the message.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MESSAGE_ID = ["topic", "part_id", "msg_offset"]
PARTITION = ["topic", "part_id"]


def distinct_messages(log: DataFrame, columns: Sequence[str | Column] | None = None) -> DataFrame:
    """One row per message identity, keeping only ``columns`` (plus the identity).

    Narrow derived columns (lengths, flags, routes) should be computed before
    calling this, so the de-duplicating shuffle carries as little as possible.
    Copies are identical in every column, so dropping equal rows is enough; it
    needs no sort and spreads even a hot partition evenly over tasks.
    """
    if columns is not None:
        extra = [c for c in columns if not (isinstance(c, str) and c in MESSAGE_ID)]
        return log.select(*MESSAGE_ID, *extra).distinct()
    return log.dropDuplicates(MESSAGE_ID)


def in_topics(log: DataFrame, topics: Sequence[str] | None) -> DataFrame:
    """Keep messages of the given topics (names compared exactly); None keeps all."""
    if topics is None:
        return log
    return log.where(F.col("topic").isin(list(topics)))


def partition_bounds(log: DataFrame) -> DataFrame:
    """Per partition present in the log: first_offset and end_offset (last + 1).

    Repeated deliveries cannot change a minimum or maximum, so no
    de-duplication is needed; the aggregate combines map-side.
    """
    return log.groupBy(*PARTITION).agg(
        F.min("msg_offset").alias("first_offset"),
        (F.max("msg_offset") + 1).alias("end_offset"),
    )


def blocked_previous_max(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    block_size: int = 100_000,
    block_source: DataFrame | None = None,
) -> DataFrame:
    """Add ``prev_max``: the largest ``value_col`` of all rows before each row.

    Rows are ordered by ``order_col`` within ``keys``.  A window over a whole
    key would put a hot partition into one task, so the order is cut into
    blocks of ``block_size``: a small per-block maximum is carried across
    blocks, and the running maximum is only taken within a block.
    ``block_source`` may give the rows for the per-block maxima when that is
    cheaper than ``df`` (for instance the log before de-duplication, whose
    repeated rows cannot change a maximum).
    """
    from pyspark.sql import Window

    def block_of(frame: DataFrame) -> DataFrame:
        return frame.withColumn("_block", F.floor(F.col(order_col) / F.lit(block_size)))

    blocked = block_of(df)
    per_block = block_of(block_source if block_source is not None else df).groupBy(
        *keys, "_block"
    ).agg(F.max(value_col).alias("_block_max"))
    carry_w = Window.partitionBy(*keys).orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry = per_block.select(*keys, "_block", F.max("_block_max").over(carry_w).alias("_carry"))
    inner_w = Window.partitionBy(*keys, "_block").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        blocked.join(carry, [*keys, "_block"], "left")
        .withColumn("prev_max", F.greatest(F.max(value_col).over(inner_w), F.col("_carry")))
        .drop("_block", "_carry")
    )


def blocked_next(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    block_size: int = 100_000,
    block_source: DataFrame | None = None,
) -> DataFrame:
    """Add ``next_value``: the next larger ``order_col`` within ``keys`` (null for the last).

    Like ``blocked_previous_max``, the order is cut into blocks: the next
    value inside a block comes from a window over the block, and the last row
    of a block takes the first value of the next non-empty block from a small
    per-block table, which ``block_source`` may supply more cheaply.
    """
    from pyspark.sql import Window

    def block_of(frame: DataFrame) -> DataFrame:
        return frame.withColumn("_block", F.floor(F.col(order_col) / F.lit(block_size)))

    blocked = block_of(df)
    per_block = block_of(block_source if block_source is not None else df).groupBy(
        *keys, "_block"
    ).agg(F.min(order_col).alias("_first"))
    following = Window.partitionBy(*keys).orderBy("_block")
    carry = per_block.select(*keys, "_block", F.lead("_first").over(following).alias("_carry"))
    inner = Window.partitionBy(*keys, "_block").orderBy(order_col)
    return (
        blocked.join(carry, [*keys, "_block"], "left")
        .withColumn("next_value", F.coalesce(F.lead(order_col).over(inner), F.col("_carry")))
        .drop("_block", "_carry")
    )
