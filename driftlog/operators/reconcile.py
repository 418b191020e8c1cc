"""Reconciliation of landed data with the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftlog.functions.routing import with_route
from driftlog.operators.messages import MESSAGE_ID, PARTITION, distinct_messages


def _in_ranges(ids: DataFrame, ranges: DataFrame) -> DataFrame:
    r = ranges.select(
        F.col("topic").alias("_t"), F.col("part_id").alias("_p"), "from_offset", "until_offset"
    )
    return ids.join(
        r,
        (F.col("topic") == F.col("_t"))
        & (F.col("part_id") == F.col("_p"))
        & (F.col("msg_offset") >= F.col("from_offset"))
        & (F.col("msg_offset") < F.col("until_offset")),
        "left_semi",
    )


def landing_reconciliation(log: DataFrame, committed_ranges: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per partition with committed ranges: expected, landed, duplicate and stray landed rows.

    ``expected`` counts the distinct landable messages inside the ranges;
    ``landed`` the manifest rows; ``duplicates`` landed rows beyond the first
    per offset; ``outside`` landed rows whose offset lies in no committed range.
    """
    landable = distinct_messages(with_route(log, payload="payload").where(F.col("reason").isNull()), [])
    expected = _in_ranges(landable, committed_ranges).groupBy(*PARTITION).agg(
        F.count("*").alias("expected")
    )
    per_offset = manifest.groupBy(*MESSAGE_ID).agg(F.count("*").alias("_copies"))
    inside = _in_ranges(per_offset, committed_ranges).withColumn("_inside", F.lit(True))
    landed = (
        per_offset.join(inside.select(*MESSAGE_ID, "_inside"), MESSAGE_ID, "left")
        .groupBy(*PARTITION)
        .agg(
            F.sum("_copies").alias("landed"),
            F.sum(F.col("_copies") - 1).alias("duplicates"),
            F.sum(F.when(F.col("_inside").isNull(), F.col("_copies")).otherwise(0)).alias("outside"),
        )
    )
    parts = committed_ranges.select(*PARTITION).distinct()
    return (
        parts.join(expected, PARTITION, "left")
        .join(landed, PARTITION, "full")
        .select(
            *PARTITION,
            *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
              for c in ["expected", "landed", "duplicates", "outside"]],
        )
    )
