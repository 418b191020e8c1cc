"""Per-partition statistics of a message log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftlog.operators.messages import (
    MESSAGE_ID,
    PARTITION,
    blocked_next,
    blocked_previous_max,
    distinct_messages,
    partition_bounds,
)


def end_offsets(log: DataFrame) -> DataFrame:
    """Log-end offset (one past the last message) of each partition with messages."""
    return partition_bounds(log).select(*PARTITION, "end_offset")


def message_counts(log: DataFrame) -> DataFrame:
    """Real message count beside the first and end offsets of each partition."""
    return (
        distinct_messages(log, [])
        .groupBy(*PARTITION)
        .agg(
            F.count("*").alias("n_messages"),
            F.min("msg_offset").alias("first_offset"),
            (F.max("msg_offset") + 1).alias("end_offset"),
        )
        .withColumn(
            "n_missing", F.col("end_offset") - F.col("first_offset") - F.col("n_messages")
        )
    )


def partition_time_bounds(log: DataFrame) -> DataFrame:
    """First and last message times and offsets of each partition."""
    narrow = distinct_messages(
        log,
        [
            "msg_ts",
            F.col("msg_ts").isNull().alias("_null_ts"),
            (F.col("ts_type") == 1).alias("_append"),
        ],
    )
    return narrow.groupBy(*PARTITION).agg(
        F.min("msg_ts").alias("min_ts"),
        F.max("msg_ts").alias("max_ts"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.count_if("_null_ts").cast("bigint").alias("n_null_ts"),
        F.count_if(F.coalesce("_append", F.lit(False))).cast("bigint").alias("n_append_time"),
    )


def offset_gaps(log: DataFrame, block_size: int = 100_000) -> DataFrame:
    """Every run of missing offsets inside each partition's span.

    Each distinct offset is paired with the next present offset of its
    partition (see ``blocked_next``, which keeps a hot partition spread over
    blocks); a gap lies between two neighbours that are more than one apart.
    """
    offsets = distinct_messages(log, [])
    with_next = blocked_next(
        offsets, PARTITION, "msg_offset", block_size, block_source=log.select(*MESSAGE_ID)
    )
    return with_next.where(F.col("next_value") > F.col("msg_offset") + 1).select(
        *PARTITION,
        (F.col("msg_offset") + 1).alias("gap_from"),
        F.col("next_value").alias("gap_until"),
        (F.col("next_value") - F.col("msg_offset") - 1).alias("gap_size"),
    )


def late_messages(log: DataFrame, block_size: int = 100_000) -> DataFrame:
    """Messages whose time is earlier than the latest time of any earlier offset."""
    timed = distinct_messages(log, ["msg_ts"]).where(F.col("msg_ts").isNotNull())
    with_prev = blocked_previous_max(
        timed, PARTITION, "msg_offset", "msg_ts", block_size,
        block_source=log.select(*MESSAGE_ID, "msg_ts"),
    )
    lag_us = F.unix_micros("prev_max") - F.unix_micros("msg_ts")
    return with_prev.where(F.col("msg_ts") < F.col("prev_max")).select(
        *PARTITION,
        "msg_offset",
        "msg_ts",
        F.floor(lag_us / F.lit(1_000_000)).cast("bigint").alias("lag_s"),
    )


def duplicate_deliveries(log: DataFrame) -> DataFrame:
    """Messages delivered more than once, with their copy count and whether copies agree.

    Only identities with more than one row are compared column by column; the
    first pass carries the identity alone.
    """
    counts = log.groupBy(*MESSAGE_ID).agg(F.count("*").alias("n_copies")).where("n_copies > 1")
    columns = [c for c in log.columns if c not in MESSAGE_ID]
    row = F.struct(*[F.col(c) for c in columns])
    copies = log.join(counts.select(*MESSAGE_ID), MESSAGE_ID, "left_semi")
    agree = copies.groupBy(*MESSAGE_ID).agg(
        F.min(row).eqNullSafe(F.max(row)).alias("identical")
    )
    return counts.join(agree, MESSAGE_ID)


def partition_skew(log: DataFrame) -> DataFrame:
    """How unevenly messages spread over each topic's partitions, with each top key."""
    per_key = distinct_messages(log, ["msg_key"]).groupBy(*PARTITION, "msg_key").count()
    # The smallest (-count, key is null, key) is the most frequent key, ties to the
    # smallest non-null key; an aggregate, so a partition with many keys is not sorted.
    first = F.min(F.struct(
        F.negative("count").alias("neg_n"), F.col("msg_key").isNull().alias("no_key"), F.col("msg_key").alias("key")
    ))
    per_part = per_key.groupBy(*PARTITION).agg(
        F.sum("count").alias("n_messages"), first.alias("_top")
    )
    topic_w = Window.partitionBy("topic")
    topic_total = F.sum("n_messages").over(topic_w)
    topic_parts = F.count("*").over(topic_w)
    return (
        per_part.select(
            *PARTITION,
            "n_messages",
            (F.col("n_messages") / topic_total).alias("share"),
            (F.col("n_messages") / (topic_total / topic_parts)).alias("ratio_to_mean"),
            F.col("_top.key").alias("top_key"),
            (F.negative("_top.neg_n") / F.col("n_messages")).alias("top_key_share"),
        )
    )


def latest_snapshots(meta: DataFrame) -> DataFrame:
    """The latest broker snapshot of each partition (largest observed_at)."""
    latest = F.max_by(
        F.struct("leader_id", "earliest_offset", "latest_offset", "observed_at"), "observed_at"
    )
    return (
        meta.groupBy(*PARTITION)
        .agg(latest.alias("_s"))
        .select(*PARTITION, "_s.*")
    )


def topic_partitions(log: DataFrame, meta: DataFrame) -> DataFrame:
    """Partitions seen in the log or reported by the broker, flagged by where they appear."""
    in_log = log.select(*PARTITION).distinct().withColumn("in_log", F.lit(True))
    in_meta = meta.select(*PARTITION).distinct().withColumn("in_meta", F.lit(True))
    return in_log.join(in_meta, PARTITION, "full").select(
        *PARTITION,
        F.coalesce("in_log", F.lit(False)).alias("in_log"),
        F.coalesce("in_meta", F.lit(False)).alias("in_meta"),
    )


def empty_partitions(log: DataFrame, meta: DataFrame) -> DataFrame:
    """Broker partitions with no messages in the log, and leaderless partitions."""
    counts = distinct_messages(log, []).groupBy(*PARTITION).agg(F.count("*").alias("n_messages"))
    snaps = latest_snapshots(meta)
    return (
        snaps.join(counts, PARTITION, "left")
        .select(
            *PARTITION,
            F.coalesce("n_messages", F.lit(0)).cast("bigint").alias("n_messages"),
            "leader_id",
            "latest_offset",
            F.col("leader_id").isNull().alias("no_leader"),
        )
        .where("n_messages = 0 OR no_leader")
    )


def rate_limited_batches(log: DataFrame, cap: int) -> DataFrame:
    """Cut each partition into batches of at most ``cap`` offsets from its first offset."""
    distinct = distinct_messages(log, [])
    starts = partition_bounds(log).select(*PARTITION, "first_offset")
    return (
        distinct.join(starts, PARTITION)
        .withColumn(
            "batch_no",
            F.floor((F.col("msg_offset") - F.col("first_offset")) / F.lit(cap)).cast("bigint"),
        )
        .groupBy(*PARTITION, "batch_no")
        .agg(
            F.count("*").alias("n_messages"),
            F.min("msg_offset").alias("min_offset"),
            F.max("msg_offset").alias("max_offset"),
        )
    )


def batch_offset_ranges(log: DataFrame, cap: int) -> DataFrame:
    """Observed range of each capped batch per partition, with the batch's text document."""
    ranges = rate_limited_batches(log, cap).select(
        "batch_no",
        *PARTITION,
        F.col("min_offset").alias("from_offset"),
        (F.col("max_offset") + 1).alias("until_offset"),
    )
    pairs = F.array_sort(F.collect_list(F.struct("part_id", "from_offset")))
    docs = ranges.groupBy("batch_no", "topic").agg(
        F.array_join(
            F.transform(pairs, lambda p: F.concat_ws(":", p["part_id"], p["from_offset"])), ","
        ).alias("offsets_text")
    )
    return ranges.join(docs, ["batch_no", "topic"])


def offsets_for_time(log: DataFrame, at: dt.datetime) -> DataFrame:
    """First offset at or after a time in each partition (null when none)."""
    return log.groupBy(*PARTITION).agg(
        F.min(F.when(F.col("msg_ts") >= F.lit(at), F.col("msg_offset"))).alias("offset_at")
    )


def latest_value_per_key(log: DataFrame, topic: str) -> DataFrame:
    """The value a compacted topic keeps per (partition, key): the latest, unless deleted."""
    # Copies of a message are identical, so the latest row per key needs no de-duplication.
    rows = log.where((F.col("topic") == topic) & F.col("msg_key").isNotNull())
    last = F.max_by(F.struct("payload", "msg_offset"), "msg_offset")
    return (
        rows.groupBy("part_id", "msg_key")
        .agg(last.alias("_l"))
        .select("part_id", "msg_key", "_l.payload", "_l.msg_offset")
        .where(F.col("payload").isNotNull())
    )


def group_by_key(log: DataFrame, topic: str) -> DataFrame:
    """All payloads of each raw key of a topic in log order, duplicates of value kept."""
    rows = distinct_messages(log.where(F.col("topic") == topic), ["msg_key", "payload"])
    ordered = F.array_sort(F.collect_list(F.struct("part_id", "msg_offset", "payload")))
    return (
        rows.groupBy("msg_key")
        .agg(ordered.alias("_rows"))
        .select(
            "msg_key",
            F.transform("_rows", lambda r: r["payload"]).alias("payloads"),
            F.size("_rows").cast("bigint").alias("n"),
        )
    )
