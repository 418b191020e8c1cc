"""Consumer positions: saved, resumed, replayed, pending and lagging.

Positions live in the offset ledger: one row per partition per consumer run,
``planned`` before a run writes and ``committed`` after.  The saved position
of a consumer in a partition is the ``until_offset`` of its committed row with
the largest ``commit_seq`` -- the most recent save, which is not necessarily
the largest offset (a rewind moves it back).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftlog.operators.messages import (
    MESSAGE_ID,
    PARTITION,
    distinct_messages,
    partition_bounds,
)
from driftlog.operators.log_stats import latest_snapshots

COMMITTED = "committed"
PLANNED = "planned"
#: A plan that no run will finish.
ABANDONED = "abandoned"
CONSUMER_PARTITION = ["consumer", "topic", "part_id"]


def committed(ledger: DataFrame) -> DataFrame:
    return ledger.where(F.col("state") == COMMITTED)


def saved_positions(ledger: DataFrame) -> DataFrame:
    """Resume position and last commit of every consumer in every partition it committed."""
    latest = F.max_by(F.struct("until_offset", "from_offset"), F.struct("commit_seq", "until_offset"))
    return (
        committed(ledger)
        .groupBy(*CONSUMER_PARTITION)
        .agg(latest.alias("_last"), F.max("commit_seq").alias("last_commit_seq"))
        .select(
            *CONSUMER_PARTITION,
            F.col("_last.until_offset").alias("resume_offset"),
            "last_commit_seq",
        )
    )


def replay_starts(ledger: DataFrame) -> DataFrame:
    """Start of the last committed batch of every consumer in every partition."""
    last = F.max_by("from_offset", F.struct("commit_seq", F.negative("from_offset")))
    return committed(ledger).groupBy(*CONSUMER_PARTITION).agg(last.alias("replay_from"))


def consumer_partitions(ledger: DataFrame, partitions: DataFrame) -> DataFrame:
    """Every consumer of the ledger paired with every given partition, which is what a lag report lists."""
    return ledger.select("consumer").distinct().join(partitions)


def consumer_ranges(ledger: DataFrame, log: DataFrame) -> DataFrame:
    """Per consumer and log partition: saved position, start and end of pending work.

    ``from_offset`` is the saved position, or the partition's first offset when
    the consumer has none there; ``until_offset`` is the log end.
    """
    bounds = partition_bounds(log)
    saved = saved_positions(ledger).select(*CONSUMER_PARTITION, F.col("resume_offset").alias("saved"))
    return (
        consumer_partitions(ledger, bounds)
        .join(saved, CONSUMER_PARTITION, "left")
        .select(
            *CONSUMER_PARTITION,
            "saved",
            F.coalesce("saved", "first_offset").alias("from_offset"),
            F.col("end_offset").alias("until_offset"),
        )
    )


def count_from(log: DataFrame, starts: DataFrame) -> DataFrame:
    """Distinct messages at or after each consumer's ``from_offset`` in its partition.

    The start offsets of all consumers cut a partition into intervals.  Every
    message is counted once, in its interval, found by binary search; sums from the
    last interval back then give the count for every start, so the work grows with
    the messages and the consumers, not with pairs of either.
    """
    cuts = starts.groupBy(*PARTITION).agg(F.array_sort(F.collect_set("from_offset")).alias("cuts"))
    intervals = (
        distinct_messages(log, [])
        .join(cuts, PARTITION)
        .where(F.col("msg_offset") >= F.col("cuts")[0])
        .groupBy(*PARTITION, _last_not_above("cuts", "msg_offset").alias("from_offset"))
        .agg(F.count("*").alias("n"))
    )
    later = Window.partitionBy(*PARTITION).orderBy(F.desc("from_offset"))
    each = starts.select(*PARTITION, "from_offset").distinct().join(intervals, [*PARTITION, "from_offset"], "left")
    sums = each.select(*PARTITION, "from_offset", F.coalesce(F.sum("n").over(later), F.lit(0)).alias("n_messages"))
    return starts.select(*CONSUMER_PARTITION, "from_offset").join(sums, [*PARTITION, "from_offset"]).select(*CONSUMER_PARTITION, "n_messages")


def _last_not_above(cuts: str, value: str) -> Column:
    """The largest of the sorted ``cuts`` that is not above ``value``, which is at least the first."""
    halves = F.sequence(F.lit(0), F.ceil(F.log2(F.size(cuts))).cast("int"))
    # Each step goes on by a power of two if the value there is still not above; past the end it is null.
    steps = F.transform(F.reverse(halves), lambda k: F.pow(F.lit(2), k).cast("int"))
    at = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(cuts, at + step) <= F.col(value), at + step).otherwise(at))
    return F.get(cuts, at)


def pending_ranges(ledger: DataFrame, log: DataFrame) -> DataFrame:
    """Ranges each consumer still has to ingest, with their real message counts."""
    ranges = consumer_ranges(ledger, log).where(F.col("from_offset") < F.col("until_offset"))
    counts = count_from(log, ranges)
    return ranges.join(counts, CONSUMER_PARTITION, "left").select(
        *CONSUMER_PARTITION,
        "from_offset",
        "until_offset",
        F.coalesce("n_messages", F.lit(0)).alias("n_messages"),
    )


def consumer_lag(ledger: DataFrame, log: DataFrame) -> DataFrame:
    """How far each consumer is behind the log per topic, in offsets and messages."""
    ranges = consumer_ranges(ledger, log)
    behind = ranges.where(F.col("from_offset") < F.col("until_offset"))
    counts = count_from(log, behind)
    return (
        ranges.join(counts, CONSUMER_PARTITION, "left")
        .groupBy("consumer", "topic")
        .agg(
            F.sum(F.greatest(F.col("until_offset") - F.col("from_offset"), F.lit(0))).alias("lag_offsets"),
            F.sum(F.coalesce("n_messages", F.lit(0))).alias("lag_messages"),
            F.count_if(F.col("from_offset") < F.col("until_offset")).cast("bigint").alias("n_partitions_behind"),
            F.count_if(F.col("saved") > F.col("until_offset")).cast("bigint").alias("n_partitions_ahead"),
        )
    )


def broker_lag(ledger: DataFrame, meta: DataFrame) -> DataFrame:
    """Saved positions against the broker's latest end and earliest retained offsets."""
    saved = saved_positions(ledger).select(*CONSUMER_PARTITION, F.col("resume_offset").alias("saved_offset"))
    snaps = latest_snapshots(meta)
    return saved.join(snaps, PARTITION).select(
        *CONSUMER_PARTITION,
        "saved_offset",
        "earliest_offset",
        "latest_offset",
        (F.col("latest_offset") - F.col("saved_offset")).alias("lag"),
        F.when(F.col("saved_offset") > F.col("latest_offset"), "ahead")
        .when(F.col("saved_offset") < F.col("earliest_offset"), "expired")
        .otherwise("ok")
        .alias("status"),
    )


def position_bounds_check(ledger: DataFrame, log: DataFrame) -> DataFrame:
    """Saved positions past their partition's end, or on a partition with no messages.

    Only topics present in the log are checked.
    """
    bounds = partition_bounds(log)
    topics = log.select("topic").distinct()
    saved = saved_positions(ledger).join(topics, "topic", "left_semi")
    return (
        saved.join(bounds, PARTITION, "left")
        .where(F.col("end_offset").isNull() | (F.col("resume_offset") > F.col("end_offset")))
        .select(*CONSUMER_PARTITION, F.col("resume_offset").alias("saved_offset"), "end_offset")
    )


#: Offset bounds that one filter holds at most.
BOUND_GROUPS = 16


def within_bounds(bounds: Sequence[tuple[str, int, int | None]]) -> Column:
    """Literal filter for the rows of topics from a lowest to below a highest offset (None: no end).

    Topics with similar bounds share one term, so the filter stays small however many topics
    there are.  It may let rows of other ranges through, which a join on the exact ranges drops.
    """
    ordered = sorted(bounds, key=lambda b: (b[1], b[0]))
    size = -(-len(ordered) // BOUND_GROUPS) or 1
    keep = F.lit(False)
    for group in (ordered[at : at + size] for at in range(0, len(ordered), size)):
        term = F.col("topic").isin([topic for topic, _, _ in group]) & (F.col("msg_offset") >= min(low for _, low, _ in group))
        highs = [high for _, _, high in group]
        keep = keep | (term if None in highs else term & (F.col("msg_offset") < max(highs)))
    return keep


def select_ranges(log: DataFrame, ranges: DataFrame) -> DataFrame:
    """Rows of the log inside the given ranges (repeated deliveries kept).

    The range table has at most one row per partition.  The lowest and highest
    offsets of the topics are pushed into the scan as literals, so row groups outside
    them are skipped; the exact ranges are joined, as a broadcast, so no message is shuffled
    for it.
    """
    outer = ranges.groupBy("topic").agg(F.min("from_offset").alias("low"), F.max("until_offset").alias("high")).collect()
    bounds = ranges.select(
        F.col("topic").alias("_t"), F.col("part_id").alias("_p"), "from_offset", "until_offset"
    )
    return log.where(within_bounds([(r.topic, r.low, r.high) for r in outer])).join(
        F.broadcast(bounds),
        (F.col("topic") == F.col("_t"))
        & (F.col("part_id") == F.col("_p"))
        & (F.col("msg_offset") >= F.col("from_offset"))
        & (F.col("msg_offset") < F.col("until_offset")),
        "left_semi",
    )


def scan_ranges(log: DataFrame, ranges: DataFrame) -> DataFrame:
    """Distinct messages with ``from_offset <= msg_offset < until_offset`` of a range of their partition.

    Overlapping ranges do not repeat a message.
    """
    return select_ranges(log, ranges).dropDuplicates(MESSAGE_ID)


def replay_messages(ledger: DataFrame, log: DataFrame, consumer: str) -> DataFrame:
    """Everything from the start of a consumer's last committed batch, per partition."""
    starts = replay_starts(ledger.where(F.col("consumer") == consumer)).drop("consumer")
    bounds = partition_bounds(log)
    ranges = bounds.join(starts, PARTITION, "left").select(
        *PARTITION,
        F.coalesce("replay_from", "first_offset").alias("from_offset"),
        F.col("end_offset").alias("until_offset"),
    )
    return scan_ranges(log, ranges)
