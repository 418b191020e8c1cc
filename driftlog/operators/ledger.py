"""Audits and maintenance of the append-only offset ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftlog.operators.positions import COMMITTED, CONSUMER_PARTITION, PLANNED


def ledger_audit(ledger: DataFrame) -> DataFrame:
    """Classify each commit after the first per partition as ok, gap or rewind."""
    commits = (
        ledger.where(F.col("state") == COMMITTED)
        .select(*CONSUMER_PARTITION, "commit_seq", "from_offset", "until_offset")
        .dropDuplicates([*CONSUMER_PARTITION, "commit_seq"])
    )
    chain = Window.partitionBy(*CONSUMER_PARTITION).orderBy("commit_seq")
    return (
        commits.withColumn("prev_until", F.lag("until_offset").over(chain))
        .where(F.col("prev_until").isNotNull())
        .select(
            *CONSUMER_PARTITION,
            "commit_seq",
            "prev_until",
            "from_offset",
            "until_offset",
            F.when(F.col("from_offset") < F.col("prev_until"), "rewind")
            .when(F.col("from_offset") > F.col("prev_until"), "gap")
            .otherwise("ok")
            .alias("kind"),
        )
    )


def unfinished_plans(ledger: DataFrame) -> DataFrame:
    """Planned ranges that no committed row of the same run and partition closed."""
    keys = ["consumer", "commit_seq", "topic", "part_id"]
    planned = ledger.where(F.col("state") == PLANNED).select(
        *keys, "from_offset", "until_offset", "batch_ts"
    ).distinct()
    done = ledger.where(F.col("state") == COMMITTED).select(*keys)
    return planned.join(done, keys, "left_anti")


def open_runs(ledger: DataFrame, partitions: DataFrame) -> DataFrame:
    """Ranges that runs which stopped before or during their commit have to land again.

    A planned range is open while its consumer has no commit of that partition with
    the same or a later run number.  A run with an open range is repeated with all its
    planned ranges that are open or that it committed itself; those that only a later run
    committed stay out.  Rows that repeat a range with another note or time count once.
    Only the given partitions are looked at, since a ledger may serve several logs.

    Returns consumer, batch_id (the run number), batch_ts, topic, part_id, from_offset,
    until_offset and was_open.
    """
    here = ledger.join(partitions.select("topic", "part_id").distinct(), ["topic", "part_id"], "left_semi")
    planned = here.where(F.col("state") == PLANNED).select(
        *CONSUMER_PARTITION, "commit_seq", "from_offset", "until_offset", "batch_ts"
    ).distinct()
    done = here.where(F.col("state") == COMMITTED)
    last = done.groupBy(*CONSUMER_PARTITION).agg(F.max("commit_seq").alias("last_seq"))
    own = done.select(*CONSUMER_PARTITION, "commit_seq").distinct().withColumn("own", F.lit(True))
    ranges = (
        planned.join(last, CONSUMER_PARTITION, "left")
        .join(own, [*CONSUMER_PARTITION, "commit_seq"], "left")
        .withColumn("was_open", F.coalesce(F.col("last_seq") < F.col("commit_seq"), F.lit(True)))
    )
    run = Window.partitionBy("consumer", "commit_seq")
    return (
        ranges.withColumn("_repeat", F.max("was_open").over(run))
        .where(F.col("_repeat") & (F.col("was_open") | F.col("own").isNotNull()))
        .select("consumer", F.col("commit_seq").alias("batch_id"), "batch_ts", "topic", "part_id",
                "from_offset", "until_offset", "was_open")
    )


def compact_ledger(ledger: DataFrame) -> DataFrame:
    """Each distinct ledger row once; rows differing in any column are all kept."""
    return ledger.distinct()


def commit_history(ledger: DataFrame) -> DataFrame:
    """One row per consumer run with a committed row: coverage and plan-to-commit time."""
    rows = ledger.distinct()
    run = ["consumer", "commit_seq"]
    done = rows.where(F.col("state") == COMMITTED)
    covered = (
        done.select(*run, "topic", "part_id", "from_offset", "until_offset")
        .distinct()
        .groupBy(*run)
        .agg(
            F.count_distinct("topic", "part_id").alias("n_partitions"),
            F.sum(F.col("until_offset") - F.col("from_offset")).alias("offsets_covered"),
        )
    )
    stamps = done.groupBy(*run).agg(
        F.min("batch_ts").alias("batch_ts"), F.max("recorded_at").alias("committed_at")
    )
    planned = (
        rows.where(F.col("state") == PLANNED)
        .groupBy(*run)
        .agg(F.min("recorded_at").alias("planned_at"))
    )
    latency = F.floor(
        (F.unix_micros("committed_at") - F.unix_micros("planned_at")) / F.lit(1_000_000)
    ).cast("bigint")
    return (
        stamps.join(covered, run)
        .join(planned, run, "left")
        .select(
            *run,
            "batch_ts",
            "n_partitions",
            "offsets_covered",
            "planned_at",
            "committed_at",
            latency.alias("latency_s"),
        )
    )


def current_positions(commits: DataFrame) -> DataFrame:
    """Fold committed rows into one current position per consumer and partition.

    Applying commits in ``commit_seq`` order and keeping the last is the same
    as keeping the row with the largest ``commit_seq``; among identical retried
    rows the earliest ``recorded_at`` is kept.  Folding the same commits twice
    gives the same table.
    """
    order = F.struct(F.col("commit_seq"), F.negative(F.unix_micros("recorded_at")))
    last = F.max_by(F.struct("position", "commit_seq", "recorded_at"), order)
    return (
        commits.groupBy(*CONSUMER_PARTITION)
        .agg(last.alias("_l"))
        .select(*CONSUMER_PARTITION, "_l.position", "_l.commit_seq", "_l.recorded_at")
    )
