"""The incremental ingest against a live broker.

On a broker the log end comes from the broker's metadata, not from scanning
the log.  ``broker_plan`` pairs each consumer's saved positions with the
latest broker snapshot of every partition; ``broker_ingest`` reads the
planned ranges through the Kafka source and lands them with the same job as
the table-based ingest.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftlog.operators.log_stats import latest_snapshots
from driftlog.operators.positions import saved_positions
from driftlog.plans import ingest
from driftlog.sources import kafka, tables

BROKER_CONSUMER = "audit_copy"


def broker_plan(ledger: DataFrame, meta: DataFrame, consumer: str, cap: int | None = None) -> DataFrame:
    """Ranges to fetch per partition: saved position (or earliest retained) to the broker's end.

    ``status`` is ``ahead`` when the saved position is past the end (the run
    must stop), ``expired`` when it lies before the earliest retained offset
    (the range starts at the earliest), ``ok`` otherwise.
    """
    saved = saved_positions(ledger.where(F.col("consumer") == consumer)).select(
        "topic", "part_id", F.col("resume_offset").alias("saved")
    )
    snaps = latest_snapshots(meta)
    start = F.greatest(F.coalesce("saved", "earliest_offset"), F.col("earliest_offset"))
    until = F.col("latest_offset") if cap is None else F.least("latest_offset", start + F.lit(cap))
    return snaps.join(saved, ["topic", "part_id"], "left").select(
        F.lit(consumer).alias("consumer"),
        "topic",
        "part_id",
        "saved",
        start.alias("from_offset"),
        until.alias("until_offset"),
        F.when(F.col("saved") > F.col("latest_offset"), "ahead")
        .when(F.col("saved") < F.col("earliest_offset"), "expired")
        .otherwise("ok")
        .alias("status"),
    )


def broker_ingest_plan(spark: SparkSession, base_dir: str, consumer: str = BROKER_CONSUMER) -> DataFrame:
    """The ranges a broker ingest of ``consumer`` would fetch, from the folder's ledger and metadata."""
    return broker_plan(
        tables.offset_ledger(spark, base_dir), tables.partition_meta(spark, base_dir), consumer
    )


def broker_ingest(spark: SparkSession, bootstrap: str, meta: DataFrame, paths: ingest.IngestPaths,
                  consumer: str, run_time: dt.datetime | None = None, cap: int | None = None) -> ingest.IngestRun:
    """Fetch the planned ranges from the broker and land them like the table-based ingest.

    An unfinished plan is fetched and landed first, as it was made.
    """
    ledger = ingest.read_ledger(spark, paths.ledger_path)
    unfinished = ingest.open_plan(meta, ledger, consumer)
    if unfinished is not None:
        ranges = [(r.topic, r.part_id, r.from_offset, r.until_offset) for r in unfinished.collect()]
        return ingest.run_ingest(spark, kafka.read_ranges(spark, bootstrap, ranges), paths, consumer, run_time)
    plan = broker_plan(ledger, meta, consumer, cap)
    if plan.where(F.col("status") == "ahead").take(1):
        raise ingest.PositionPastEnd(f"saved positions of {consumer!r} lie past the broker's end")
    todo = [
        (r.topic, r.part_id, r.from_offset, r.until_offset)
        for r in plan.where(F.col("from_offset") < F.col("until_offset")).collect()
    ]
    if not todo:
        return ingest.IngestRun(consumer, None, None, False, False)
    log = kafka.read_ranges(spark, bootstrap, todo)
    return ingest.run_ingest(spark, log, paths, consumer, run_time, cap=cap)
