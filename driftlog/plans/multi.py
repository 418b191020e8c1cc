"""Run the batch ingest for every configured consumer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftlog.operators.messages import PARTITION, in_topics, partition_bounds
from driftlog.operators.positions import CONSUMER_PARTITION, saved_positions
from driftlog.operators.subscriptions import topic_entries
from driftlog.plans import ingest
from driftlog.plans.ingest import IngestPaths, PositionPastEnd, copy_ledger, new_root_ledger
from driftlog.sinks.backlog import copy_in_order
from driftlog.workspace import drop_dir, read_written

REPORT_SCHEMA = "consumer string, topic string, known boolean, n_landed bigint, n_rejected bigint"


def ingest_all_subscribed(
    spark: SparkSession,
    log: DataFrame,
    subs: DataFrame,
    ledger: DataFrame,
    work_root: str,
    run_time: dt.datetime,
) -> DataFrame:
    """Ingest each consumer's subscribed topics into its own landing root.

    Consumers without topics or without a landing root are skipped.  Every
    consumer keeps its own positions in one shared ledger started from
    ``ledger``.  Landing roots from the settings are placed under
    ``work_root`` and per consumer, so two consumers configured with the same
    root never overwrite each other's batches.  A consumer whose saved
    position lies past a partition's end lands nothing.  Returns one row per
    (consumer, subscribed topic) with the messages landed and rejected.

    Messages that any consumer has still to take are shuffled once, into a copy in log
    order from which all consumers land.
    """
    ledger_path = f"{work_root}/ledger"
    copy_ledger(spark, new_root_ledger(ledger), ledger_path)
    plans = (
        subs.where(F.col("landing_root").isNotNull())
        .select("consumer", "landing_root", "keep_suffix", topic_entries(F.col("topic_list")).alias("topics"))
        .where(F.size("topics") > 0)
        .collect()
    )
    known = {r[0] for r in log.select("topic").distinct().collect()}
    reports = []
    copy_path = f"{work_root}/new_messages"
    ranges = _new_to_any(log, ledger, [(plan.consumer, t) for plan in plans for t in plan.topics if t in known])
    try:
        copy = copy_in_order(log, ranges, copy_path)
        for plan in plans:
            root = f"{work_root}/consumers/{plan.consumer}/{plan.landing_root.strip('/')}"
            paths = IngestPaths(f"{root}/landing", ledger_path, f"{root}/rejects")
            try:
                ingest.run_until_new(spark, log, paths, plan.consumer, run_time,
                                     topics=list(plan.topics), keep_suffix=bool(plan.keep_suffix), ordered_copy=copy)
            except PositionPastEnd:
                pass
            topics = spark.createDataFrame([(plan.consumer, t, t in known) for t in plan.topics],
                                           "consumer string, topic string, known boolean")
            landed_n = _count_by_topic(spark, paths.landing_root + "/_manifest", "n_landed")
            rejected_n = _count_by_topic(spark, paths.rejects_root, "n_rejected")
            reports.append(
                topics.join(landed_n, "topic", "left").join(rejected_n, "topic", "left").select(
                    "consumer", "topic", "known",
                    F.coalesce("n_landed", F.lit(0)).cast("bigint").alias("n_landed"),
                    F.coalesce("n_rejected", F.lit(0)).cast("bigint").alias("n_rejected"),
                )
            )
    finally:
        drop_dir(spark, copy_path)
    result = spark.createDataFrame([], REPORT_SCHEMA)
    for r in reports:
        result = result.unionByName(r)
    return result


def _new_to_any(log: DataFrame, ledger: DataFrame, subscribed: list[tuple[str, str]]) -> DataFrame:
    """Per partition, the range from the lowest position of its consumers to its end."""
    spark = log.sparkSession
    bounds = partition_bounds(in_topics(log, sorted({topic for _, topic in subscribed})))
    start = F.coalesce("resume_offset", "first_offset")
    found = (
        spark.createDataFrame(subscribed, "consumer string, topic string")
        .join(bounds, "topic")
        .join(saved_positions(ledger), CONSUMER_PARTITION, "left")
        .groupBy(*PARTITION)
        .agg(F.min(start).alias("from_offset"), F.max("end_offset").alias("until_offset"))
        .where("from_offset < until_offset")
    )
    return spark.createDataFrame(found.collect(), ingest.RANGE_SCHEMA)


def _count_by_topic(spark: SparkSession, path: str, name: str) -> DataFrame:
    return (
        read_written(spark, path, "topic string, part_id int, msg_offset bigint").distinct()
        .groupBy("topic").agg(F.count("*").alias(name))
    )
