"""Read-only reports over a folder of log tables.

Each function takes a SparkSession and the folder that holds the tables
(``messages.parquet``, ``offset_ledger.parquet`` and so on) and returns a lazy
DataFrame; nothing is computed until the caller acts on it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftlog.functions.text import decode_utf8, has_bad_utf8
from driftlog.operators import ledger as ledger_ops
from driftlog.operators import log_stats, offset_exchange, positions, routes, subscriptions
from driftlog.operators.messages import PARTITION, distinct_messages
from driftlog.plans.ingest import plan_ranges
from driftlog.sources import tables

UTC = dt.timezone.utc

# Default parameters of the reports.
REPLAY_CONSUMER = "replay_probe"
SUMMARY_CONSUMER = "ingest"
SCAN_CONSUMER = "audit_copy"
SCAN_COMMIT = 3
COMPACTED_TOPIC = "ops.audit"
RATE_CAP = 200
POINT_IN_TIME = dt.datetime(2025, 3, 15, tzinfo=UTC)
DESTINATION_ROOT = "/lake/landing"
DESTINATION_STAMP = "202503290000"
HOT_ROUTE_SHARE = 0.05
ROWS_PER_FILE = 20_000
SAMPLE_SIZE = 50


def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.messages(spark, base_dir)


def _ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.offset_ledger(spark, base_dir)


# Positions --------------------------------------------------------------------------------


def resume_offsets(spark: SparkSession, base_dir: str) -> DataFrame:
    return positions.saved_positions(_ledger(spark, base_dir))


def pending_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    return positions.pending_ranges(_ledger(spark, base_dir), _log(spark, base_dir))


def consumer_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    return positions.consumer_lag(_ledger(spark, base_dir), _log(spark, base_dir))


def broker_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    return positions.broker_lag(_ledger(spark, base_dir), tables.partition_meta(spark, base_dir))


def position_bounds_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return positions.position_bounds_check(_ledger(spark, base_dir), _log(spark, base_dir))


def replay_last_batch(spark: SparkSession, base_dir: str, consumer: str = REPLAY_CONSUMER) -> DataFrame:
    return positions.replay_messages(_ledger(spark, base_dir), _log(spark, base_dir), consumer).select(
        *PARTITION, "msg_offset", "msg_key", "payload"
    )


def log_range_scan(spark: SparkSession, base_dir: str, consumer: str = SCAN_CONSUMER,
                   commit_seq: int = SCAN_COMMIT) -> DataFrame:
    """Messages of the ranges a given commit recorded."""
    ranges = positions.committed(_ledger(spark, base_dir)).where(
        (F.col("consumer") == consumer) & (F.col("commit_seq") == commit_seq)
    )
    return positions.scan_ranges(_log(spark, base_dir), ranges).select(
        *PARTITION, "msg_offset", "msg_key", "payload", "msg_ts"
    )


def new_messages(spark: SparkSession, base_dir: str, consumer: str) -> DataFrame:
    """Messages new since ``consumer``'s last commit (positions past the end give none)."""
    log = _log(spark, base_dir)
    ranges = plan_ranges(_ledger(spark, base_dir), log, consumer).where(
        F.col("from_offset") < F.col("until_offset")
    )
    return positions.scan_ranges(log, ranges)


def ingest_route_summary(spark: SparkSession, base_dir: str, consumer: str = SUMMARY_CONSUMER) -> DataFrame:
    return routes.route_summary(new_messages(spark, base_dir, consumer))


# Ledger -----------------------------------------------------------------------------------


def ledger_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger_ops.ledger_audit(_ledger(spark, base_dir))


def unfinished_plans(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger_ops.unfinished_plans(_ledger(spark, base_dir))


def commit_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger_ops.commit_history(_ledger(spark, base_dir))


# Log statistics ---------------------------------------------------------------------------


def end_offsets(spark: SparkSession, base_dir: str) -> DataFrame:
    return log_stats.end_offsets(_log(spark, base_dir))


def message_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return log_stats.message_counts(_log(spark, base_dir))


def partition_time_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    return log_stats.partition_time_bounds(_log(spark, base_dir))


def offset_gap_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return log_stats.offset_gaps(_log(spark, base_dir))


def late_message_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return log_stats.late_messages(_log(spark, base_dir))


def duplicate_delivery_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return log_stats.duplicate_deliveries(_log(spark, base_dir))


def partition_skew_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return log_stats.partition_skew(_log(spark, base_dir))


def topic_partitions(spark: SparkSession, base_dir: str) -> DataFrame:
    return log_stats.topic_partitions(_log(spark, base_dir), tables.partition_meta(spark, base_dir))


def empty_partitions(spark: SparkSession, base_dir: str) -> DataFrame:
    return log_stats.empty_partitions(_log(spark, base_dir), tables.partition_meta(spark, base_dir))


def rate_limited_batches(spark: SparkSession, base_dir: str, cap: int = RATE_CAP) -> DataFrame:
    return log_stats.rate_limited_batches(_log(spark, base_dir), cap)


def batch_offset_ranges(spark: SparkSession, base_dir: str, cap: int = RATE_CAP) -> DataFrame:
    return log_stats.batch_offset_ranges(_log(spark, base_dir), cap)


def offsets_for_time(spark: SparkSession, base_dir: str, at: dt.datetime = POINT_IN_TIME) -> DataFrame:
    return log_stats.offsets_for_time(_log(spark, base_dir), at)


def latest_value_per_key(spark: SparkSession, base_dir: str, topic: str = COMPACTED_TOPIC) -> DataFrame:
    return log_stats.latest_value_per_key(_log(spark, base_dir), topic)


def group_by_key(spark: SparkSession, base_dir: str, topic: str = COMPACTED_TOPIC) -> DataFrame:
    return log_stats.group_by_key(_log(spark, base_dir), topic)


# Routes -----------------------------------------------------------------------------------


def parse_route(spark: SparkSession, base_dir: str, keep_suffix: bool = False) -> DataFrame:
    return routes.parse_route(_log(spark, base_dir), keep_suffix)


def count_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return routes.count_keys(_log(spark, base_dir))


def key_merge_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return routes.key_merges(_log(spark, base_dir))


def reject_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return routes.reject_summary(_log(spark, base_dir))


def route_daily_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    return routes.route_daily_volume(_log(spark, base_dir))


def route_minute_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return routes.route_minute_counts(_log(spark, base_dir))


def payload_shape_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return routes.payload_shape(_log(spark, base_dir))


def hot_route_report(spark: SparkSession, base_dir: str, threshold: float = HOT_ROUTE_SHARE) -> DataFrame:
    return routes.hot_routes(_log(spark, base_dir), threshold, ROWS_PER_FILE)


def route_first_last_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    return routes.route_first_last_seen(_log(spark, base_dir))


def destination_paths(spark: SparkSession, base_dir: str, root: str = DESTINATION_ROOT,
                      stamp: str = DESTINATION_STAMP) -> DataFrame:
    return routes.destination_paths(_log(spark, base_dir), root, stamp)


def approx_distinct_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    return routes.approx_distinct_payloads(_log(spark, base_dir))


def approx_payload_length_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return routes.approx_length_quantiles(_log(spark, base_dir))


def heavy_hitter_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return routes.heavy_hitter_keys(_log(spark, base_dir))


def route_sample(spark: SparkSession, base_dir: str, k: int = SAMPLE_SIZE) -> DataFrame:
    return routes.route_sample(_log(spark, base_dir), k)


# Binary log -------------------------------------------------------------------------------


def decode_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Binary keys and payloads decoded as UTF-8, with a flag for replaced bytes."""
    blobs = tables.blob_messages(spark, base_dir)
    bad = F.coalesce(has_bad_utf8(F.col("msg_key")), F.lit(False)) | F.coalesce(
        has_bad_utf8(F.col("payload")), F.lit(False)
    )
    return blobs.select(
        *PARTITION,
        "msg_offset",
        decode_utf8(F.col("msg_key")).alias("msg_key"),
        decode_utf8(F.col("payload")).alias("payload"),
        bad.alias("bad_bytes"),
    )


def blob_payload_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null, empty, framed, invalid-UTF-8 and size statistics of binary payloads per partition."""
    p = F.col("payload")
    size = F.length(p)
    rows = distinct_messages(
        tables.blob_messages(spark, base_dir),
        [
            p.isNull().alias("_null"),
            (size == 0).alias("_empty"),
            ((size >= 5) & (F.substring(p, 1, 1) == F.unhex(F.lit("00")))).alias("_framed"),
            has_bad_utf8(p).alias("_bad"),
            size.alias("_size"),
        ],
    )

    def n(flag: str):
        return F.count_if(F.coalesce(F.col(flag), F.lit(False))).cast("bigint")

    return rows.groupBy(*PARTITION).agg(
        F.count("*").alias("n_messages"),
        n("_null").alias("n_null"),
        n("_empty").alias("n_empty"),
        n("_framed").alias("n_framed"),
        n("_bad").alias("n_invalid_utf8"),
        F.coalesce(F.sum("_size"), F.lit(0)).cast("bigint").alias("total_bytes"),
        F.max("_size").cast("int").alias("max_bytes"),
    )


# Offset documents and subscriptions -------------------------------------------------------


def offset_doc_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    return offset_exchange.validate_docs(tables.offset_docs(spark, base_dir))


def export_offsets_json(spark: SparkSession, base_dir: str) -> DataFrame:
    return offset_exchange.export_json_docs(_ledger(spark, base_dir))


def export_offsets_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return offset_exchange.export_text_docs(_ledger(spark, base_dir))


def legacy_position_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    return offset_exchange.legacy_position_bounds(
        tables.offset_docs(spark, base_dir),
        [_log(spark, base_dir), tables.blob_messages(spark, base_dir)],
    )


def subscription_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    return subscriptions.subscription_topics(tables.subscriptions(spark, base_dir))


def known_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    return (
        _log(spark, base_dir).select("topic")
        .unionByName(tables.blob_messages(spark, base_dir).select("topic"))
        .distinct()
    )


def subscription_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return subscriptions.subscription_check(
        tables.subscriptions(spark, base_dir), known_topics(spark, base_dir)
    )
