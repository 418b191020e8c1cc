"""Readers for the tables of a message-log folder.

A folder holds one Parquet dataset per table, named ``<table>.parquet``:

* ``messages``        string log: topic, part_id, msg_offset, msg_key, payload, msg_ts, ts_type
* ``blob_messages``   binary log: the same without ts_type, key and payload as binary
* ``offset_ledger``   append-only consumer progress
* ``offset_docs``     positions saved by older consumers as JSON or text documents
* ``partition_meta``  broker metadata snapshots
* ``subscriptions``   consumer settings
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LOG_SCHEMA = (
    "topic string, part_id int, msg_offset bigint, msg_key string, payload string, "
    "msg_ts timestamp, ts_type int"
)
BLOB_LOG_SCHEMA = (
    "topic string, part_id int, msg_offset bigint, msg_key binary, payload binary, msg_ts timestamp"
)
LEDGER_SCHEMA = (
    "consumer string, commit_seq bigint, state string, topic string, part_id int, "
    "from_offset bigint, until_offset bigint, batch_ts string, note string, recorded_at timestamp"
)
LEDGER_COLUMNS = [
    "consumer", "commit_seq", "state", "topic", "part_id",
    "from_offset", "until_offset", "batch_ts", "note", "recorded_at",
]


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "messages")


def blob_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "blob_messages")


def offset_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "offset_ledger")


def offset_docs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "offset_docs")


def partition_meta(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "partition_meta")


def subscriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "subscriptions")
