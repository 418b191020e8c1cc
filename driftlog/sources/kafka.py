"""Kafka as the log source.

The ingest works on any DataFrame with the log schema.  These helpers turn
Kafka records into that schema and build the reader options for a bounded
read of planned ranges.  They need the Spark Kafka connector on the classpath
and a reachable broker.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftlog.functions.text import decode_utf8


def offsets_json(ranges: Iterable[tuple[str, int, int]]) -> str:
    """Kafka reader offsets ``{"topic":{"0":123}}`` from (topic, part_id, offset) triples."""
    doc: dict[str, dict[str, int]] = {}
    for topic, part, offset in ranges:
        doc.setdefault(topic, {})[str(part)] = int(offset)
    return json.dumps(doc, separators=(",", ":"))


def as_log(records: DataFrame) -> DataFrame:
    """Kafka records as the log schema; keys and values decoded as UTF-8 with replacement."""
    return records.select(
        "topic",
        F.col("partition").alias("part_id"),
        F.col("offset").alias("msg_offset"),
        decode_utf8(F.col("key")).alias("msg_key"),
        decode_utf8(F.col("value")).alias("payload"),
        F.col("timestamp").alias("msg_ts"),
        F.col("timestampType").alias("ts_type"),
    )


def read_ranges(spark: SparkSession, bootstrap: str, ranges: list[tuple[str, int, int, int]],
                options: dict[str, str] | None = None) -> DataFrame:
    """Bounded read of ``[from, until)`` per (topic, partition) as a log DataFrame."""
    reader = (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap)
        .option("assign", json.dumps(_assignments(ranges)))
        .option("startingOffsets", offsets_json((t, p, f) for t, p, f, _ in ranges))
        .option("endingOffsets", offsets_json((t, p, u) for t, p, _, u in ranges))
        .option("failOnDataLoss", "true")
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return as_log(reader.load())


def subscribe_stream(spark: SparkSession, bootstrap: str, topics: list[str],
                     max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of subscribed topics as a log DataFrame."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", "earliest")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return as_log(reader.load())


def _assignments(ranges: list[tuple[str, int, int, int]]) -> dict[str, list[int]]:
    out: dict[str, list[int]] = {}
    for topic, part, _, _ in ranges:
        out.setdefault(topic, []).append(int(part))
    return out
