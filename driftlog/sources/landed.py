"""Readers for datasets written by the sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftlog.sinks.files import AVRO_FORMAT, manifest_path
from driftlog.workspace import read_written

# Partition values are read as written: source '007' stays '007', stamps stay strings.
LANDED_TEXT_SCHEMA = (
    "payload string, source_system string, table_name string, batch_ts string, batch_id bigint"
)
MANIFEST_SCHEMA = (
    "topic string, part_id int, msg_offset bigint, source_system string, table_name string, "
    "batch_ts string, batch_id bigint"
)


def read_landed_text(spark: SparkSession, root: str) -> DataFrame:
    """Landed text lines with their partition values, split at line feeds only."""
    return spark.read.schema(LANDED_TEXT_SCHEMA).option("lineSep", "\n").text(root)


def read_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Identities of the messages landed under ``root``, per batch."""
    return read_written(spark, manifest_path(root), MANIFEST_SCHEMA)


def read_committed_text(spark: SparkSession, root: str, ledger: DataFrame, consumer: str) -> DataFrame:
    """Landed lines of the batches that the ledger shows as committed for ``consumer``."""
    done = (
        ledger.where((F.col("consumer") == consumer) & (F.col("state") == "committed"))
        .select(F.col("commit_seq").alias("batch_id"))
        .distinct()
    )
    return read_landed_text(spark, root).join(done, "batch_id", "left_semi")


def read_avro(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    reader = spark.read.format(AVRO_FORMAT)
    if schema:
        reader = reader.schema(schema)
    return reader.load(root)


def read_sequence_file(spark: SparkSession, path: str) -> DataFrame:
    """Values of a SequenceFile of (NullWritable, BytesWritable) as a ``payload binary`` column."""
    rdd = spark.sparkContext.sequenceFile(
        path, "org.apache.hadoop.io.NullWritable", "org.apache.hadoop.io.BytesWritable"
    )
    return spark.createDataFrame(rdd.map(lambda kv: (bytes(kv[1]),)), "payload binary")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a text dataset, split at line feeds only."""
    return spark.read.schema("line string").option("lineSep", "\n").text(path)
