"""File sinks for landed messages.

Landed text is partitioned by ``source_system``, ``table_name``, ``batch_ts``
and ``batch_id`` in Spark's escaped ``name=value`` directories, so a key such
as ``core_../shared`` cannot leave its table's folder.  Writes replace only
the partitions they produce (dynamic partition overwrite): repeating a batch
after a failure overwrites that batch's folders and nothing else.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftlog.workspace import path_exists

ROUTE = ["source_system", "table_name"]
BATCH = ["batch_ts", "batch_id"]
LANDED_PARTITIONS = [*ROUTE, *BATCH]
ORDER = ["topic", "part_id", "msg_offset"]
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

# Offsets of one partition that go to the same writer task.  A hot route is
# spread over tasks by (partition, offset slice), so no single task has to
# write it whole, while each file keeps its rows in offset order.
DEFAULT_SLICE_OFFSETS = 1_000_000


def offset_slice(slice_offsets: int = DEFAULT_SLICE_OFFSETS):
    return F.floor(F.col("msg_offset") / F.lit(slice_offsets))


def cluster_for_landing(
    rows: DataFrame, slice_offsets: int = DEFAULT_SLICE_OFFSETS, dedup: bool = True, within: Sequence[str] = ()
) -> DataFrame:
    """One shuffle that both de-duplicates repeated deliveries and groups rows for writing.

    Rows are hashed on (route, topic, part_id, offset slice).  The
    de-duplication keys contain all of these, so Spark reuses the same
    partitioning for it instead of shuffling again.  Unroutable rows (null
    route) travel along and can be split off afterwards.  With ``dedup``
    false every delivered copy is kept.  ``within`` names further columns that
    choose a row's folder.
    """
    keys = [*ROUTE, *within, "topic", "part_id", "_slice"]
    clustered = rows.withColumn("_slice", offset_slice(slice_offsets)).repartition(*keys)
    if dedup:
        clustered = clustered.dropDuplicates([*keys, "msg_offset"])
    return clustered.drop("_slice")


def write_routed_text(
    rows: DataFrame,
    root: str,
    max_records_per_file: int | None = None,
) -> None:
    """Write payloads one per line under ``root/source_system=../table_name=../batch_ts=../batch_id=..``.

    ``rows`` must already be clustered (see ``cluster_for_landing``); each task
    sorts its rows by route, batch and offset so every file holds its lines in
    log order.  ``max_records_per_file`` bounds the lines per file.
    """
    writer = (
        rows.sortWithinPartitions(*LANDED_PARTITIONS, *ORDER)
        .select(*LANDED_PARTITIONS, "payload")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("lineSep", "\n")
        .partitionBy(*LANDED_PARTITIONS)
    )
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.text(root)


def write_manifest(rows: DataFrame, root: str) -> None:
    """Write the identities of landed messages beside the text, for reconciliation."""
    (
        rows.select(*ORDER, *ROUTE, *BATCH)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(manifest_path(root))
    )


def manifest_path(root: str) -> str:
    return f"{root.rstrip('/')}/_manifest"


#: Columns of the rejects as read back.
REJECTS_SCHEMA = (
    "topic string, part_id int, msg_offset bigint, msg_key string, reason string, batch_ts string, batch_id bigint"
)


def write_rejects(rows: DataFrame, root: str) -> None:
    """Write rejected messages with their reason as Parquet partitioned by batch."""
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(root)
    )


def write_routed_avro(rows: DataFrame, root: str, partition_cols: list[str]) -> None:
    """Write rows as Avro files partitioned by route and batch; binary payloads stay exact."""
    (
        rows.sortWithinPartitions(*partition_cols, *ORDER)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .format(AVRO_FORMAT)
        .save(root)
    )


def write_pair_text(rows: DataFrame, path: str) -> None:
    """Write ``(key,value)`` lines to one new destination; a null key prints as ``null``."""
    line = F.format_string("(%s,%s)", F.col("msg_key"), F.col("payload"))
    rows.select(line.alias("line")).write.mode("errorifexists").option("lineSep", "\n").text(path)


def write_value_text(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Write payloads unchanged to one location; fail if the location already exists."""
    if path_exists(spark, path):
        raise FileExistsError(f"path already exists: {path}")
    rows.select("payload").write.mode("errorifexists").option("lineSep", "\n").text(path)


def write_sequence_file(rows: DataFrame, path: str, column: str = "payload") -> None:
    """Write a binary column as SequenceFile records of (NullWritable, BytesWritable).

    DataFrames have no SequenceFile writer, so this is the one place where the
    rows cross to an RDD of pairs; the bytes are written by the executors.
    """
    pairs = rows.select(column).rdd.map(lambda r: (None, bytearray(r[0])))
    pairs.saveAsNewAPIHadoopFile(
        path,
        "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat",
        keyClass="org.apache.hadoop.io.NullWritable",
        valueClass="org.apache.hadoop.io.BytesWritable",
    )
