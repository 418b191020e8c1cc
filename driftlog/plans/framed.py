"""Landing of framed binary records, so that every folder holds records of one schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftlog.functions.frames import body, is_framed, schema_id
from driftlog.functions.routing import with_route
from driftlog.functions.text import decode_utf8
from driftlog.operators.messages import MESSAGE_ID
from driftlog.sinks import files
from driftlog.sources import landed, tables
from driftlog.workspace import fresh_dir, path_exists

NOT_FRAMED = "not_framed"
FRAMED_PARTITIONS = ["source_system", "table_name", "schema_id", "batch_id"]
FRAMED_SCHEMA = (
    "topic string, part_id int, msg_offset bigint, body binary, "
    "source_system string, table_name string, schema_id bigint, batch_id bigint"
)


def land_framed_records(blobs: DataFrame, root: str, rejects_root: str, batch_id: int, keep_suffix: bool = False) -> None:
    """Write the bodies of framed records as Avro by route, schema id and batch.

    Keys are decoded as UTF-8 (invalid bytes become U+FFFD) before routing; bodies keep
    their bytes.  Everything else goes to the rejects with a reason: the key's, then
    ``null_payload``, then ``not_framed``.  Repeated deliveries count once.  Repeating a batch
    replaces its folders.
    """
    routed = with_route(blobs.withColumn("msg_key", decode_utf8(F.col("msg_key"))), keep_suffix=keep_suffix, payload="payload")
    framed = is_framed(F.col("payload"))
    split = routed.withColumns(
        {
            "reason": F.coalesce("reason", F.when(~framed, F.lit(NOT_FRAMED))),
            "batch_id": F.lit(batch_id).cast("bigint"),
        }
    )
    records = split.where(F.col("reason").isNull()).select(
        *MESSAGE_ID, "source_system", "table_name", "batch_id",
        schema_id(F.col("payload")).alias("schema_id"), body(F.col("payload")).alias("body"),
    )
    files.write_routed_avro(files.cluster_for_landing(records, within=["schema_id"]), root, FRAMED_PARTITIONS)
    # The reason needs no payload once it is known, so none is shuffled here.
    files.write_rejects(
        split.where(F.col("reason").isNotNull()).select(*MESSAGE_ID, "msg_key", "reason", "batch_id").distinct(), rejects_root
    )


def read_framed_records(spark: SparkSession, root: str) -> DataFrame:
    """Landed records with their route and schema id; none when nothing was landed."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], FRAMED_SCHEMA)
    return landed.read_avro(spark, root, FRAMED_SCHEMA)


def framed_record_landing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the framed records of the binary log and read them back."""
    work = fresh_dir(spark, "framed_record_landing")
    land_framed_records(tables.blob_messages(spark, base_dir), f"{work}/landing", f"{work}/rejects", 1)
    return read_framed_records(spark, f"{work}/landing").select("source_system", "table_name", "schema_id", *MESSAGE_ID, "body")
