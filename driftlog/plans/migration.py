"""Bring positions saved by older consumers into the ledger."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftlog.operators.offset_exchange import classify_docs, latest_valid_docs
from driftlog.operators.positions import COMMITTED
from driftlog.plans.ingest import append_ledger, read_ledger, utc_stamp

IMPORT_NOTE = "imported doc "


def migrate_documents(
    spark: SparkSession,
    docs: DataFrame,
    ledger_path: str,
    rejects_root: str,
    run_time: dt.datetime,
) -> DataFrame:
    """Append each legacy consumer's latest valid document per topic as committed ledger rows.

    Documents with a null consumer or invalid content are skipped; invalid
    ones are written with a reason to ``rejects_root``, partitioned by the
    run's stamp (a rerun with the same stamp replaces its own partition).  A document already
    imported for its consumer and topic is not imported again.  Each
    consumer's imports get that consumer's next ``commit_seq``.  Returns the
    rows appended.
    """
    stamp = utc_stamp(run_time)
    (
        classify_docs(docs).where(~F.col("valid"))
        .select("doc_id", "consumer", "topic", "fmt", "doc", "reason", F.lit(stamp).alias("batch_ts"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_ts")
        .parquet(rejects_root)
    )

    ledger = read_ledger(spark, ledger_path)
    done = ledger.where(F.col("note").startswith(IMPORT_NOTE)).select(
        "consumer", "topic",
        F.regexp_extract("note", r"imported doc (\d+)", 1).cast("bigint").alias("doc_id"),
    ).distinct()
    chosen = latest_valid_docs(docs).join(done, ["consumer", "topic", "doc_id"], "left_anti")
    next_seq = ledger.groupBy("consumer").agg((F.max("commit_seq") + 1).alias("_next"))
    rows = chosen.join(next_seq, "consumer", "left").select(
        "consumer",
        F.coalesce("_next", F.lit(1)).cast("bigint").alias("commit_seq"),
        F.lit(COMMITTED).alias("state"),
        "topic",
        "part_id",
        F.col("until_offset").alias("from_offset"),
        "until_offset",
        F.lit(utc_stamp(run_time)).alias("batch_ts"),
        F.concat(F.lit(IMPORT_NOTE), F.col("doc_id").cast("string")).alias("note"),
        F.lit(run_time).cast("timestamp").alias("recorded_at"),
    )
    rows = rows.cache()
    try:
        if rows.take(1):
            append_ledger(rows, ledger_path)
    finally:
        rows.unpersist()
    return read_ledger(spark, ledger_path).where(F.col("note").startswith(IMPORT_NOTE))
