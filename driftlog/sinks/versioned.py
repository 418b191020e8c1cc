"""A small table kept as numbered, immutable versions, updated by merge.

Each merge reads the newest complete version, folds the updates into it and
writes the result as the next version; readers always see a complete
version.  Rewriting is cheap because the table holds one row per key (for
positions: per consumer and partition), not per event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driftlog.operators.ledger import current_positions

POSITIONS_SCHEMA = (
    "consumer string, topic string, part_id int, position bigint, commit_seq bigint, recorded_at timestamp"
)
_PREFIX = "version="


def _versions(spark: SparkSession, table: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(table)
    fs = root.getFileSystem(conf)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith(_PREFIX) and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(int(name[len(_PREFIX):]))
    return sorted(found)


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """The newest complete version, or an empty table."""
    versions = _versions(spark, table)
    if not versions:
        return spark.createDataFrame([], POSITIONS_SCHEMA)
    return spark.read.schema(POSITIONS_SCHEMA).parquet(f"{table}/{_PREFIX}{versions[-1]:06d}")


def merge_into(spark: SparkSession, table: str, commits: DataFrame) -> int:
    """Upsert committed positions into the table; returns the new version number.

    Merging the same commits again yields the same rows.
    """
    versions = _versions(spark, table)
    nxt = (versions[-1] + 1) if versions else 1
    current = read_current(spark, table)
    merged = current_positions(current.unionByName(commits.select(*current.columns)))
    merged.write.mode("errorifexists").parquet(f"{table}/{_PREFIX}{nxt:06d}")
    return nxt
