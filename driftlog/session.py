"""Session settings suited to landing large logs.

``recommended_conf`` returns Spark settings a job of this package runs well
with on a cluster; ``apply`` puts them on a session builder.  They are
suggestions, not requirements: every job also runs on Spark's defaults.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def recommended_conf(
    shuffle_partitions: int | None = None,
    target_partition_bytes: str = "256m",
    streaming_state_in_rocksdb: bool = True,
) -> dict[str, str]:
    """Settings for large inputs.

    * adaptive execution coalesces small shuffle partitions, splits skewed
      ones in joins and turns joins with a small side into broadcasts at run
      time;
    * scan splits and shuffle partitions aim at ``target_partition_bytes``;
    * the session time zone is UTC, the zone of landing stamps;
    * streaming state (seen message identities, running counts) lives in
      RocksDB, which keeps large state off the JVM heap.
    """
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": target_partition_bytes,
        "spark.sql.files.maxPartitionBytes": target_partition_bytes,
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if streaming_state_in_rocksdb:
        conf["spark.sql.streaming.stateStore.providerClass"] = ROCKSDB_PROVIDER
    return conf


def apply(builder: SparkSession.Builder, **kwargs) -> SparkSession.Builder:
    """Put ``recommended_conf(**kwargs)`` on a session builder."""
    for key, value in recommended_conf(**kwargs).items():
        builder = builder.config(key, value)
    return builder
