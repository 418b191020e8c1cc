"""Locations for job outputs that need a path of their own.

Jobs that land files, keep a ledger or checkpoint a stream take their paths as
arguments.  The runnable report jobs in ``driftlog.plans`` need fresh folders
for such outputs; they take them under the folder the cluster names in
``spark.checkpoint.dir``, which is shared by all executors.
"""

from __future__ import annotations

import tempfile
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    The folder comes from ``spark.checkpoint.dir`` (or a checkpoint folder set
    on the context).  Only a local-mode session without one gets a fresh
    folder of its own; on a cluster the setting is required, because a
    machine-local folder is not visible to the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
            )
        root = tempfile.mkdtemp(prefix="driftlog-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under the shared root for one run of ``name``."""
    return f"{shared_root(spark)}/driftlog/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through Hadoop's file system API (any scheme)."""
    jvm = spark.sparkContext._jvm
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(hadoop_conf).exists(jpath)


def create_dir(spark: SparkSession, path: str) -> None:
    """Create ``path`` and its parents through Hadoop's file system API."""
    jvm = spark.sparkContext._jvm
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(hadoop_conf).mkdirs(jpath)


def drop_dir(spark: SparkSession, path: str) -> None:
    """Delete a working folder that the caller made itself in the same run."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(jpath, True)


def is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a folder."""
    jvm = spark.sparkContext._jvm
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(hadoop_conf)
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def create_new_file(spark: SparkSession, path: str) -> bool:
    """Create an empty file unless it exists already; of several callers only one gets True.

    The store decides, so it must create files exclusively, as HDFS and local disks do.
    """
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    try:
        if fs.getScheme() == "file":
            empty = spark.sparkContext._gateway.new_array(jvm.java.nio.file.attribute.FileAttribute, 0)
            jvm.java.nio.file.Files.createFile(jvm.java.io.File(jpath.toUri().getPath()).toPath(), empty)
        else:
            fs.create(jpath, False).close()
    except Py4JJavaError as failure:
        if "AlreadyExists" in failure.java_exception.getClass().getName():
            return False
        raise
    return True


def read_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet rows that a job wrote under ``path``; none when it had nothing to write."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
