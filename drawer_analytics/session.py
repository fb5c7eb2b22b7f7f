"""Session settings the jobs rely on, and where jobs write their own tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Pin the session zone to UTC: the tills' timestamps carry no zone shift."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job-owned tables.

    Read from ``spark.checkpoint.dir``. Where the session names none, a
    folder under the SQL warehouse is used and registered as the checkpoint
    folder; that is allowed in local mode only, as executors of a cluster may
    not see the warehouse's default place.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        checkpoint = spark.sparkContext.getCheckpointDir()
        if checkpoint:
            # The context names the folder with a random child; use its parent.
            root = checkpoint.rsplit("/", 1)[0]
    if not root and not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set {_CHECKPOINT_KEY} to a folder that all executors share")
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_drawer_analytics"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt out for a write of one folder per ``keys``, rows of equal keys together.

    Creating files takes most of such a write, however small they are. With
    the number of tasks named, adaptive execution doesn't merge those with few
    bytes, which would leave thousands of files to one task.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(tasks, *keys)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once, as a table in the shared folder that stays there."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def held(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``df`` as a table in the shared folder, computed once and removed after the block.

    Used where a result is read several times or must not depend on files that
    are about to be replaced; it outlives lost executors.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder, files = _file(spark, path)
        files.delete(folder, True)


@contextmanager
def locked(spark: SparkSession, path: str) -> Iterator[None]:
    """Keep other jobs from changing the table at ``path`` during the block.

    A second job fails at once. The lock is a file ``<path>.lock`` that is only
    made where there is none, which HDFS does in one step; where a store does
    not, two jobs that start in the same instant may both pass. A job whose
    driver is killed leaves the file behind.
    """
    file, files = _file(spark, f"{path}.lock")
    try:
        files.create(file, False).close()
    except Py4JJavaError as error:
        if not files.exists(file):
            raise
        raise RuntimeError(f"another job is changing {path}; if none is running, "
                           f"delete {path}.lock") from error
    try:
        yield
    finally:
        files.delete(file, False)


def _file(spark: SparkSession, path: str) -> tuple:
    """A path as Hadoop names it, and its file system."""
    file = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return file, file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
