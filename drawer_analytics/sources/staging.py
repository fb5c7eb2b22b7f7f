"""Staged tables: Parquet folders partitioned by store and business date.

Staged tables are written with Spark's dynamic partition overwrite, so a
refresh replaces exactly the store-days present in the new rows and leaves
every other store-day as it was. Such a write cannot leave a store-day empty,
so one that the refresh covers but that no longer has rows is replaced by a
single row marked ``_emptied``, which ``read_staged`` leaves out. Reads always
use the declared schema, so partition values such as workstation ``01`` or
dates are never re-inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from ..session import spread

PARTITION_COLUMNS = ("store", "dt")
EMPTIED = "_emptied"


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_staged(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A staged table read with its schema, columns in the schema's order."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    marked = StructType([*schema.fields, StructField(EMPTIED, BooleanType())])
    return (spark.read.schema(marked).parquet(path).where(F.col(EMPTIED).isNull())
            .select(*schema.fieldNames()))


def write_fact_days(df: DataFrame, path: str) -> None:
    """As ``write_store_days`` for facts, of which a store-day can have very many rows.

    The ``rebalance`` hint shuffles by store and date and lets adaptive
    execution split a store-day that is too large for one task (one store
    can hold a large share of all rows). Small partitions are not merged:
    creating their files takes long however few bytes they hold.
    """
    conf, merging = df.sparkSession.conf, "spark.sql.adaptive.coalescePartitions.enabled"
    before = conf.get(merging, None)
    conf.set(merging, "false")
    try:
        _overwrite_store_days(df.hint("rebalance", *PARTITION_COLUMNS), path)
    finally:
        if before is None:
            conf.unset(merging)
        else:
            conf.set(merging, before)


def write_store_days(df: DataFrame, path: str) -> None:
    """Replace the store-days present in ``df``; keep every other store-day.

    For aggregates, of which a store-day has few rows; ``write_fact_days`` is for facts.
    """
    _overwrite_store_days(spread(df, *PARTITION_COLUMNS), path)


def _overwrite_store_days(df: DataFrame, path: str) -> None:
    # A new table has no store-days that would have to be replaced one by one.
    mode = "dynamic" if exists(df.sparkSession, path) else "static"
    (df.write.mode("overwrite")
     .option("partitionOverwriteMode", mode)
     .partitionBy(*PARTITION_COLUMNS)
     .parquet(path))


def overwrite_table(df: DataFrame, path: str) -> None:
    """Replace the whole staged table with ``df``."""
    (spread(df, *PARTITION_COLUMNS).write.mode("overwrite")
     .option("partitionOverwriteMode", "static")
     .partitionBy(*PARTITION_COLUMNS).parquet(path))


def append_rows(df: DataFrame, path: str) -> None:
    """Add rows to a staged table without touching what it holds."""
    (spread(df, *PARTITION_COLUMNS).write.mode("append")
     .partitionBy(*PARTITION_COLUMNS).parquet(path))


def same_store_day(a: DataFrame, b: DataFrame):
    """Join condition on store and date, NULL dates (store-level rows) matching."""
    return (a["store"] == b["store"]) & a["dt"].eqNullSafe(b["dt"])


def staged_days(spark: SparkSession, path: str, schema: StructType,
                days: DataFrame) -> DataFrame:
    """``days`` (``store, dt``) and those the table at ``path`` holds already."""
    if not exists(spark, path):
        return days
    return days.unionByName(read_staged(spark, path, schema).select(*PARTITION_COLUMNS)).distinct()


def replace_store_days(spark: SparkSession, df: DataFrame, path: str,
                       store_days: DataFrame) -> None:
    """Make the table at ``path`` hold exactly ``df`` for every store-day in
    ``store_days`` (columns ``store, dt``); other store-days keep their rows.

    One write replaces filled and emptied store-days together, however many
    there are.
    """
    if not exists(spark, path):
        write_store_days(df, path)
        return
    df = df.persist()
    try:
        covered = store_days.select(*PARTITION_COLUMNS).distinct()
        old = read_staged(spark, path, df.schema).select(*PARTITION_COLUMNS).distinct()
        fresh = df.select(*PARTITION_COLUMNS).distinct()
        emptied = (old.join(covered, same_store_day(old, covered), "left_semi")
                   .join(fresh, same_store_day(old, fresh), "left_anti")
                   .withColumn(EMPTIED, F.lit(True)))
        write_store_days(df.unionByName(emptied, allowMissingColumns=True), path)
    finally:
        df.unpersist()
