"""Readers for the head-office tables, always with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ..session import use_utc
from .schemas import TABLES, conformed_names
from .staging import read_staged


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema, values unchanged."""
    use_utc(spark)
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def read_facts(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """The four fact tables: inv_pay, invoice, pay_out, action_log."""
    return read_tables(spark, data_dir, "inv_pay", "invoice", "pay_out", "action_log")


def read_fact_store(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One fact of the conformed fact store, with its declared columns.

    The store (written by the ingest job) holds each fact without copies,
    partitioned by store and business date; filters on either prune whole
    folders. Jobs given these facts can skip their own de-duplication.
    """
    use_utc(spark)
    names = conformed_names(name)
    stored = StructType([StructField(names.get(f.name, f.name), f.dataType)
                         for f in TABLES[name].fields])
    rows = read_staged(spark, f"{root.rstrip('/')}/{name}", stored)
    return rows.withColumnsRenamed({common: own for own, common in names.items()})


def read_store(spark: SparkSession, data_dir: str, store: str) -> DataFrame:
    """The tender lines of one store as its own source, tagged with the store.

    Stands for reading one store's till database: the filter reaches the
    Parquet scan, so only that store's row groups are read.
    """
    rows = read_table(spark, data_dir, "inv_pay").where(F.col("store") == F.lit(store))
    return rows.withColumn("store", F.lit(store))


def jdbc_column_types(name: str) -> str:
    """The declared column types of a table as a JDBC ``customSchema`` text."""
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in TABLES[name].fields)


def read_database_table(spark: SparkSession, url: str, name: str, properties: dict[str, str],
                        partition_column: str | None = None, lower: int | None = None,
                        upper: int | None = None, partitions: int = 1) -> DataFrame:
    """Read one head-office table from a database over JDBC with its declared types.

    ``partition_column`` (a numeric row id such as ``pay_id``) with its
    bounds splits the read into ``partitions`` range queries run in
    parallel, so a large table is not read by one task. Column types are
    fixed by the declared schema: text keys keep their leading zeros.
    """
    use_utc(spark)
    schema = TABLES[name]
    reader = spark.read.option("customSchema", jdbc_column_types(name))
    if partition_column is not None:
        return reader.jdbc(url, name, column=partition_column, lowerBound=lower,
                           upperBound=upper, numPartitions=partitions, properties=properties
                           ).select(*schema.fieldNames())
    return reader.jdbc(url, name, properties=properties).select(*schema.fieldNames())


def write_database_table(df: DataFrame, url: str, name: str, properties: dict[str, str],
                         mode: str = "append", batch_size: int = 10_000) -> None:
    """Write a staged result to a database table over JDBC in batched inserts."""
    (df.write.mode(mode).option("batchsize", batch_size)
     .jdbc(url, name, properties=properties))
