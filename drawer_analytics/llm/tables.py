"""Reading the input tables and keeping intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from drawer_analytics.session import new_work_dir

BLANKS = r"\x20\x09-\x0D"
"""The white space that separates words, as the inside of a character class."""
WORD = f"[^{BLANKS}]+"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps then start from files that every executor reaches, and Spark
    plans their joins by the real size of the table.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
