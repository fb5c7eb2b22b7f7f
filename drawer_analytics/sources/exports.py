"""Writers and readers for report outputs: JSON documents, receipt text files
and tab-separated dumps.

Spark names output files itself, so "one file per drawer" is one folder per
drawer key (``store=.../dt=.../ws=...`` or ``name=...``) holding the single
file written by the one task that received the drawer's store-day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .. import K
from ..session import spread


def export_json(docs: DataFrame, path: str, keys: tuple[str, ...] = K) -> None:
    """One JSON document per drawer, NULL fields written out."""
    (spread(docs, *keys[:-1] or keys).write.mode("overwrite")
     .option("ignoreNullFields", "false")
     .partitionBy(*keys).json(path))


def import_json(spark: SparkSession, path: str, schema: StructType,
                keys: tuple[str, ...] = K) -> DataFrame:
    """Documents read back with their declared nested schema (keys included)."""
    return spark.read.schema(schema).json(path).select(*schema.fieldNames())


def export_text_files(bodies: DataFrame, path: str) -> None:
    """One text file per ``name``, holding ``text`` as is, in a folder per ``store`` and ``dt``."""
    (spread(bodies.select("store", "dt", "name", "text"), "store", "dt")
     .write.mode("overwrite").partitionBy("store", "dt", "name").text(path))


def import_text_files(spark: SparkSession, path: str) -> DataFrame:
    """``store, dt, name, text``: each file's whole content with its name."""
    return (spark.read.schema("text string, store string, dt date, name string")
            .text(path, wholetext=True).select("store", "dt", "name", "text"))


def export_delimited(df: DataFrame, path: str, sep: str = "\t") -> None:
    """Delimited text with one header line per file; values written as stored.

    Quoting is off and white space is kept, so text values appear exactly as
    stored; NULL is empty text; dates are ``yyyy-MM-dd`` and decimals keep
    their scale.
    """
    (df.write.mode("overwrite")
     .option("sep", sep).option("header", "true")
     .option("quote", "").option("escapeQuotes", "false")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("nullValue", "").option("emptyValue", "")
     .option("dateFormat", "yyyy-MM-dd")
     .csv(path))


def delimited_lines(spark: SparkSession, path: str, header: str) -> DataFrame:
    """Data lines of delimited files, header lines left out."""
    lines = spark.read.text(path).select(F.col("value").alias("line"))
    return lines.where(F.col("line") != F.lit(header))
