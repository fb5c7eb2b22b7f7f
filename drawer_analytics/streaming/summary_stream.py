"""The drawer summary kept current while fact rows stream in.

The four fact folders are read as file streams with declared schemas and
unioned into one query. Each micro-batch sums its new rows per drawer; a drawer's
summary is worked out from these sums, put together, when it is read. So a late row
costs what any other row costs, whatever its store-day already holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..operators.aggregates import drawer_totals, merge_totals
from ..plans.summary import SUMMARY_COLUMNS, measures
from ..session import use_utc
from ..sources.schemas import FACT_KEYS, FACT_TABLES, TABLES
from .sink import MergedResult

ROW_KEYS = "fact string, store string, day date, row_id long"


def fact_stream(spark: SparkSession, landing: dict[str, str],
                max_files_per_trigger: int | None = None) -> DataFrame:
    """All four fact streams as one, tagged by ``fact``, ``day`` and ``row_id``."""
    use_utc(spark)
    parts = []
    for name in FACT_TABLES:
        reader = spark.readStream.schema(TABLES[name])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        row_id, day, *_ = FACT_KEYS[name]
        parts.append(reader.parquet(landing[name]).withColumns(
            {"fact": F.lit(name), "day": F.col(day), "row_id": F.col(row_id)}))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def _totals(rows: DataFrame) -> DataFrame:
    """Drawer sums of distinct rows of ``fact_stream``."""
    return drawer_totals(*(rows.where(F.col("fact") == name).select(*TABLES[name].fieldNames())
                           for name in FACT_TABLES), deduplicated=True)


def _summary(spark: SparkSession, root: str) -> MergedResult:
    sums = drawer_totals(*(spark.createDataFrame([], TABLES[n]) for n in FACT_TABLES)).schema
    return MergedResult(f"{root.rstrip('/')}/summary", StructType.fromDDL(ROW_KEYS), "day", sums,
                        _totals, merge_totals)


def start_summary_stream(spark: SparkSession, landing: dict[str, str], root: str,
                         max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Start the stream; sums and checkpoint live under ``root``."""
    writer = (fact_stream(spark, landing, max_files_per_trigger).writeStream
              .foreachBatch(_summary(spark, root))
              .option("checkpointLocation", f"{root.rstrip('/')}/_stream_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_summary(spark: SparkSession, root: str) -> DataFrame:
    """The drawer summary of all rows that the stream has taken in."""
    return measures(_summary(spark, root).read(spark)).select(*SUMMARY_COLUMNS)
