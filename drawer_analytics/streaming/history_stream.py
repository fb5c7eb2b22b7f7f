"""Each request's status history kept current while events stream in late and out of order.

Each micro-batch adds what its new events say about their requests: the latest
status, the first run and completion, and the log lines. A request's history is put
together from these parts when it is read, so an event costs the same however long
the history is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..plans.requests import COMPLETED, CRLF, RUNNING
from ..session import use_utc
from ..sources.schemas import QUEUE_EVENTS
from .sink import MergedResult

EVENT_COLUMNS = ("request_id", "seq", "ts", "status", "message")
EVENT_KEYS = "request_id long, seq int"
PARTS = ("id long, latest struct<seq: int, status: string>, run_at timestamp, completed_at timestamp,"
         " lines array<struct<seq: int, message: string>>, events long")


def _merge(parts: DataFrame) -> DataFrame:
    return parts.groupBy("id").agg(
        F.max("latest").alias("latest"), F.min("run_at").alias("run_at"),
        F.min("completed_at").alias("completed_at"),
        F.flatten(F.collect_list("lines")).alias("lines"), F.sum("events").alias("events"))


def _parts(events: DataFrame) -> DataFrame:
    def when(status: str):
        return F.when(F.col("status") == status, F.col("ts"))

    line = F.when(F.col("message").isNotNull(), F.array(F.struct("seq", "message")))
    return _merge(events.select(
        F.col("request_id").alias("id"), F.struct("seq", "status").alias("latest"),
        when(RUNNING).alias("run_at"), when(COMPLETED).alias("completed_at"),
        line.alias("lines"), F.lit(1).alias("events")))


def _history(root: str) -> MergedResult:
    return MergedResult(f"{root.rstrip('/')}/history", StructType.fromDDL(EVENT_KEYS), "request_id",
                        StructType.fromDDL(PARTS), _parts, _merge)


def start_history_stream(spark: SparkSession, landing: str, root: str,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream (available-now); parts and checkpoint under ``root``."""
    use_utc(spark)
    reader = spark.readStream.schema(QUEUE_EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (reader.parquet(landing).select(*EVENT_COLUMNS).writeStream
            .foreachBatch(_history(root))
            .option("checkpointLocation", f"{root.rstrip('/')}/_stream_checkpoint")
            .trigger(availableNow=True).start())


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """``plans.requests.request_history`` of all events that the stream has taken in."""
    log = F.array_join(F.transform(F.array_sort("lines"), lambda line: line["message"]), CRLF)
    return _history(root).read(spark).select(
        "id", F.col("latest.status").alias("status"), "run_at", "completed_at",
        F.when(F.size("lines") > 0, log).alias("log"), "events")
