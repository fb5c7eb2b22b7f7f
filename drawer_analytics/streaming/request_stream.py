"""Report requests answered as they are queued.

The queue is read as a file stream; each micro-batch takes its waiting
requests, documents only the drawers they name from the fact tables as
they are at that moment, routes each request to its output and adds the
outputs. A batch run again rewrites its own rows; the latest output of a request
counts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..plans.requests import WAITING
from ..session import use_utc
from ..sources.schemas import REPORT_QUEUE
from .sink import BATCH, BatchTable

Router = Callable[[DataFrame], DataFrame]


def _latest(outputs: DataFrame) -> DataFrame:
    """Each request's output of its latest batch."""
    latest = F.max_by(F.struct(*outputs.columns), BATCH).alias("output")
    return outputs.groupBy("request_id").agg(latest).select("output.*")


def _outputs(root: str, schema: StructType) -> BatchTable:
    return BatchTable(f"{root.rstrip('/')}/outputs", schema, _latest)


def start_request_stream(spark: SparkSession, landing: str, root: str, router: Router,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """``router`` maps a static DataFrame of queue rows to routed outputs with
    a ``request_id`` column (``plans.jobs.route_queue`` binds it to a table
    folder)."""
    use_utc(spark)
    reader = spark.readStream.schema(REPORT_QUEUE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    waiting = reader.parquet(landing).where(F.col("status") == WAITING)
    outputs = _outputs(root, router(spark.createDataFrame([], REPORT_QUEUE)).schema)

    def answer(batch: DataFrame, batch_id: int) -> None:
        outputs.append(router(batch), batch_id)

    return (waiting.writeStream.foreachBatch(answer)
            .option("checkpointLocation", f"{root.rstrip('/')}/_stream_checkpoint")
            .trigger(availableNow=True).start())


def read_outputs(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    return _latest(_outputs(root, schema).read(spark)).select(*schema.fieldNames())
