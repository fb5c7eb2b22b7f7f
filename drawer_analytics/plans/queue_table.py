"""The request queue as a table kept up to date from its event log.

Each merge writes a whole new copy of the queue beside the current one and
leaves the current one alone, so a merge that fails costs nothing. Two copies,
``<path>.a`` and ``<path>.b``, take turns; the current one is the finished one
with the higher merge number, which every row carries.

Every change reads the current copy and writes the next one, so a change that
starts while another is running fails instead of undoing it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import K
from ..session import held, locked, stored
from ..sources.schemas import REPORT_QUEUE
from ..sources.staging import exists
from .requests import COMPLETED, RUNNING, WAITING, queue_status_upsert, requested_drawers

MERGE = "_merge"
QUEUE_COLUMNS = ("id", "store", "dt", "ws", "type", "status", "submitted_at", "run_at",
                 "completed_at", "log")


def _copies(spark: SparkSession, path: str) -> tuple[str, str, int]:
    """The current copy's folder, the other one's and the current copy's merge number.

    ``path`` itself is current before any merge.
    """
    found = []
    for folder in (f"{path}.a", f"{path}.b"):
        row = (spark.read.schema(f"{MERGE} long").parquet(folder).first()
               if exists(spark, f"{folder}/_SUCCESS") else None)
        found.append((row[0] if row else 0, folder))
    (_, other), (number, current) = sorted(found)
    return (current, other, number) if number else (path, f"{path}.a", 0)


def read_queue(spark: SparkSession, path: str) -> DataFrame:
    """The queue as the last finished merge left it."""
    return spark.read.parquet(_copies(spark, path)[0]).drop(MERGE)


def replace_queue(spark: SparkSession, path: str, queue: DataFrame) -> None:
    """Make ``queue``, which may be read from the table itself, the current copy."""
    _, other, number = _copies(spark, path)
    queue.withColumn(MERGE, F.lit(number + 1).cast("long")).write.mode("overwrite").parquet(other)


def changes_queue(change: Callable) -> Callable:
    """Let ``change``, a function of a session and a queue's path, run alone on that queue."""
    @wraps(change)
    def alone(spark: SparkSession, path: str, *args, **kwargs):
        with locked(spark, path):
            return change(spark, path, *args, **kwargs)
    return alone


@changes_queue
def upsert_status(spark: SparkSession, path: str, queue_events: DataFrame) -> DataFrame:
    """Merge the events' latest status, times and log into the queue at ``path``.

    Unknown ids add nothing; merging the same events again gives the same table.
    """
    current = read_queue(spark, path)
    merged = queue_status_upsert(current.select(*REPORT_QUEUE.fieldNames()), queue_events)
    if "print_at" in current.columns:
        merged = merged.join(current.select("id", "print_at", "print_by"), "id", "left")
    replace_queue(spark, path, merged)
    return read_queue(spark, path).select(*QUEUE_COLUMNS)


@changes_queue
def claim_waiting(spark: SparkSession, path: str, claims_path: str, workers: int = 3,
                  per_claim: int = 10) -> DataFrame:
    """Deal the waiting requests of the queue at ``path`` out to workers, oldest first.

    Workers take turns; each turn claims the next ``per_claim`` requests. One call
    makes the claims of all workers, so no two share a request. The claims are written
    to ``claims_path`` and returned, and claimed requests become running. Requests
    are numbered in ranges of their order, so no task holds the whole queue.
    """
    queue = read_queue(spark, path)
    order = ("submitted_at", "id")
    ranges = (queue.where(F.col("status") == WAITING).repartitionByRange(*order)
              .select("id", "submitted_at", "store", "dt", "ws", "type",
                      F.spark_partition_id().alias("_range")))
    with held(ranges, "waiting-requests") as waiting:
        earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
        before = waiting.groupBy("_range").count().select(
            "_range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
        place = F.row_number().over(Window.partitionBy("_range").orderBy(*order)) - 1
        numbered = (waiting.join(before, "_range").withColumn("_place", place + F.col("_before"))
                    .withColumn("_turn", F.floor(F.col("_place") / per_claim)))
        numbered.select(
            "id", (F.col("_turn") + 1).alias("claim"),
            (F.col("_turn") % workers + 1).cast("int").alias("worker"),
            (F.col("_place") % per_claim + 1).cast("int").alias("pos"),
            "store", "dt", "ws", "type").write.mode("overwrite").parquet(claims_path)
    claims = spark.read.parquet(claims_path)
    claimed = claims.select("id", F.lit(RUNNING).alias("_status"))
    replace_queue(spark, path, queue.join(claimed, "id", "left")
                  .withColumn("status", F.coalesce("_status", "status")).select(queue.columns))
    return claims


@changes_queue
def requeue_stuck(spark: SparkSession, path: str, events_path: str, now: dt.datetime,
                  patience: int = 600) -> DataFrame:
    """Requests left running without a sign for ``patience`` seconds go back to waiting.

    A waiting event per request is added to the log at ``events_path``, so merging the
    log again keeps it waiting. Returns the requests with their last sign and message.
    """
    queue, events = read_queue(spark, path), spark.read.parquet(events_path)
    signs = events.groupBy(F.col("request_id").alias("id")).agg(
        F.max("ts").alias("_seen"), F.max("seq").alias("_seq"), F.max_by("status", "seq").alias("_status"),
        F.max_by("message", F.when(F.col("message").isNotNull(), F.col("seq"))).alias("last_message"))
    seen = F.coalesce("_seen", "submitted_at")
    waited = F.lit(now - dt.timedelta(seconds=patience))
    stuck = stored(
        queue.join(signs, "id", "left")
        .where((F.coalesce("_status", "status") == RUNNING) & (seen < waited))
        .select("id", "store", "dt", "ws", "type", seen.alias("last_seen"), "last_message", "_seq"),
        "stuck-requests")
    # The log first: should the queue's copy fail, merging the log still makes them wait.
    stuck.select(F.col("id").alias("request_id"),
                 (F.coalesce("_seq", F.lit(0)) + 1).cast("int").alias("seq"), F.lit(now).alias("ts"),
                 F.lit(WAITING).alias("status"), F.lit("put back after a failed run").alias("message"),
                 F.lit(now).alias("received_at")).write.mode("append").parquet(events_path)
    again = stuck.select("id", F.lit(WAITING).alias("_again"))
    replace_queue(spark, path, queue.join(again, "id", "left")
                  .withColumn("status", F.coalesce("_again", "status")).select(queue.columns))
    return stuck.drop("_seq")


def last_prints(queue: DataFrame, events: DataFrame) -> DataFrame:
    """``store, dt, ws, request_id, run_at, type`` of each drawer's last printed request."""
    printed = requested_drawers(queue_status_upsert(queue, events)).where(
        F.col("type").isin("Receipt", "Report") & (F.col("status") == COMPLETED)
        & F.col("run_at").isNotNull())
    last = F.max(F.struct("run_at", "id", "type")).alias("last")
    return (printed.groupBy("store", F.col("day").alias("dt"), "ws").agg(last)
            .select(*K, F.col("last.id").alias("request_id"), "last.run_at", "last.type"))


@changes_queue
def queue_reprints(spark: SparkSession, path: str, outdated: DataFrame, now: dt.datetime) -> None:
    """Add a waiting request of the same type for each drawer in ``outdated`` that has none."""
    queue = read_queue(spark, path)
    waiting = (requested_drawers(queue.where(F.col("status") == WAITING))
               .select("store", F.col("day").alias("dt"), "ws"))
    new = outdated.join(waiting, list(K), "left_anti")
    highest = queue.agg(F.max("id")).first()[0] or 0
    # Ids only have to be new and different; they may leave gaps.
    requests = new.select(
        (F.monotonically_increasing_id() + highest + 1).alias("id"), "store",
        F.date_format("dt", "yyyy-MM-dd").alias("dt"), "ws", "type", F.lit(WAITING).alias("status"),
        F.lit(now).alias("submitted_at"))
    replace_queue(spark, path, queue.unionByName(requests, allowMissingColumns=True))
