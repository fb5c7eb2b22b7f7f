"""Report requests: their drawers, status history, queue merge and metadata.

Requests name a drawer by store, a date as text (``yyyy-MM-dd`` or
``yyyy/MM/dd``) and a workstation. Their status lives in an append-only
event table; the queue's own status column is a snapshot that
``queue_status_upsert`` brings up to date from the events.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import K
from ..functions.text import print_stamp, report_name, request_date, shown_date
from ..sources.schemas import MONEY
from .summary import SUMMARY_COLUMNS

WAITING, RUNNING, COMPLETED = "waiting", "running", "completed"
CRLF = "\r\n"

# Time of the queue snapshot; a request printed without a stamp shows it.
SNAPSHOT_TIME = _dt.datetime(2026, 11, 30, 6, 0, 0, tzinfo=_dt.timezone.utc)


def requested_drawers(report_queue: DataFrame) -> DataFrame:
    """Requests with their drawer key; unreadable dates name no drawer."""
    return (report_queue.withColumn("day", request_date(F.col("dt")))
            .where(F.col("day").isNotNull()))


def normalize_dates(report_queue: DataFrame) -> DataFrame:
    day = request_date(F.col("dt"))
    return report_queue.select("id", day.alias("business_date"),
                               shown_date(day).alias("dt_shown"))


def report_names(report_queue: DataFrame) -> DataFrame:
    day = request_date(F.col("dt"))
    return report_queue.select("id", report_name(F.col("store"), day, F.col("ws"),
                                                 F.col("type")).alias("name"))


def report_times(report_queue: DataFrame, separator: str = "   at ") -> DataFrame:
    return report_queue.select(
        "id", print_stamp(F.col("print_at"), separator).alias("print_stamp"),
        F.date_format("submitted_at", "HH:mm:ss").alias("submit_time"))


def pending_requests(report_queue: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` oldest waiting requests, oldest first, ties by smaller id.

    ``orderBy().limit()`` plans as a per-partition top-n and a merge of at
    most ``n`` rows per partition, so no full sort happens.
    """
    order = [F.col("submitted_at").asc(), F.col("id").asc()]
    top = (report_queue.where(F.col("status") == WAITING)
           .orderBy(*order).limit(n))
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("pos"),
                      "id", "store", "dt", "ws", "type", "submitted_at")


def _events(queue_events: DataFrame) -> DataFrame:
    """Distinct events: copies agree in every column."""
    return queue_events.select("request_id", "seq", "ts", "status", "message").distinct()


def history_aggs() -> list[Column]:
    """Per-request aggregates over distinct events (see ``request_history``)."""
    msgs = F.collect_list(F.when(F.col("message").isNotNull(),
                                 F.struct(F.col("seq"), F.col("message"))))
    ordered = F.transform(F.array_sort(msgs), lambda x: x["message"])
    return [
        F.max_by("status", "seq").alias("status"),
        F.min(F.when(F.col("status") == RUNNING, F.col("ts"))).alias("run_at"),
        F.min(F.when(F.col("status") == COMPLETED, F.col("ts"))).alias("completed_at"),
        F.when(F.size(msgs) > 0, F.array_join(ordered, CRLF)).alias("log"),
        F.count(F.lit(1)).alias("events"),
    ]


def request_history(queue_events: DataFrame) -> DataFrame:
    """Latest status, first run and completion times and the joined log per request.

    One ``groupBy`` on the request id after removing delivery copies. A
    request's events are a handful of status changes and log lines, so the
    ordered message list stays small.
    """
    return (_events(queue_events).groupBy(F.col("request_id").alias("id"))
            .agg(*history_aggs()))


def queue_status_upsert(report_queue: DataFrame, queue_events: DataFrame) -> DataFrame:
    """The queue with status, times and log merged in from the events, by id.

    Requests without events keep their stored status; events of unknown ids
    add nothing (left join from the queue).
    """
    hist = request_history(queue_events).select(
        "id", F.col("status").alias("ev_status"), "run_at", "completed_at", "log")
    merged = report_queue.join(hist, "id", "left")
    return merged.select(
        "id", "store", "dt", "ws", "type",
        F.coalesce(F.col("ev_status"), F.col("status")).alias("status"),
        "submitted_at", "run_at", "completed_at", "log")


def attach_print_metadata(report_queue: DataFrame,
                          as_of: _dt.datetime = SNAPSHOT_TIME) -> DataFrame:
    """Who printed each requested drawer and when, from its latest request."""
    latest = F.max_by(F.struct("id", "print_by", "print_at"),
                      F.struct("submitted_at", "id")).alias("r")
    return (requested_drawers(report_queue)
            .groupBy("store", F.col("day").alias("dt"), "ws").agg(latest)
            .select("store", "dt", "ws", F.col("r.id").alias("request_id"),
                    F.col("r.print_by").alias("print_by"),
                    F.coalesce(F.col("r.print_at"), F.lit(as_of)).alias("print_at")))


def drawer_slice(inv_pay: DataFrame, report_queue: DataFrame) -> DataFrame:
    """Tender lines of requested drawers, once per stored row.

    A left-semi join never multiplies rows however many requests name a
    drawer; Spark broadcasts the request side when its statistics are small
    and shuffles both sides otherwise.
    """
    wanted = requested_drawers(report_queue).select(
        "store", F.col("day").alias("dt"), "ws")
    lines = inv_pay.select("store", F.col("pay_date").alias("dt"),
                           F.col("workstation_id").alias("ws"),
                           F.col("emp_num").alias("emp"), "method", "pay_amt",
                           "payment_discount")
    return lines.join(wanted, list(K), "left_semi")


def drawer_bounds(drawers: DataFrame) -> tuple[list, list]:
    """The stores and dates that ``drawers`` name.

    Both lists are bounded by the number of stores and of business days,
    whatever the number of drawers or requests.
    """
    row = drawers.agg(F.collect_set("store").alias("s"), F.collect_set("dt").alias("d")).first()
    return list(row["s"]), list(row["d"])


def restrict_to_drawers(fact: DataFrame, dt: str, ws: str, drawers: DataFrame,
                        bounds: tuple[list, list] | None = None) -> DataFrame:
    """Rows of ``fact`` whose drawer is in ``drawers`` (columns store, dt, ws).

    ``bounds`` (from ``drawer_bounds``) adds ``store IN (...)`` and
    ``dt IN (...)`` filters that reach the Parquet scan, so files and row
    groups of other stores and days are skipped (whole partitions when the
    facts are partitioned by store and date); the left-semi join then keeps
    exactly the named drawers.
    """
    if bounds is not None:
        stores, dates = bounds
        fact = fact.where(F.col("store").isin(stores) & F.col(dt).isin(dates))
    keys = drawers.select(F.col("store").alias("_s"), F.col("dt").alias("_d"),
                          F.col("ws").alias("_w"))
    cond = ((fact["store"] == keys["_s"]) & (fact[dt] == keys["_d"])
            & (fact[ws] == keys["_w"]))
    return fact.join(keys, cond, "left_semi")


_COUNTS = ("num_txn", "delete_count", "refund_count", "void_count", "discount_count")
_NO_DEFAULT = ("start_time", "first_emp", "avg_txn_amt")


def request_drawer_summaries(summary: DataFrame, report_queue: DataFrame) -> DataFrame:
    """The summary row of the drawer each waiting request names.

    Drawers without facts get zero sums and counts and NULL average, start
    time and first employee.
    """
    waiting = (requested_drawers(report_queue).where(F.col("status") == WAITING)
               .select(F.col("id").alias("request_id"), "store", F.col("day").alias("dt"), "ws"))
    joined = waiting.join(summary, list(K), "left")
    cols = []
    for c in SUMMARY_COLUMNS[3:]:
        if c in _NO_DEFAULT:
            cols.append(F.col(c))
        elif c in _COUNTS:
            cols.append(F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c))
        else:
            cols.append(F.coalesce(F.col(c), F.lit(0).cast(MONEY)).alias(c))
    return joined.select("request_id", *K, *cols)


def service_times(queue: DataFrame) -> DataFrame:
    """Per submission date, request counts by status and waiting and run seconds.

    ``queue`` is ``queue_status_upsert`` output. Percentiles are values that
    occur: the smallest one that the given share of values does not exceed.
    """
    def seconds(start: str, end: str) -> Column:
        return (F.unix_micros(end) - F.unix_micros(start)) / 1e6

    times = queue.select(F.to_date("submitted_at").alias("submitted_on"), "status",
                         seconds("submitted_at", "run_at").alias("wait"),
                         seconds("run_at", "completed_at").alias("run"))
    return times.groupBy("submitted_on").agg(
        F.count(F.lit(1)).alias("requests"),
        *[F.count(F.when(F.col("status") == s, 1)).alias(s) for s in (WAITING, RUNNING, COMPLETED)],
        *[F.expr(f"percentile_disc({p}) within group (order by {c})").alias(f"{c}_p{n}")
          for c in ("wait", "run") for p, n in ((0.5, 50), (0.95, 95))])
