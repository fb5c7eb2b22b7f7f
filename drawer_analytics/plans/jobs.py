"""Named jobs: each takes a Spark session and a folder of head-office tables.

Every job reads the whole tables it needs with their declared schemas and
returns a DataFrame; nothing is collected. Jobs that write (staging,
exports, streams) write under the session's shared folder and return what
they wrote, read back.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import K
from ..functions import text
from ..operators import aggregates as agg
from ..operators import conform, pivots, rollups
from ..operators import nesting
from ..session import held, new_work_dir, spread, stored
from ..sources import exports, staging
from ..sources.tables import read_facts, read_table, read_tables
from . import (
    audit,
    chain,
    documents,
    quality,
    queue_table,
    receipts,
    refresh,
    requests,
    routing,
    summary,
)
from .profiles import GROSS, REGISTER


def _facts(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_facts(spark, data_dir)


# Staged aggregates ---------------------------------------------------------

def payments_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.payments_by_method(read_table(spark, data_dir, "inv_pay"))


def payouts_by_cashier(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.payouts_by_cashier(read_table(spark, data_dir, "pay_out"))


def sales_and_rounding(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.sales_and_rounding(read_table(spark, data_dir, "inv_pay"))


def invoice_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.invoice_stats(read_table(spark, data_dir, "invoice"))


def first_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.first_employee(read_table(spark, data_dir, "invoice"))


def actions_by_operator(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.actions_by_operator(read_table(spark, data_dir, "action_log"))


def coupon_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.coupon_totals(read_table(spark, data_dir, "inv_pay"))


def active_drawers(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.active_drawers(*_facts(spark, data_dir))


# Scans and projections -----------------------------------------------------

def source_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice")


def source_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tender lines of every store that has settings, tagged with that store.

    The per-store sources of the tills become one scan restricted by a
    left-semi join to the store list, so the plan does not grow with the
    number of stores.
    """
    inv_pay, system_parm = read_tables(spark, data_dir, "inv_pay", "system_parm")
    stores = system_parm.select("store").distinct()
    return inv_pay.join(stores, "store", "left_semi").select(*inv_pay.columns)


def business_day(spark: SparkSession, data_dir: str, day: str = "2026-11-14") -> DataFrame:
    return conform.business_day(read_table(spark, data_dir, "inv_pay"), day)


def drawer_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    inv_pay, queue = read_tables(spark, data_dir, "inv_pay", "report_queue")
    return requests.drawer_slice(inv_pay, queue)


def header_params(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform.header_params(read_table(spark, data_dir, "system_parm"))


def conform_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform.conform_facts(*_facts(spark, data_dir))


def decode_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform.decode_actions(read_table(spark, data_dir, "action_log"))


# Rollups, pivots and lines -------------------------------------------------

def tender_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.tender_rollup(read_table(spark, data_dir, "inv_pay"))


def payout_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.payout_rollup(read_table(spark, data_dir, "pay_out"))


def tenders_with_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.tenders_with_payouts(*read_tables(spark, data_dir, "inv_pay", "pay_out"))


def cashier_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.cashier_reconciliation(*read_tables(spark, data_dir, "inv_pay", "pay_out"))


def tender_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.tender_lines(*read_tables(spark, data_dir, "inv_pay", "pay_out"))


def payment_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.payment_sections(*read_tables(spark, data_dir, "inv_pay", "pay_out"))


def action_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.action_matrix(read_table(spark, data_dir, "action_log"))


def action_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.action_lines(read_table(spark, data_dir, "action_log"))


def store_header(spark: SparkSession, data_dir: str) -> DataFrame:
    return pivots.store_header(read_table(spark, data_dir, "system_parm"))


# Drawer measures -----------------------------------------------------------

def _measures(totals: DataFrame, *cols: str, profile=summary.STANDARD) -> DataFrame:
    return summary.measures(totals, profile).select(*K, *cols)


def _sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drawer totals without action sums; drawers with actions only are there too."""
    return agg.drawer_totals(*_facts(spark, data_dir), action_sums=False)


def tender_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    totals = agg.drawer_totals(read_table(spark, data_dir, "inv_pay"))
    return _measures(totals, "cash_amount", "debit_amount", "credit_amount",
                     "charge_amount", "total_payment")


def action_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    totals = agg.drawer_totals(None, action_log=read_table(spark, data_dir, "action_log"))
    return _measures(totals, *[f"{k}_{m}" for k, _ in agg.ACTION_KINDS
                               for m in ("count", "amount")])


def retail_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    totals = agg.drawer_totals(read_table(spark, data_dir, "inv_pay"))
    return _measures(totals, "retail_sales")


def signed_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    inv_pay, pay_out = read_tables(spark, data_dir, "inv_pay", "pay_out")
    return _measures(agg.drawer_totals(inv_pay, pay_out=pay_out), "payout", "rounding")


def default_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    totals = _sales_totals(spark, data_dir)
    zero = summary.zero
    return totals.select(*K, agg.money(zero("total")).alias("gross_sales"),
                         agg.money(zero("coupon")).alias("coupon"),
                         agg.money(zero("line_amt")).alias("payout"),
                         agg.money(zero("tax1")).alias("tax1"),
                         agg.money(zero("tax2")).alias("tax2"))


def net_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return _measures(_sales_totals(spark, data_dir), "net_sales")


def average_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    return _measures(_sales_totals(spark, data_dir), "avg_txn_amt")


def drawer_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return _measures(_sales_totals(spark, data_dir),
                     "cash_in_drawer", "total_in_drawer")


def drawer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.drawer_summary(*_facts(spark, data_dir))


def drawer_summary_register(spark: SparkSession, data_dir: str) -> DataFrame:
    measures = summary.drawer_summary(*_facts(spark, data_dir), profile=REGISTER)
    ctl = read_table(spark, data_dir, "control_totals")
    return (summary.with_control_totals(measures, ctl)
            .select(*K, "total_payment", "payout", "refund_amount", "ctl_net_sales",
                    "ctl_tax1", "ctl_tax2", "ctl_total_sales"))


def drawer_summary_gross(spark: SparkSession, data_dir: str) -> DataFrame:
    return (summary.measures(_sales_totals(spark, data_dir), GROSS)
            .select(*K, "payout", "retail_sales", "rounding", "net_sales", "avg_txn_amt",
                    "cash_in_drawer", "total_in_drawer"))


def drawer_net_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    inv_pay, invoice = read_tables(spark, data_dir, "inv_pay", "invoice")
    return summary.drawer_net_sales(inv_pay, invoice)


def assemble_drawer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drawer fragments side by side; absent fragments stay NULL.

    The single-shuffle drawer totals carry every fragment. A sum is NULL
    both when its fragment has no row and when the row's sum is NULL, so
    only the invoice count needs its own test.
    """
    totals = _sales_totals(spark, data_dir)
    return totals.select(
        *K,
        F.col("total").alias("gross_sales"),
        F.col("discount").alias("payment_discount"),
        "coupon",
        F.when(F.col("n_inv") > 0, F.col("n_inv")).alias("num_txn"),
        agg.hhmmss(F.col("first_time")).alias("start_time"),
        "tax1", "tax2", "first_emp",
    )


def attach_store_header(spark: SparkSession, data_dir: str) -> DataFrame:
    drawers = agg.active_drawers(*_facts(spark, data_dir)).select(*K)
    header = pivots.store_header(read_table(spark, data_dir, "system_parm"))
    return drawers.join(header, "store", "left").select(*K, *pivots.HEADER_NAMES)


def attach_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    drawers = agg.active_drawers(*_facts(spark, data_dir)).select(*K)
    return summary.with_control_totals(drawers, read_table(spark, data_dir, "control_totals"))


# Chain views ---------------------------------------------------------------

def store_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return chain.store_day_totals(summary.drawer_summary(*_facts(spark, data_dir)))


def cashier_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return chain.cashier_day_totals(*read_tables(spark, data_dir, "inv_pay", "pay_out"))


def control_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    return chain.control_variance(summary.measures(_sales_totals(spark, data_dir)),
                                  read_table(spark, data_dir, "control_totals"))


def top_refund_operators(spark: SparkSession, data_dir: str) -> DataFrame:
    return chain.top_refund_operators(read_table(spark, data_dir, "action_log"))


def drawer_cash_count_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    return chain.cash_count_variance(drawer_balance(spark, data_dir),
                                     read_table(spark, data_dir, "cash_counts"))


def hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return chain.hourly_sales(*read_tables(spark, data_dir, "inv_pay", "invoice"))


def incomplete_drawers(spark: SparkSession, data_dir: str, print_time=refresh.LAST_RUN) -> DataFrame:
    return quality.incomplete_drawers(*read_tables(spark, data_dir, "inv_pay", "invoice"),
                                      print_time)


# Audits --------------------------------------------------------------------

def cashier_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.cashier_exceptions(*read_tables(spark, data_dir, "invoice", "action_log"))


def refund_last_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.refund_last_sales(*read_tables(spark, data_dir, "inv_pay", "invoice", "action_log"))


def unreported_tills(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.unreported_tills(active_drawers(spark, data_dir))


def cashier_usual_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.usual_variance(*read_tables(spark, data_dir, "inv_pay", "pay_out"),
                                drawer_cash_count_variance(spark, data_dir))


def post_sales_journal(spark: SparkSession, data_dir: str, ledger: str | None = None) -> DataFrame:
    """Entries appended to the ledger for every load date it doesn't hold yet; returns the ledger.

    Run it once a load date is over: entries of a date in the ledger never change.
    """
    ledger = ledger or new_work_dir(spark, "ledger")
    entries = audit.journal_entries(*read_tables(spark, data_dir, "inv_pay", "invoice", "pay_out"))
    if staging.exists(spark, ledger):
        # One row per day of the ledger's life.
        posted = spark.read.schema(entries.schema).parquet(ledger).select("posted_on").distinct()
        entries = entries.join(F.broadcast(posted), "posted_on", "left_anti").select(entries.columns)
    entries.write.mode("append").parquet(ledger)
    return spark.read.schema(entries.schema).parquet(ledger)


# Text and dates ------------------------------------------------------------

def format_money(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "inv_pay").select("pay_id", "pay_amt").distinct()
    return lines.select("pay_id", text.format_money(F.col("pay_amt")).alias("pay_amt_text"))


def parse_money(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "system_parm").select(
        "store", "field_id", text.parse_money(F.col("field_value")).alias("value"))


def justified_lines(spark: SparkSession, data_dir: str, width: int = 50) -> DataFrame:
    return read_table(spark, data_dir, "system_parm").select(
        "store", "field_id",
        text.justified(F.col("field_id"), F.col("field_value"), width).alias("line"))


def report_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.report_times(read_table(spark, data_dir, "report_queue"))


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.normalize_dates(read_table(spark, data_dir, "report_queue"))


def report_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.report_names(read_table(spark, data_dir, "report_queue"))


# Requests ------------------------------------------------------------------

def request_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.request_history(read_table(spark, data_dir, "queue_events"))


def request_service_times(spark: SparkSession, data_dir: str) -> DataFrame:
    queue, events = read_tables(spark, data_dir, "report_queue", "queue_events")
    return requests.service_times(requests.queue_status_upsert(queue, events))


def pending_requests(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    return requests.pending_requests(read_table(spark, data_dir, "report_queue"), n)


def attach_print_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.attach_print_metadata(read_table(spark, data_dir, "report_queue"))


def request_drawer_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summaries of requested drawers only: facts are cut to those drawers first."""
    inv_pay, invoice, pay_out, action_log = _facts(spark, data_dir)
    queue = read_table(spark, data_dir, "report_queue")
    wanted = (requests.requested_drawers(queue).where(F.col("status") == requests.WAITING)
              .select("store", F.col("day").alias("dt"), "ws").distinct())
    bounds = requests.drawer_bounds(wanted)
    cut = requests.restrict_to_drawers
    measures = summary.drawer_summary(
        cut(inv_pay, "pay_date", "workstation_id", wanted, bounds),
        cut(invoice, "date_sent", "ship_dest", wanted, bounds),
        cut(pay_out, "pay_date", "wsid", wanted, bounds),
        cut(action_log, "act_date", "ws", wanted, bounds))
    return requests.request_drawer_summaries(measures, queue)


# Documents and nesting -----------------------------------------------------

def _documents(spark: SparkSession, data_dir: str, drawers: DataFrame | None = None,
               profile=summary.STANDARD) -> DataFrame:
    inv_pay, invoice, pay_out, action_log = _facts(spark, data_dir)
    if drawers is not None:
        bounds = requests.drawer_bounds(drawers)
        cut = requests.restrict_to_drawers
        inv_pay = cut(inv_pay, "pay_date", "workstation_id", drawers, bounds)
        invoice = cut(invoice, "date_sent", "ship_dest", drawers, bounds)
        pay_out = cut(pay_out, "pay_date", "wsid", drawers, bounds)
        action_log = cut(action_log, "act_date", "ws", drawers, bounds)
    system_parm = read_table(spark, data_dir, "system_parm")
    return documents.report_document(inv_pay, invoice, pay_out, action_log, system_parm, profile,
                                     drawers=drawers)


def report_document(spark: SparkSession, data_dir: str) -> DataFrame:
    return _documents(spark, data_dir)


def format_document(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.format_document(_documents(spark, data_dir))


def merge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standard document updated by the register profile's own measures
    and the till's control reading.

    The right document holds, per drawer, the three measures the register
    computes differently and a new ``control`` part; merged, those measures
    replace the standard ones, every other measure stays, and the control
    part is added (NULL where the till has no reading).
    """
    register = summary.measure_columns(REGISTER)
    own = F.struct(*(register[n].alias(n) for n in ("total_payment", "payout", "refund_amount")))
    # Both profiles' measures come from the same sums, so each fact is read once.
    parts = documents.drawer_parts(*_facts(spark, data_dir)).withColumn("_register", own)
    docs = documents.document_of(parts, read_table(spark, data_dir, "system_parm"),
                                 keep=("_register",))
    amounts = ("net_sales", "tax_1", "tax_2", "total_sales")
    control = (read_table(spark, data_dir, "control_totals")
               .where(F.coalesce(*amounts).isNotNull())
               .select(*K, F.struct(*amounts).alias("_control")))
    return documents.merge_sides(docs.join(control, list(K), "left").select(
        *K, F.struct("header", "measures", "payments", "operators").alias("left"),
        F.struct(F.col("_register").alias("measures"), F.col("_control").alias("control"))
        .alias("right")))


def nest_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each drawer's tender lines nested cashier, then method, then invoice.

    The leaf is the rest of the line; for an invoice paid twice in one
    method by one cashier, the line loaded last (then the higher line id)
    wins.
    """
    inv_pay = read_table(spark, data_dir, "inv_pay")
    return nesting.nest_by_keys(inv_pay, group=["store", "pay_date", "workstation_id"],
                                keys=["emp_num", "method", "invoice_no"],
                                order=["loaded_at", "pay_id"], name="tenders")


def nest_to_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each store's settings as a plain ``field_id -> field_value`` lookup."""
    parm = read_table(spark, data_dir, "system_parm")
    return nesting.nest_to_lookup(parm, group=["store"], keys=["field_id", "field_value"],
                                  name="settings")


# Receipts ------------------------------------------------------------------

def _printable(spark: SparkSession, data_dir: str, docs: DataFrame | None = None) -> DataFrame:
    """Documents (default: of all drawers) as receipts print them."""
    docs = documents.format_document(_documents(spark, data_dir) if docs is None else docs)
    meta = requests.attach_print_metadata(read_table(spark, data_dir, "report_queue"))
    return receipts.with_print_metadata(docs, meta, requests.SNAPSHOT_TIME)


def receipt_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return receipts.receipt_text(_printable(spark, data_dir))


def receipt_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    return receipts.receipt_xml(_printable(spark, data_dir))


def _receipt_files(spark: SparkSession, data_dir: str) -> DataFrame:
    bodies = receipts.receipt_body(_printable(spark, data_dir))
    name = text.report_name(F.col("store"), F.col("dt"), F.col("ws"), F.lit("Receipt"))
    return bodies.withColumn("name", name)


def receipt_export(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Receipt text files, one per drawer named ``<store>_<yyyy_MM_dd>_<ws>.txt``,
    in a folder per store and date; returns ``name, text`` read back from the files."""
    out = out or new_work_dir(spark, "receipts")
    exports.export_text_files(_receipt_files(spark, data_dir), out)
    return exports.import_text_files(spark, out).select("name", "text")


def store_day_receipts(spark: SparkSession, data_dir: str, out: str | None = None,
                       store: str | None = None, day: str | None = None) -> DataFrame:
    """Every workstation's receipt of each store-day, one folder per store-day.

    ``store`` and ``day`` (``yyyy-MM-dd``) restrict the run to one store
    and/or one business day; the filters reach the fact scans. Returns
    ``store, dt, ws, name, text`` read back from the written files.
    """
    out = out or new_work_dir(spark, "store-day-receipts")
    drawers = None
    if store is not None or day is not None:
        facts = agg.active_drawers(*_facts(spark, data_dir)).select(*K)
        if store is not None:
            facts = facts.where(F.col("store") == store)
        if day is not None:
            facts = facts.where(F.col("dt") == F.to_date(F.lit(day)))
        drawers = facts
    _write_store_day_receipts(spark, data_dir, _documents(spark, data_dir, drawers), out)
    schema = "text string, store string, dt date, ws string"
    back = spark.read.schema(schema).text(out, wholetext=True)
    return back.select("store", "dt", "ws",
                       text.report_name(F.col("store"), F.col("dt"), F.col("ws"),
                                        F.lit("Receipt")).alias("name"), "text")


def _write_store_day_receipts(spark: SparkSession, data_dir: str, docs: DataFrame, out: str) -> None:
    bodies = receipts.receipt_body(_printable(spark, data_dir, docs))
    (spread(bodies.select("store", "dt", "ws", "text"), "store", "dt")
     .write.mode("overwrite").partitionBy("store", "dt", "ws").text(out))


def report_json_export(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Formatted documents written as JSON, one per drawer; returns them read back."""
    out = out or new_work_dir(spark, "documents")
    docs = documents.format_document(_documents(spark, data_dir))
    exports.export_json(docs, out)
    return exports.import_json(spark, out, docs.schema)


def report_json_import(spark: SparkSession, data_dir: str, saved: str | None = None) -> DataFrame:
    """Saved JSON documents read with the declared document schema.

    With no folder given, the documents of ``data_dir`` are saved first.
    """
    schema = documents.format_document(_documents(spark, data_dir)).schema
    if saved is None:
        saved = new_work_dir(spark, "documents")
        exports.export_json(documents.format_document(_documents(spark, data_dir)), saved)
    return exports.import_json(spark, saved, schema)


def route_queue(spark: SparkSession, data_dir: str, queue: DataFrame,
                match_case: bool = False) -> DataFrame:
    """Outputs of the requests in ``queue`` from the tables of ``data_dir``.

    Only the drawers the requests name are documented: the facts are cut to
    them first. Drawers without facts print zeros.
    """
    wanted = stored(requests.requested_drawers(queue)
                    .select("store", F.col("day").alias("dt"), "ws").distinct(), "wanted-drawers")
    docs = documents.format_document(_documents(spark, data_dir, wanted))
    return routing.route(queue, docs, read_table(spark, data_dir, "store_layouts"), match_case)


def route_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's output, chosen by request type and store layout."""
    return route_queue(spark, data_dir, read_table(spark, data_dir, "report_queue"))


def routed_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``route_requests``, for types spelt exactly ``Receipt`` or ``Report``."""
    queue = read_table(spark, data_dir, "report_queue")
    return route_queue(spark, data_dir, queue, match_case=True).select(
        "request_id", *K, "format", "layout", "body")


# Staging and refresh -------------------------------------------------------

def ingest_pos_facts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or new_work_dir(spark, "facts")
    facts = dict(zip(("inv_pay", "invoice", "pay_out", "action_log"), _facts(spark, data_dir)))
    return refresh.ingest_facts(facts, root)


def refresh_store_day(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or new_work_dir(spark, "staging")
    system_parm = read_table(spark, data_dir, "system_parm")
    return refresh.refresh_store_days(spark, *_facts(spark, data_dir), system_parm, root)


def late_row_refresh(spark: SparkSession, data_dir: str, root: str | None = None,
                     since=refresh.LAST_RUN) -> DataFrame:
    """Store-days with rows loaded since ``since``; their staged tables are rebuilt."""
    root = root or new_work_dir(spark, "staging")
    facts = _facts(spark, data_dir)
    changed = stored(refresh.late_rows(*facts, since=since), "changed-store-days")
    system_parm = read_table(spark, data_dir, "system_parm")
    refresh.refresh_store_days(spark, *facts, system_parm, root, store_days=changed)
    return changed


def stage_replace(spark: SparkSession, data_dir: str, root: str | None = None,
                  loaded_before=_dt.datetime(2026, 11, 20, tzinfo=_dt.timezone.utc),
                  refresh_from=_dt.date(2026, 11, 15)) -> DataFrame:
    """Invoice statistics staged from rows loaded before ``loaded_before``, then
    every store-day from ``refresh_from`` on replaced by statistics over all rows."""
    path = (root or new_work_dir(spark, "staging")) + "/invoice_stats"
    invoice = read_table(spark, data_dir, "invoice")
    first = agg.invoice_stats(invoice.where(F.col("loaded_at") < F.lit(loaded_before)))
    staging.write_store_days(first, path)
    later = F.col("dt") >= F.lit(refresh_from)
    fresh = agg.invoice_stats(invoice.where(F.col("date_sent") >= F.lit(refresh_from)))
    old_days = staging.read_staged(spark, path, first.schema).where(later).select("store", "dt")
    covered = old_days.unionByName(fresh.select("store", "dt")).distinct()
    staging.replace_store_days(spark, fresh, path, covered)
    return staging.read_staged(spark, path, first.schema)


def stage_append(spark: SparkSession, data_dir: str, root: str | None = None,
                 cutoff=refresh.LAST_RUN) -> DataFrame:
    """Payments by method of rows loaded before ``cutoff`` (batch 1), then of rows
    loaded from it on (batch 2), appended to the same staged table."""
    path = (root or new_work_dir(spark, "staging")) + "/payments_by_method"
    inv_pay = read_table(spark, data_dir, "inv_pay")
    loaded = F.col("loaded_at")
    for batch, rows in ((1, inv_pay.where(loaded < F.lit(cutoff))),
                        (2, inv_pay.where(loaded >= F.lit(cutoff)))):
        staged = agg.payments_by_method(rows)
        staging.append_rows(staged.select(F.lit(batch).alias("batch"), *staged.columns), path)
    return staging.read_staged(spark, path, staged.select(
        F.lit(1).alias("batch"), *staged.columns).schema)


DELIMITED_COLUMNS = ("store", "dt", "ws", "emp", "method", "pay_amt")


def delimited_export(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Payments by method as tab-separated files; returns their data lines."""
    out = out or new_work_dir(spark, "delimited")
    df = agg.payments_by_method(read_table(spark, data_dir, "inv_pay")).select(*DELIMITED_COLUMNS)
    exports.export_delimited(df, out)
    return exports.delimited_lines(spark, out, "\t".join(DELIMITED_COLUMNS))


def queue_status_upsert(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The request queue, copied to a job-owned table, updated in place by id
    from the events; returns the table after the merge."""
    path = (root or new_work_dir(spark, "queue")) + "/report_queue"
    read_table(spark, data_dir, "report_queue").write.mode("overwrite").parquet(path)
    events = read_table(spark, data_dir, "queue_events")
    return queue_table.upsert_status(spark, path, events)


def report_queue_claims(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The waiting requests shared out among three workers, ten at a time; the
    job-owned copy of the queue then shows them as running."""
    root = root or new_work_dir(spark, "claims")
    path = f"{root}/report_queue"
    read_table(spark, data_dir, "report_queue").write.mode("overwrite").parquet(path)
    return queue_table.claim_waiting(spark, path, f"{root}/claims")


def requeue_stuck_requests(spark: SparkSession, data_dir: str, root: str | None = None,
                           now=requests.SNAPSHOT_TIME) -> DataFrame:
    """Requests that a failed worker left running; job-owned copies of queue and log show them waiting."""
    root = root or new_work_dir(spark, "requeue")
    for name in ("report_queue", "queue_events"):
        read_table(spark, data_dir, name).write.mode("overwrite").parquet(f"{root}/{name}")
    return queue_table.requeue_stuck(spark, f"{root}/report_queue", f"{root}/queue_events", now)


def reprint_outdated_reports(spark: SparkSession, data_dir: str, root: str | None = None,
                             now=requests.SNAPSHOT_TIME) -> DataFrame:
    """Drawers with rows loaded since their report printed, and the net sales then and now.

    A job-owned copy of the queue gets a new request for each. Facts are cut to the
    printed drawers before they are summed.
    """
    path = (root or new_work_dir(spark, "reprint")) + "/report_queue"
    queue, events = read_tables(spark, data_dir, "report_queue", "queue_events")
    queue.write.mode("overwrite").parquet(path)
    printed = stored(queue_table.last_prints(queue, events), "last-prints")
    outdated = stored(audit.outdated_prints(*_facts(spark, data_dir), printed), "outdated-reports")
    queue_table.queue_reprints(spark, path, outdated, now)
    return outdated.drop("type")


def close_store_days(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Close every store-day; a second run over the same ``root`` replaces the first.

    Under ``root`` it leaves the refreshed ``staged`` tables, a ``summary`` row
    and a receipt (``receipts``) per drawer, and the drawers still to be counted
    or read (``open_drawers``). Returns one row per store-day.
    """
    root = root or new_work_dir(spark, "close")
    refresh_store_day(spark, data_dir, f"{root}/staged")
    # The documents hold every measure, so summary and receipts share one pass over the facts.
    with held(_documents(spark, data_dir), "closed-drawers") as docs:
        summaries = docs.select(*K, "measures.*")
        summaries.write.mode("overwrite").parquet(f"{root}/summary")
        _write_store_day_receipts(spark, data_dir, docs, f"{root}/receipts")
    drawers = chain.closed_drawers(
        spark.read.schema(summaries.schema).parquet(f"{root}/summary"),
        *read_tables(spark, data_dir, "cash_counts", "control_totals"))
    (drawers.where(F.col("counted_amt").isNull() | ~F.col("has_reading"))
     .write.mode("overwrite").parquet(f"{root}/open_drawers"))
    return chain.store_day_close(drawers)


# Data quality --------------------------------------------------------------

def method_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.method_variants(read_table(spark, data_dir, "inv_pay"))


def load_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.load_delays(*_facts(spark, data_dir))


def payout_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.payout_reasons(read_table(spark, data_dir, "pay_out"))
