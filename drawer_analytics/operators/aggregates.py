"""Staged aggregates of the tills' facts, and the shared drawer totals.

The staged tables (tenders per cashier and method, payouts per cashier,
sales and rounding, invoice statistics, first employee, actions per operator
and code, coupons) are each a single ``groupBy`` over the drawer key.

``drawer_totals`` computes every drawer-level sum the reports need: tender,
payout and action lines are projected to a common shape, unioned and
aggregated together, and invoices are summed apart, since the name of who
opened the drawer would make Spark sort. Both meet at one row per drawer, so
no amount can be multiplied by a join. Partial aggregation runs before each
shuffle, so a large store or drawer reaches its reducer as one row per map
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import K
from ..sources.schemas import MONEY
from .conform import actions, decode_action, invoices, payouts, tenders


def money(c: Column) -> Column:
    """Back to ``decimal(19,4)`` after sums and arithmetic widened it."""
    return c.cast(MONEY)


def hhmmss(c: Column) -> Column:
    """Time of day on a 24-hour clock, as the tills print it."""
    return F.date_format(c, "HH:mm:ss")


def payments_by_method(inv_pay: DataFrame) -> DataFrame:
    """Tender total per drawer, cashier and method; methods stay as typed."""
    return (tenders(inv_pay)
            .groupBy(*K, "emp", "method")
            .agg(money(F.sum("pay_amt")).alias("pay_amt")))


def payouts_by_cashier(pay_out: DataFrame) -> DataFrame:
    """Cash paid out per drawer and cashier, from payout line amounts."""
    return (payouts(pay_out)
            .groupBy(*K, "emp")
            .agg(money(F.sum("line_amt")).alias("payout")))


def tender_sums(inv_pay: DataFrame) -> DataFrame:
    """Amount and cash rounding per drawer, cashier and method.

    These few rows give the same sums per drawer as the tender lines do.
    """
    return (tenders(inv_pay).groupBy(*K, "emp", "method")
            .agg(money(F.sum("pay_amt")).alias("pay_amt"),
                 money(F.sum("payment_discount")).alias("payment_discount")))


def sales_and_rounding(inv_pay: DataFrame) -> DataFrame:
    """All tenders of a drawer, coupons included, and its cash rounding."""
    return drawer_sales(tenders(inv_pay))


def drawer_sales(lines: DataFrame) -> DataFrame:
    """``sales_and_rounding`` of distinct tender lines or of ``tender_sums``."""
    return (lines.groupBy(*K)
            .agg(money(F.sum("pay_amt")).alias("gross_sales"),
                 money(F.sum("payment_discount")).alias("payment_discount")))


def first_invoice(c_time: Column, c_emp: Column) -> Column:
    """Aggregate: the earliest timed invoice, smallest non-null employee on ties.

    ``min`` of a struct orders by time, then by whether the employee is
    NULL (false first), then by employee. Untimed invoices are left out.
    """
    return F.min(F.when(c_time.isNotNull(),
                        F.struct(c_time.alias("t"), c_emp.isNull().alias("n"),
                                 c_emp.alias("emp"))))


def invoice_stats(invoice: DataFrame) -> DataFrame:
    """Invoice count, earliest invoice time and the two tax totals per drawer."""
    return (invoices(invoice)
            .groupBy(*K)
            .agg(F.count(F.lit(1)).alias("num_txn"),
                 hhmmss(F.min("invoice_time")).alias("start_time"),
                 money(F.sum("tax1")).alias("tax1"),
                 money(F.sum("tax2")).alias("tax2")))


def invoice_totals(invoice: DataFrame) -> DataFrame:
    """Per drawer ``n_inv``, ``first_time``, ``first_emp``, ``tax1`` and ``tax2``, in one scan.

    Invoices are summed per cashier first, without sorting; the opener is then
    picked from those few rows.
    """
    per_cashier = invoices(invoice).groupBy(*K, "emp").agg(
        F.count(F.lit(1)).alias("n_inv"), F.min("invoice_time").alias("first_time"),
        F.sum("tax1").alias("tax1"), F.sum("tax2").alias("tax2"))
    return (per_cashier.groupBy(*K)
            .agg(F.sum("n_inv").alias("n_inv"),
                 first_invoice(F.col("first_time"), F.col("emp")).alias("f"),
                 money(F.sum("tax1")).alias("tax1"), money(F.sum("tax2")).alias("tax2"))
            .select(*K, "n_inv", F.col("f.t").alias("first_time"),
                    F.col("f.emp").alias("first_emp"), "tax1", "tax2"))


def first_employee(invoice: DataFrame) -> DataFrame:
    """Who rang each drawer's earliest invoice of its own day."""
    return opener(invoice_totals(invoice))


def opener(totals: DataFrame) -> DataFrame:
    """``first_employee`` from ``invoice_totals``; drawers without a timed invoice have none."""
    return totals.where(F.col("first_time").isNotNull()).select(*K, "first_time", "first_emp")


def actions_by_operator(action_log: DataFrame) -> DataFrame:
    """Count and amount per drawer, operator and raw action code, with its label."""
    return (actions(action_log)
            .groupBy(*K, "emp", "action_code")
            .agg(F.count(F.lit(1)).alias("affected_items"),
                 money(F.sum("affected_amt")).alias("affected_amt"))
            .select(*K, "emp", "action_code",
                    decode_action(F.col("action_code")).alias("action"),
                    "affected_items", "affected_amt"))


def coupon_totals(inv_pay: DataFrame) -> DataFrame:
    """Coupon tenders per drawer; drawers without coupons get no row."""
    return drawer_coupons(tenders(inv_pay))


def drawer_coupons(lines: DataFrame) -> DataFrame:
    """``coupon_totals`` of distinct tender lines or of ``tender_sums``."""
    return (lines.where(F.col("method") == "Coupon")
            .groupBy(*K)
            .agg(money(F.sum("pay_amt")).alias("coupon")))


def active_drawers(inv_pay: DataFrame, invoice: DataFrame, pay_out: DataFrame,
                   action_log: DataFrame) -> DataFrame:
    """Every drawer seen in any fact, with a flag per fact table."""
    flags = ("in_inv_pay", "in_invoice", "in_pay_out", "in_action_log")
    sources = (
        inv_pay.select("store", F.col("pay_date").alias("dt"), F.col("workstation_id").alias("ws")),
        invoice.select("store", F.col("date_sent").alias("dt"), F.col("ship_dest").alias("ws")),
        pay_out.select("store", F.col("pay_date").alias("dt"), F.col("wsid").alias("ws")),
        action_log.select("store", F.col("act_date").alias("dt"), "ws"),
    )
    parts = [src.select(*K, *[F.lit(f == flag).alias(f) for f in flags])
             for flag, src in zip(flags, sources)]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows.groupBy(*K).agg(*[F.max(f).alias(f) for f in flags])


# Methods the drawer counts by name; everything else only adds to totals.
CASH, DEBIT, CREDIT, COUPON = "Cash", "Debit", "Credit", "Coupon"
ACTION_KINDS = (("delete", "1"), ("refund", "2"), ("void", "3"), ("discount", "9"))


_TOTALS_INPUT = (
    [(c, "int") for c in ("is_pay", "is_pout", "is_act")]
    + [(c, "decimal(19,4)") for c in ("total", "cash", "debit", "credit", "coupon", "discount",
                                      "line_amt", "pay_total")]
    + [(f"{k}_one", "int") for k, _ in ACTION_KINDS]
    + [(f"{k}_amt", "decimal(19,4)") for k, _ in ACTION_KINDS]
)


def _amount_if(cond: Column, amount: str) -> Column:
    return F.when(cond, F.col(amount))


def drawer_totals(inv_pay: DataFrame | None, invoice: DataFrame | None = None,
                  pay_out: DataFrame | None = None,
                  action_log: DataFrame | None = None,
                  deduplicated: bool = False, action_sums: bool = True) -> DataFrame:
    """Every raw drawer sum, for every drawer seen in any fact given.

    Without ``action_sums`` the action log only names drawers: its rows are
    combined before the shuffle and need no de-duplication.

    Columns: the drawer key; ``n_pay, n_inv, n_pout, n_act`` row counts per
    fact; tender sums ``total, cash, debit, credit, coupon, discount``;
    payout sums ``line_amt, pay_total``; invoice ``tax1, tax2``, the earliest
    invoice time ``first_time`` and its employee ``first_emp``; per action kind
    ``<kind>_count`` and ``<kind>_amount``. Sums are NULL where the drawer
    has no (non-null) amount; callers choose the default.
    """
    m = F.col("method")
    code = F.col("action_code")
    parts = []
    if inv_pay is not None:
        parts.append(tenders(inv_pay, deduplicated=deduplicated).select(
            *K, F.lit(1).alias("is_pay"),
            F.col("pay_amt").alias("total"),
            _amount_if(m == CASH, "pay_amt").alias("cash"),
            _amount_if(m == DEBIT, "pay_amt").alias("debit"),
            _amount_if(m == CREDIT, "pay_amt").alias("credit"),
            _amount_if(m == COUPON, "pay_amt").alias("coupon"),
            F.col("payment_discount").alias("discount"),
        ))
    if pay_out is not None:
        parts.append(payouts(pay_out).select(*K, F.lit(1).alias("is_pout"),
                                             "line_amt", "pay_total"))
    if action_log is not None and not action_sums:
        parts.append(action_log.select("store", F.col("act_date").alias("dt"), "ws",
                                       F.lit(1).alias("is_act")))
    elif action_log is not None:
        parts.append(actions(action_log, deduplicated=deduplicated).select(
            *K, F.lit(1).alias("is_act"),
            *[F.when(code == c, F.lit(1)).alias(f"{kind}_one") for kind, c in ACTION_KINDS],
            *[_amount_if(code == c, "affected_amt").alias(f"{kind}_amt")
              for kind, c in ACTION_KINDS],
        ))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    present = set(rows.columns)
    missing = [F.lit(None).cast(kind).alias(name) for name, kind in _TOTALS_INPUT
               if name not in present]
    if missing:
        rows = rows.select("*", *missing)
    counts = ("n_pay", "n_pout", "n_act", *(f"{kind}_count" for kind, _ in ACTION_KINDS))
    totals = rows.groupBy(*K).agg(
        F.count("is_pay").alias("n_pay"),
        F.count("is_pout").alias("n_pout"),
        F.count("is_act").alias("n_act"),
        *[money(F.sum(c)).alias(c) for c in ("total", "cash", "debit", "credit", "coupon",
                                             "discount", "line_amt", "pay_total")],
        *[F.count(f"{kind}_one").alias(f"{kind}_count") for kind, _ in ACTION_KINDS],
        *[money(F.sum(f"{kind}_amt")).alias(f"{kind}_amount") for kind, _ in ACTION_KINDS],
    )
    if invoice is None:
        return totals.select(
            "*", F.lit(0).cast("bigint").alias("n_inv"),
            F.lit(None).cast("timestamp").alias("first_time"),
            F.lit(None).cast("string").alias("first_emp"),
            *[F.lit(None).cast(MONEY).alias(c) for c in ("tax1", "tax2")])
    # Both sides come out hash-partitioned on the drawer key.
    return totals.join(invoice_totals(invoice), list(K), "full").withColumns(
        {c: F.coalesce(c, F.lit(0).cast("bigint")) for c in (*counts, "n_inv")})


def merge_totals(parts: DataFrame) -> DataFrame:
    """One row per drawer from ``drawer_totals`` of different rows, as if computed from all of them."""
    counts = ("n_pay", "n_pout", "n_act", "n_inv", *(f"{kind}_count" for kind, _ in ACTION_KINDS))
    amounts = ("total", "cash", "debit", "credit", "coupon", "discount", "line_amt", "pay_total",
               "tax1", "tax2", *(f"{kind}_amount" for kind, _ in ACTION_KINDS))
    return parts.groupBy(*K).agg(
        *(F.sum(c).alias(c) for c in counts), *(money(F.sum(c)).alias(c) for c in amounts),
        first_invoice(F.col("first_time"), F.col("first_emp")).alias("_first"),
    ).withColumns({"first_time": F.col("_first.t"), "first_emp": F.col("_first.emp")}).drop("_first")
