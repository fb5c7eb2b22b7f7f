"""Chain-level views built on the drawer summary and the cashier rollups.

Each view aggregates results that are already at drawer or cashier grain,
so the second ``groupBy`` moves a few rows per drawer, never fact rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import K
from ..operators.aggregates import CASH, COUPON, CREDIT, DEBIT, money
from ..operators.conform import actions, payouts, tenders
from ..sources.schemas import MONEY
from .summary import average

# Drawer measures a store-day adds up.
STORE_DAY_SUMS = (
    "num_txn", "total_payment", "cash_amount", "debit_amount", "credit_amount", "coupon",
    "payout", "rounding", "tax1", "tax2", "retail_sales", "net_sales", "refund_count",
    "refund_amount", "void_count", "void_amount",
)


def store_day_totals(summary: DataFrame) -> DataFrame:
    """Each store's business day totalled over its drawers."""
    sums = []
    for c in STORE_DAY_SUMS:
        total = F.sum(c)
        sums.append((money(total) if c not in ("num_txn", "refund_count", "void_count")
                     else total.cast("bigint")).alias(c))
    return (summary.groupBy("store", "dt")
            .agg(F.count(F.lit(1)).alias("drawers"), *sums)
            .withColumn("avg_txn_amt", average(F.col("retail_sales"), F.col("num_txn"))))


def cashier_day_totals(inv_pay: DataFrame, pay_out: DataFrame) -> DataFrame:
    """Per store, business day and cashier over every workstation used that day.

    Tenders and payouts are unioned, not joined; one aggregation gives the
    sums and the number of workstations, whose distinct count only sees a
    handful of workstation values per cashier-day.
    """
    m = F.col("method")
    pay = tenders(inv_pay).select(
        "store", "dt", "ws", "emp",
        F.when(m == CASH, F.col("pay_amt")).alias("cash"),
        F.when(m == DEBIT, F.col("pay_amt")).alias("debit"),
        F.when(m == CREDIT, F.col("pay_amt")).alias("credit"),
    )
    pout = payouts(pay_out).select("store", "dt", "ws", "emp", "line_amt")
    rows = pay.unionByName(pout, allowMissingColumns=True)
    zero = F.lit(0).cast(MONEY)
    out = rows.groupBy("store", "dt", "emp").agg(
        *[money(F.coalesce(F.sum(c), zero)).alias(c) for c in ("cash", "debit", "credit")],
        money(F.coalesce(F.sum("line_amt"), zero)).alias("payout"),
        F.count_distinct("ws").alias("workstations"),
    )
    net_cash = F.col("cash") - F.col("payout")
    return out.select(
        "store", "dt", "emp", "cash", "debit", "credit", "payout",
        money(net_cash).alias("net_cash"),
        money(net_cash + F.col("debit") + F.col("credit")).alias("total"),
        "workstations",
    )


def control_variance(summary: DataFrame, control_totals: DataFrame) -> DataFrame:
    """Computed net sales and taxes against the till's own reading, per drawer."""
    ctl = control_totals.select(
        *K,
        F.col("net_sales").alias("ctl_net_sales"), F.col("tax_1").alias("ctl_tax1"),
        F.col("tax_2").alias("ctl_tax2"), F.col("total_sales").alias("ctl_total_sales"),
    )
    both = summary.select(*K, "net_sales", "tax1", "tax2").join(ctl, list(K), "inner")
    return both.select(
        *K, "net_sales", "tax1", "tax2",
        "ctl_net_sales", "ctl_tax1", "ctl_tax2", "ctl_total_sales",
        money(F.col("net_sales") - F.col("ctl_net_sales")).alias("net_sales_diff"),
        money(F.col("tax1") - F.col("ctl_tax1")).alias("tax1_diff"),
        money(F.col("tax2") - F.col("ctl_tax2")).alias("tax2_diff"),
        money(F.col("net_sales") + F.col("tax1") + F.col("tax2")
              - F.col("ctl_total_sales")).alias("total_diff"),
    )


def top_refund_operators(action_log: DataFrame, n: int = 5) -> DataFrame:
    """Per store, the ``n`` operators who refunded the most over the period.

    Refunds are first summed per store and operator (map-side combined), so
    the ranking window only sees one row per operator, never action rows.
    """
    per_operator = (actions(action_log)
                    .where((F.col("action_code") == "2") & F.col("emp").isNotNull())
                    .groupBy("store", "emp")
                    .agg(F.count(F.lit(1)).alias("refund_count"),
                         money(-F.coalesce(F.sum("affected_amt"), F.lit(0))).alias("refund_total")))
    order = Window.partitionBy("store").orderBy(
        F.col("refund_total").desc(), F.col("refund_count").desc(), F.col("emp").asc())
    return (per_operator
            .withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= n)
            .select("store", "rank", "emp", "refund_count", "refund_total"))


def cash_count_variance(balance: DataFrame, cash_counts: DataFrame) -> DataFrame:
    """Per drawer, the cash last counted less the cash that should be there.

    ``balance`` holds ``cash_in_drawer`` per drawer. Counts without an amount
    are ignored; counted drawers without facts should hold nothing.
    """
    counted = F.when(F.col("counted_amt").isNotNull(), F.col("counted_at"))
    latest = cash_counts.groupBy(*K).agg(
        F.max_by(F.struct("counted_amt", "counted_by", "counted_at"), counted).alias("count"))
    return (balance.select(*K, "cash_in_drawer").join(latest, list(K), "full")
            .withColumn("cash_in_drawer", F.coalesce("cash_in_drawer", F.lit(0)).cast(MONEY))
            .select(*K, "cash_in_drawer", "count.counted_amt", "count.counted_by",
                    "count.counted_at",
                    (F.col("count.counted_amt") - F.col("cash_in_drawer")).cast(MONEY)
                    .alias("variance")))


def closed_drawers(summary: DataFrame, cash_counts: DataFrame,
                   control_totals: DataFrame) -> DataFrame:
    """Per drawer with facts or a cash count, its cash and sales against count and reading.

    ``summary`` should be a stored table, since it is read twice. ``has_reading``
    tells whether the till was read; readings of other drawers are ignored.
    """
    readings = control_totals.select(*K, F.lit(True).alias("has_reading"),
                                     F.col("net_sales").alias("_read"))
    return (cash_count_variance(summary, cash_counts)
            .join(summary.select(*K, "net_sales"), list(K), "left")
            .join(readings, list(K), "left")
            .withColumn("has_reading", F.coalesce("has_reading", F.lit(False)))
            .withColumn("net_sales_diff", money(F.col("net_sales") - F.col("_read")))
            .drop("_read"))


def store_day_close(drawers: DataFrame) -> DataFrame:
    """``closed_drawers`` added up per store-day, with those not counted or not read."""
    def total(c: str) -> Column:
        return money(F.coalesce(F.sum(c), F.lit(0))).alias(c)

    return drawers.groupBy("store", "dt").agg(
        F.count(F.lit(1)).alias("drawers"),
        F.count_if(F.col("counted_amt").isNull()).alias("uncounted"),
        F.count_if(~F.col("has_reading")).alias("unread"),
        *[total(c) for c in ("net_sales", "cash_in_drawer", "counted_amt")],
        total("variance").alias("cash_variance"), total("net_sales_diff"))


def hourly_sales(inv_pay: DataFrame, invoice: DataFrame) -> DataFrame:
    """Invoices, open tills and retail sales per store, business date and hour.

    Tender lines take the hour of their invoice, also where it was booked to
    another store or day; NULL when there is none.
    """
    hours = invoice.select("invoice_no", "store", F.col("date_sent").alias("dt"),
                           F.hour("invoice_time").alias("hour"), "ship_dest")
    rung = hours.groupBy("store", "dt", "hour").agg(
        F.count(F.lit(1)).alias("num_txn"), F.count_distinct("ship_dest").alias("tills"))
    retail = F.when(F.col("method").eqNullSafe(COUPON), F.lit(0)).otherwise(F.col("pay_amt"))
    paid = (inv_pay.select("pay_id", "invoice_no", "store", F.col("pay_date").alias("dt"),
                           retail.alias("amount")).distinct()
            .join(hours.select("invoice_no", "hour"), "invoice_no", "left")
            .groupBy("store", "dt", "hour").agg(F.sum("amount").alias("retail_sales")))
    both = rung.unionByName(paid, allowMissingColumns=True)
    return both.groupBy("store", "dt", "hour").agg(
        F.coalesce(F.sum("num_txn"), F.lit(0)).alias("num_txn"),
        F.coalesce(F.sum("tills"), F.lit(0)).alias("tills"),
        F.coalesce(F.sum("retail_sales"), F.lit(0)).cast(MONEY).alias("retail_sales"))
