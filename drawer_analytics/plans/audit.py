"""Views for auditing tills and staff: unusual actions, refunds, silent tills, cash differences."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import K
from ..operators.aggregates import ACTION_KINDS, drawer_totals, money
from ..operators.conform import actions, invoices
from ..sources.schemas import FACT_KEYS, FACT_TABLES, MONEY
from .summary import measures

STAFF = ("store", "emp")


def cashier_exceptions(invoice: DataFrame, action_log: DataFrame) -> DataFrame:
    """Per employee and action, how often it happened and how often the store's average expects.

    The store's actions are shared out among its employees by their invoices.
    Employees without a number are one employee.
    """
    code = F.col("action_code")
    rows = invoices(invoice).select(*STAFF, F.lit(1).alias("_txn")).unionByName(
        actions(action_log).select(
            *STAFF, *(F.when(code == c, F.lit(1)).alias(f"_{kind}") for kind, c in ACTION_KINDS),
            *(F.when(code == c, F.col("affected_amt")).alias(f"_{kind}_amt") for kind, c in ACTION_KINDS)),
        allowMissingColumns=True)
    counts = ["_txn", *(f"_{kind}" for kind, _ in ACTION_KINDS)]
    staff = rows.groupBy(*STAFF).agg(
        *(F.count(c).alias(c) for c in counts),
        *(F.coalesce(F.sum(f"_{kind}_amt"), F.lit(0)).alias(f"_{kind}_amt") for kind, _ in ACTION_KINDS))
    # One row per employee from here on.
    store = Window.partitionBy("store")
    staff = staff.withColumns({f"_all{c}": F.sum(c).over(store) for c in counts})
    lines = F.array(*(F.struct(
        F.lit(kind.title()).alias("action"), F.col(f"_{kind}").alias("action_count"),
        money(F.col(f"_{kind}_amt")).alias("action_amount"),
        F.try_divide((F.col("_txn") * F.col(f"_all_{kind}")).cast("double"), F.col("_all_txn"))
        .alias("expected")) for kind, _ in ACTION_KINDS))
    return staff.select(*STAFF, F.col("_txn").alias("num_txn"), F.explode(lines).alias("line")).select(
        *STAFF, "line.action", "num_txn", "line.action_count", "line.action_amount", "line.expected")


def refund_last_sales(inv_pay: DataFrame, invoice: DataFrame, action_log: DataFrame) -> DataFrame:
    """Each refund with the last sale of its till that day up to then, and whether one person did both.

    Sales are invoices paid with more than nothing. Sales and refunds of a drawer are
    put in one order, in which a refund looks back; a sale at the same moment counts.
    """
    paid = (inv_pay.select("pay_id", "invoice_no", "pay_amt").distinct()
            .groupBy("invoice_no").agg(F.sum("pay_amt").alias("paid")).where("paid > 0"))
    sales = (invoice.where(F.col("invoice_time").isNotNull()).join(paid, "invoice_no", "left_semi")
             .select("store", F.col("date_sent").alias("dt"), F.col("ship_dest").alias("ws"),
                     F.col("invoice_time").alias("at"),
                     F.struct("invoice_no", F.col("invoice_time").alias("sold_at"),
                              F.col("emp_num").alias("sold_by")).alias("sale")))
    refunds = actions(action_log, "act_time").where(F.col("action_code") == "2").select(
        *K, F.col("act_time").alias("at"), F.struct("log_id", "emp", "act_time", "affected_amt").alias("refund"))
    order = Window.partitionBy(*K).orderBy("at", F.col("refund").isNotNull(), "sale.invoice_no")
    rows = (sales.unionByName(refunds, allowMissingColumns=True)
            .withColumn("last", F.last("sale", ignorenulls=True).over(
                order.rowsBetween(Window.unboundedPreceding, 0)))
            .where(F.col("refund").isNotNull()))
    passed = F.unix_micros("refund.act_time") - F.unix_micros("last.sold_at")
    return rows.select(
        "refund.log_id", *K, "refund.emp", "refund.act_time", "refund.affected_amt",
        "last.invoice_no", "last.sold_at", "last.sold_by", (passed / 1e6).alias("seconds_since"),
        (F.col("refund.emp") == F.col("last.sold_by")).alias("same_emp"))


def unreported_tills(drawers: DataFrame) -> DataFrame:
    """Series of days on which a till sent nothing although its store traded.

    ``drawers`` holds ``store, dt, ws``. Days before a till's first report don't count.
    """
    drawers = drawers.select(*K).distinct()
    calendar = Window.partitionBy("store").orderBy("dt")
    whole = Window.partitionBy("store")
    days = (drawers.select("store", "dt").distinct()
            .withColumns({"n": F.row_number().over(calendar), "after": F.lead("dt").over(calendar),
                          "before": F.lag("dt").over(calendar)})
            .withColumns({"last_n": F.max("n").over(whole), "last_day": F.max("dt").over(whole)}))
    till = Window.partitionBy("store", "ws").orderBy("dt")
    again = F.lead(F.struct("n", "before")).over(till)
    gaps = (drawers.join(days, ["store", "dt"]).withColumn("again", again)
            .withColumn("days", F.coalesce("again.n", F.col("last_n") + 1) - F.col("n") - 1)
            .where("days > 0"))
    return gaps.select("store", "ws", F.col("after").alias("first_dt"),
                       F.coalesce("again.before", "last_day").alias("last_dt"),
                       F.col("days").cast("long").alias("days"), F.col("again").isNotNull().alias("resumed"))


def usual_variance(inv_pay: DataFrame, pay_out: DataFrame, counted: DataFrame) -> DataFrame:
    """How much cash each cashier usually leaves over (negative: short) in a drawer.

    ``counted`` holds a ``variance`` per drawer. Cashiers share drawers, so a store's
    values are fitted together: they minimise the squared rest of each counted drawer
    plus the square of each value. Spark adds up the store's equations, which have a row
    per pair of cashiers who shared a drawer; each store's are then solved in one task.
    """
    used = (inv_pay.select("store", F.col("pay_date").alias("dt"), F.col("workstation_id").alias("ws"),
                           F.col("emp_num").alias("emp"))
            .union(pay_out.select("store", "pay_date", "wsid", "cashier")).distinct())
    shifts = used.join(counted.where(F.col("variance").isNotNull()).select(*K, "variance"), list(K))
    # The cashiers of one drawer on one day are few.
    shared = shifts.groupBy(*K, "variance").agg(F.collect_list(F.struct("emp")).alias("cashiers"))
    pairs = (shared.select("store", "variance", F.explode("cashiers").alias("a"), "cashiers")
             .select("store", "variance", F.col("a.emp").alias("emp"), F.explode("cashiers").alias("b"))
             .groupBy("store", "emp", F.col("b.emp").alias("other"))
             .agg(F.count(F.lit(1)).alias("drawers"), F.sum("variance").cast("double").alias("total")))

    def solve(rows):
        import numpy as np
        import pandas as pd

        staff = rows[["emp"]].drop_duplicates()["emp"].tolist()
        place = {emp: i for i, emp in enumerate(staff)}
        a, b = rows["emp"].map(place.get), rows["other"].map(place.get)
        together = np.zeros((len(staff), len(staff)))
        together[a, b] = rows["drawers"]
        total = np.zeros(len(staff))
        alone = a == b
        total[a[alone]] = rows["total"][alone]
        values = np.linalg.solve(together + np.eye(len(staff)), total)
        return pd.DataFrame({"store": rows["store"].iloc[0], "emp": staff,
                             "drawers": together.diagonal().astype("int64"), "usual_variance": values})

    return pairs.groupBy("store").applyInPandas(
        solve, "store string, emp string, drawers long, usual_variance double")


def journal_entries(inv_pay: DataFrame, invoice: DataFrame, pay_out: DataFrame) -> DataFrame:
    """Account entries per store, business date and load date; debits are positive.

    ``net_sales`` takes what makes the entries of a store, date and load date add up to 0.
    """
    amount, method = F.col("pay_amt"), F.col("method")
    named = method.isin("Cash", "Debit", "Credit", "Coupon")
    posted = F.to_date("loaded_at").alias("posted_on")
    tenders = (inv_pay.select("pay_id", "store", F.col("pay_date").alias("dt"), posted, "method",
                              "pay_amt", "payment_discount").distinct()
               .select("store", "dt", "posted_on", F.when(method == "Cash", amount).alias("cash"),
                       F.when(method == "Debit", amount).alias("debit"),
                       F.when(method == "Credit", amount).alias("credit"),
                       F.when(F.coalesce(~named, F.lit(True)), amount).alias("other"),
                       (-F.col("payment_discount")).alias("rounding")))
    taxes = invoice.select("store", F.col("date_sent").alias("dt"), posted,
                           (-F.col("tax1")).alias("tax1"), (-F.col("tax2")).alias("tax2"))
    payouts = pay_out.select("store", F.col("pay_date").alias("dt"), posted,
                             (-F.col("line_amt")).alias("cash"), F.col("line_amt").alias("payout"))
    rows = (tenders.unionByName(taxes, allowMissingColumns=True)
            .unionByName(payouts, allowMissingColumns=True))
    accounts = ("cash", "payout", "debit", "credit", "other", "rounding", "tax1", "tax2")
    sums = rows.groupBy("store", "dt", "posted_on").agg(
        *(F.coalesce(F.sum(a), F.lit(0)).cast(MONEY).alias(a) for a in accounts))
    balance = -sum((F.col(a) for a in accounts), F.lit(0))
    entries = F.array(*(F.struct(F.lit(a).alias("account"), money(v).alias("amount"))
                        for a, v in (*((a, F.col(a)) for a in accounts), ("net_sales", balance))))
    return (sums.select("store", "dt", "posted_on", F.explode(entries).alias("entry"))
            .select("store", "dt", "posted_on", "entry.account", "entry.amount").where("amount <> 0"))


def outdated_prints(inv_pay: DataFrame, invoice: DataFrame, pay_out: DataFrame,
                    action_log: DataFrame, printed: DataFrame) -> DataFrame:
    """``printed`` drawers (``store, dt, ws, run_at``) with rows loaded at or after ``run_at``.

    Adds the number of such rows and the net sales as printed and as known now.
    """
    facts = dict(zip(FACT_TABLES, (inv_pay, invoice, pay_out, action_log)))
    since = printed.select(*K, "run_at")
    cut = {}
    for name, df in facts.items():
        _, day, ws, _ = FACT_KEYS[name]
        drawer = since.withColumnsRenamed({"dt": day, "ws": ws})
        cut[name] = df.distinct().join(drawer, ["store", day, ws])
    late = F.col("loaded_at") >= F.col("run_at")
    new = None
    for name, df in cut.items():
        _, day, ws, _ = FACT_KEYS[name]
        rows = df.where(late).select("store", F.col(day).alias("dt"), F.col(ws).alias("ws"))
        new = rows if new is None else new.unionByName(rows)
    new = new.groupBy(*K).agg(F.count(F.lit(1)).alias("new_rows"))

    def net_sales(rows: dict[str, DataFrame], name: str) -> DataFrame:
        totals = drawer_totals(rows["inv_pay"], rows["invoice"], deduplicated=True)
        return measures(totals).select(*K, F.col("net_sales").alias(name))

    before = net_sales({name: df.where(~late) for name, df in cut.items()}, "printed_net_sales")
    zero = F.lit(0).cast(MONEY)
    return (printed.join(new, list(K)).join(before, list(K), "left")
            .join(net_sales(cut, "net_sales"), list(K), "left")
            .select(*K, "request_id", "run_at", "new_rows",
                    F.coalesce("printed_net_sales", zero).alias("printed_net_sales"),
                    F.coalesce("net_sales", zero).alias("net_sales"), "type"))
