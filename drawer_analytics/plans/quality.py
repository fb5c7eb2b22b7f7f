"""Data-quality views of the tills' facts that the reports depend on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import K
from ..operators.aggregates import CASH, COUPON, CREDIT, DEBIT, money
from ..operators.conform import tenders
from ..sources.schemas import MONEY, REPEATED_FACTS

CANONICAL_METHODS = (CASH, DEBIT, CREDIT, COUPON)


def method_variants(inv_pay: DataFrame) -> DataFrame:
    """Tender lines whose method is a canonical one typed with another case or
    blanks (``CASH``, ``cash ``), per store, day and canonical method.

    The reports match methods exactly, so these amounts count in the total
    payment but in no cash, debit, credit or coupon figure. ``spellings``
    lists the distinct spellings seen, sorted and joined by ``|``.
    """
    clean = F.initcap(F.trim(F.col("method")))
    lines = (tenders(inv_pay)
             .where(clean.isin(*CANONICAL_METHODS) & ~F.col("method").isin(*CANONICAL_METHODS))
             .withColumn("canonical", clean))
    return (lines.groupBy("store", "dt", "canonical")
            .agg(F.count(F.lit(1)).alias("lines"),
                 money(F.coalesce(F.sum("pay_amt"), F.lit(0))).alias("pay_amt"),
                 F.array_join(F.sort_array(F.collect_set("method")), "|").alias("spellings")))


def load_delays(inv_pay: DataFrame, invoice: DataFrame, pay_out: DataFrame,
                action_log: DataFrame) -> DataFrame:
    """Per store-day and fact, rows by how many days after the business date
    they reached the head office; shows how far back a refresh must reach."""
    parts = []
    for name, df, dt, row_id in (("inv_pay", inv_pay, "pay_date", "pay_id"),
                                 ("invoice", invoice, "date_sent", "invoice_no"),
                                 ("pay_out", pay_out, "pay_date", "payout_id"),
                                 ("action_log", action_log, "act_date", "log_id")):
        part = df.select(F.lit(name).alias("fact"), F.col(row_id).alias("row_id"), "store",
                               F.col(dt).alias("dt"),
                               F.datediff(F.to_date("loaded_at"), F.col(dt)).alias("delay_days"))
        parts.append(part.distinct() if name in REPEATED_FACTS else part)
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return (rows.groupBy("fact", "store", "dt", "delay_days")
            .agg(F.count(F.lit(1)).alias("rows")))


def payout_reasons(pay_out: DataFrame) -> DataFrame:
    """Cash paid out per store and reason, the reason compared without case
    or surrounding blanks (accents and dashes kept): vouchers, lines, total
    paid and the first and last business day it was used. A missing reason
    is a group of its own."""
    reason = F.lower(F.trim(F.col("reason")))
    return (pay_out.select("store", reason.alias("reason"), "voucher_no", "line_amt",
                           "pay_date")
            .groupBy("store", "reason")
            .agg(F.count_distinct("voucher_no").alias("vouchers"),
                 F.count(F.lit(1)).alias("lines"),
                 money(F.coalesce(F.sum("line_amt"), F.lit(0))).alias("paid_out"),
                 F.min("pay_date").alias("first_day"), F.max("pay_date").alias("last_day")))


def incomplete_drawers(inv_pay: DataFrame, invoice: DataFrame, print_time) -> DataFrame:
    """Drawers with invoices or tender lines whose counterpart has not arrived.

    Rows loaded before ``print_time`` have arrived. Both tables are reduced to
    one row per invoice number and drawer, which meet in one aggregation.
    """
    arrived = F.col("loaded_at") < F.lit(print_time)
    zero = F.lit(0).cast(MONEY)
    rung = invoice.where(arrived).select(
        "invoice_no", "store", F.col("date_sent").alias("dt"), F.col("ship_dest").alias("ws"),
        (F.coalesce("tax1", zero) + F.coalesce("tax2", zero)).alias("tax"))
    paid = inv_pay.where(arrived).select(
        "pay_id", "invoice_no", "store", F.col("pay_date").alias("dt"),
        F.col("workstation_id").alias("ws"), "pay_amt").distinct().drop("pay_id")
    matched = (rung.withColumn("rung", F.lit(1))
               .unionByName(paid.withColumn("paid", F.lit(1)), allowMissingColumns=True)
               .groupBy("invoice_no", *K).agg(
                   F.count("rung").alias("rung"), F.count("paid").alias("paid"),
                   F.sum("tax").alias("tax"), F.sum("pay_amt").alias("amount")))
    return (matched.where("rung = 0 or paid = 0").groupBy(*K).agg(
        F.sum("rung").alias("untendered"),
        F.coalesce(F.sum("tax"), zero).cast(MONEY).alias("untendered_tax"),
        F.sum("paid").alias("uninvoiced"),
        F.coalesce(F.sum("amount"), zero).cast(MONEY).alias("uninvoiced_amt")))
