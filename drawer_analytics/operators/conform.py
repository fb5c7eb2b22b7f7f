"""Give the four fact tables the drawer shape and remove delivery copies.

Every fact is renamed to ``store, dt, ws, emp`` plus its own measures. Tender
lines and action rows are sometimes delivered twice, identical in every
column; equal row ids mark such copies, so ``distinct`` over the row id and
the columns a job needs removes them. ``distinct`` aggregates map-side
before its shuffle, so even a row copied many times reaches one reducer
only once per map task. Invoice and payout lines have unique ids and need
no such step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.schemas import FACT_KEYS, REPEATED_FACTS

# Operator action codes and their report names, as the tills store them.
ACTION_NAMES = {"1": "Delete", "2": "Refund", "3": "Void", "9": "Discount"}


def decode_action(code: Column) -> Column:
    """Delete, Refund, Void or Discount for codes exactly 1, 2, 3, 9; else NULL."""
    out = None
    for value, name in ACTION_NAMES.items():
        out = (F.when(code == value, F.lit(name)) if out is None
               else out.when(code == value, F.lit(name)))
    return out


def tenders(inv_pay: DataFrame, *extra: str, deduplicated: bool = False) -> DataFrame:
    """Distinct tender lines: pay_id, store, dt, ws, emp, method, pay_amt, payment_discount.

    ``deduplicated`` says the input holds no copies already (the conformed
    fact store), which saves the de-duplication shuffle.
    """
    rows = inv_pay.select(
        "pay_id", "store",
        F.col("pay_date").alias("dt"),
        F.col("workstation_id").alias("ws"),
        F.col("emp_num").alias("emp"),
        "method", "pay_amt", "payment_discount", *extra,
    )
    return rows if deduplicated else rows.distinct()


def invoices(invoice: DataFrame, *extra: str) -> DataFrame:
    """Invoices in drawer shape; invoice numbers are unique, so no copies."""
    return invoice.select(
        "invoice_no", "store",
        F.col("date_sent").alias("dt"),
        F.col("ship_dest").alias("ws"),
        F.col("emp_num").alias("emp"),
        "invoice_time", "tax1", "tax2", *extra,
    )


def payouts(pay_out: DataFrame, *extra: str) -> DataFrame:
    """Payout lines in drawer shape; payout ids are unique, so no copies."""
    return pay_out.select(
        "payout_id", "store",
        F.col("pay_date").alias("dt"),
        F.col("wsid").alias("ws"),
        F.col("cashier").alias("emp"),
        "line_amt", "pay_total", *extra,
    )


def actions(action_log: DataFrame, *extra: str, deduplicated: bool = False) -> DataFrame:
    """Distinct operator actions: log_id, store, dt, ws, emp, action_code, affected_amt."""
    rows = action_log.select(
        "log_id", "store",
        F.col("act_date").alias("dt"),
        "ws",
        F.col("operator_id").alias("emp"),
        F.col("action").alias("action_code"),
        "affected_amt", *extra,
    )
    return rows if deduplicated else rows.distinct()


def conform_facts(inv_pay: DataFrame, invoice: DataFrame, pay_out: DataFrame,
                  action_log: DataFrame) -> DataFrame:
    """All four facts as ``fact, row_id, store, dt, ws, emp``, copies once."""
    frames = {"inv_pay": inv_pay, "invoice": invoice, "pay_out": pay_out,
              "action_log": action_log}
    parts = []
    for name, df in frames.items():
        row_id, dt, ws, emp = FACT_KEYS[name]
        rows = df.select(
            F.lit(name).alias("fact"),
            F.col(row_id).alias("row_id"),
            "store",
            F.col(dt).alias("dt"),
            F.col(ws).alias("ws"),
            F.col(emp).alias("emp"),
        )
        parts.append(rows.distinct() if name in REPEATED_FACTS else rows)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def decode_actions(action_log: DataFrame) -> DataFrame:
    """One row per action line: ``log_id, action_code, action``."""
    return (action_log.select("log_id", F.col("action").alias("action_code")).distinct()
            .withColumn("action", decode_action(F.col("action_code"))))


def business_day(inv_pay: DataFrame, day: str) -> DataFrame:
    """Tender lines of one business date, as stored (late loads included)."""
    return inv_pay.where(F.col("pay_date") == F.to_date(F.lit(day)))


# The ten store settings printed in the receipt header.
HEADER_FIELDS = ("COMP_HOMEPAGE", "COMP_PHONE_AREA", "COMP_PHONE_NUM", "COMP_STREET",
                 "COMP_CITY", "COMP_PROV", "COMP_POS", "GST NUMBER", "COMP_TITLE",
                 "STANDARD_TC1")


def header_params(system_parm: DataFrame) -> DataFrame:
    """The receipt-header rows of the store settings, matched exactly."""
    return (system_parm.where(F.col("field_id").isin(*HEADER_FIELDS))
            .select("store", "field_id", "field_value"))
