"""The drawer summary: every scalar reconciliation measure, one row per drawer.

Built on ``drawer_totals`` (one shuffle on the drawer key) followed by one
projection, whatever the profile. Chain views (store-day totals, control
variance, per-request summaries) reuse it rather than re-reading facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import K
from ..operators.aggregates import (
    ACTION_KINDS,
    drawer_totals,
    hhmmss,
    money,
)
from ..sources.schemas import MONEY
from .profiles import STANDARD, Profile

SUMMARY_COLUMNS = (
    "store", "dt", "ws", "num_txn", "start_time", "first_emp",
    "cash_amount", "debit_amount", "credit_amount", "charge_amount", "total_payment",
    "payout", "coupon", "retail_sales", "rounding", "tax1", "tax2", "net_sales",
    "avg_txn_amt", "cash_in_drawer", "total_in_drawer",
    "delete_count", "delete_amount", "refund_count", "refund_amount",
    "void_count", "void_amount", "discount_count", "discount_amount",
)


def zero(c: str | Column) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c, F.lit(0).cast(MONEY))


def average(amount: Column, count: Column) -> Column:
    """Amount per count, half away from zero to cents; NULL for a zero count."""
    return money(F.round(F.try_divide(amount, count), 2))


def measures(totals: DataFrame, profile: Profile = STANDARD,
             keep: tuple[str, ...] = ()) -> DataFrame:
    """Apply a profile's rules to ``drawer_totals``; one row per drawer.

    ``keep`` names further columns of ``totals`` to carry along.
    """
    return totals.select(*K, *keep, *[c.alias(n) for n, c in measure_columns(profile).items()])


def measure_columns(profile: Profile) -> dict[str, Column]:
    """Every measure by name, as a profile computes it from the columns of ``drawer_totals``."""
    cash, debit, credit = zero("cash"), zero("debit"), zero("credit")
    all_paid = zero("total")
    coupon = zero("coupon")
    stored_payout = zero(profile.payout_column)
    rounding = -zero("discount") if profile.negate_rounding else zero("discount")
    if profile.total_payment_methods is None:
        total_payment = all_paid
    else:
        parts = {"Cash": cash, "Debit": debit, "Credit": credit}
        total_payment = sum((parts[m] for m in profile.total_payment_methods), F.lit(0))
    retail = all_paid - coupon if profile.subtract_coupons else all_paid
    tax1, tax2 = zero("tax1"), zero("tax2")
    cash_in_drawer = cash - stored_payout
    refund = zero("refund_amount")
    cols = {
        "num_txn": F.col("n_inv"),
        "start_time": hhmmss(F.col("first_time")),
        "first_emp": F.col("first_emp"),
        "cash_amount": money(cash),
        "debit_amount": money(debit),
        "credit_amount": money(credit),
        "charge_amount": F.lit(0).cast(MONEY),
        "total_payment": money(total_payment),
        "payout": money(stored_payout * F.lit(profile.payout_sign)),
        "coupon": money(coupon),
        "retail_sales": money(retail),
        "rounding": money(rounding),
        "tax1": money(tax1),
        "tax2": money(tax2),
        "net_sales": money(retail + rounding - tax1 - tax2),
        "avg_txn_amt": average(retail, F.col("n_inv")),
        "cash_in_drawer": money(cash_in_drawer),
        "total_in_drawer": money(cash_in_drawer + debit + credit),
    }
    for kind, _ in ACTION_KINDS:
        cols[f"{kind}_count"] = F.col(f"{kind}_count")
        amount = refund if kind == "refund" and profile.negate_refund_total else None
        cols[f"{kind}_amount"] = money(-amount if amount is not None else zero(f"{kind}_amount"))
    return cols


def drawer_summary(inv_pay: DataFrame, invoice: DataFrame, pay_out: DataFrame,
                   action_log: DataFrame, profile: Profile = STANDARD,
                   deduplicated: bool = False) -> DataFrame:
    """One flat row per drawer seen in any fact, under ``profile``.

    ``deduplicated`` is for facts read from the conformed fact store, which
    holds no copies: the de-duplication shuffle is then skipped.
    """
    return measures(drawer_totals(inv_pay, invoice, pay_out, action_log,
                                  deduplicated=deduplicated), profile)


def with_control_totals(summary: DataFrame, control_totals: DataFrame) -> DataFrame:
    """The till's own reading beside each drawer, unchanged; readings of
    drawers without facts are dropped."""
    ctl = control_totals.select(
        *K,
        F.col("net_sales").alias("ctl_net_sales"),
        F.col("tax_1").alias("ctl_tax1"),
        F.col("tax_2").alias("ctl_tax2"),
        F.col("total_sales").alias("ctl_total_sales"),
    )
    return summary.join(ctl, list(K), "left")


def drawer_net_sales(inv_pay: DataFrame, invoice: DataFrame) -> DataFrame:
    """Net sales of each drawer that took any payment; payouts do not count."""
    totals = drawer_totals(inv_pay, invoice).where(F.col("n_pay") > 0)
    return measures(totals).select(*K, "retail_sales", "rounding", "tax1", "tax2", "net_sales")
