"""Cashier- and operator-level rollups: tender sections, payouts, actions.

A drawer's payment report has one section per cashier (anyone with a tender
line or a payout line in it, a NULL employee number being a cashier of its
own) plus an all-cashiers section. ``cashier_totals`` aggregates tenders and
payouts together per ``(drawer, cashier)``, unioned rather than joined, so a
cashier who only paid out still gets a row and nothing is multiplied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import K
from ..plans.profiles import STANDARD, Profile
from ..sources.schemas import MONEY
from .aggregates import ACTION_KINDS, CASH, CREDIT, DEBIT, money
from .conform import actions, payouts, tenders


def _zero(c: Column) -> Column:
    return F.coalesce(c, F.lit(0).cast(MONEY))


def tender_rollup(inv_pay: DataFrame) -> DataFrame:
    """Each method's total per cashier and for all cashiers of the drawer."""
    return (tenders(inv_pay)
            .groupingSets([[*K, "emp", "method"], [*K, "method"]], *K, "emp", "method")
            .agg(money(F.sum("pay_amt")).alias("pay_amt"),
                 (F.grouping("emp") == 1).alias("is_total"))
            .select(*K, "is_total", "emp", "method", "pay_amt"))


def payout_rollup(pay_out: DataFrame) -> DataFrame:
    """Minus the payout per cashier and for all cashiers of the drawer."""
    return (payouts(pay_out)
            .groupingSets([[*K, "emp"], list(K)], *K, "emp")
            .agg(money(-F.sum("line_amt")).alias("payout"),
                 (F.grouping("emp") == 1).alias("is_total"))
            .select(*K, "is_total", "emp", "payout"))


def _cashier_rows(inv_pay: DataFrame, pay_out: DataFrame) -> DataFrame:
    m = F.col("method")
    pay = tenders(inv_pay).select(
        *K, "emp", F.lit(1).alias("is_pay"),
        F.when(m == CASH, F.col("pay_amt")).alias("cash"),
        F.when(m == DEBIT, F.col("pay_amt")).alias("debit"),
        F.when(m == CREDIT, F.col("pay_amt")).alias("credit"),
        F.when(m == DEBIT, F.lit(1)).alias("is_debit"),
        F.when(m == CREDIT, F.lit(1)).alias("is_credit"),
    )
    pout = payouts(pay_out).select(*K, "emp", F.lit(1).alias("is_pout"), "line_amt")
    return pay.unionByName(pout, allowMissingColumns=True)


def _cashier_aggs() -> list[Column]:
    return [
        money(_zero(F.sum("cash"))).alias("cash"),
        money(_zero(F.sum("debit"))).alias("debit"),
        money(_zero(F.sum("credit"))).alias("credit"),
        money(_zero(F.sum("line_amt"))).alias("payout"),
        (F.count("is_pay") > 0).alias("has_payments"),
        (F.count("is_pout") > 0).alias("has_payout"),
        (F.count("is_debit") > 0).alias("has_debit"),
        (F.count("is_credit") > 0).alias("has_credit"),
    ]


def tenders_with_payouts(inv_pay: DataFrame, pay_out: DataFrame) -> DataFrame:
    """Per drawer and cashier: cash, debit, credit, payout, and which facts exist."""
    return (_cashier_rows(inv_pay, pay_out)
            .groupBy(*K, "emp").agg(*_cashier_aggs())
            .select(*K, "emp", "cash", "debit", "credit", "payout",
                    "has_payments", "has_payout"))


def cashier_sections(inv_pay: DataFrame, pay_out: DataFrame) -> DataFrame:
    """Cashier rows plus one all-cashiers row per drawer, with tender flags.

    One aggregation with two grouping sets; ``is_total`` comes from
    ``grouping('emp')`` so an employee numbered ALL never collides with the
    total.
    """
    return (_cashier_rows(inv_pay, pay_out)
            .groupingSets([[*K, "emp"], list(K)], *K, "emp")
            .agg(*_cashier_aggs(),
                 (F.grouping("emp") == 1).alias("is_total")))


def cashier_reconciliation(inv_pay: DataFrame, pay_out: DataFrame) -> DataFrame:
    """Net cash after payouts and the total with debit and credit, per cashier and for all."""
    net_cash = F.col("cash") - F.col("payout")
    return (cashier_sections(inv_pay, pay_out)
            .select(*K, "is_total", "emp", "cash", "payout",
                    money(net_cash).alias("net_cash"), "debit", "credit",
                    money(net_cash + F.col("debit") + F.col("credit")).alias("total")))


def _line(pos: int, label: str, kind: str, amount: Column) -> Column:
    return F.struct(F.lit(pos).alias("pos"), F.lit(kind).alias("kind"),
                    F.lit(label).alias("label"), amount.cast(MONEY).alias("amount"))


def tender_line_array(profile: Profile = STANDARD) -> Column:
    """The ordered tender lines of one section row of ``cashier_sections``.

    Sales Cash, Pay Out and a rule when the section paid out; Net Cash
    (hidden at zero where the profile says so); Net Debit and Net Credit when
    the section has such a tender line, even one summing to zero.
    """
    net_cash = F.col("cash") - F.col("payout")
    paid_out = F.col("has_payout")
    show_net = (net_cash != 0) if profile.hide_zero_net_cash else F.lit(True)
    lines = F.array(
        F.when(paid_out, _line(1, "Sales Cash", "money", F.col("cash"))),
        F.when(paid_out, _line(2, "Pay Out", "money", -F.col("payout"))),
        F.when(paid_out, _line(3, "", "rule", F.lit(None))),
        F.when(show_net, _line(4, "Net Cash", "money", net_cash)),
        F.when(F.col("has_debit"), _line(5, "Net Debit", "money", F.col("debit"))),
        F.when(F.col("has_credit"), _line(6, "Net Credit", "money", F.col("credit"))),
    )
    kept = F.filter(lines, lambda x: x.isNotNull())
    # Renumber from 1 without gaps.
    return F.transform(kept, lambda x, i: x.withField("pos", (i + 1).cast("int")))


def tender_lines(inv_pay: DataFrame, pay_out: DataFrame,
                 profile: Profile = STANDARD) -> DataFrame:
    """One row per printed tender line of every section, cashier and total."""
    return (cashier_sections(inv_pay, pay_out)
            .select(*K, "is_total", "emp", F.inline(tender_line_array(profile)))
            .select(*K, "is_total", "emp", "pos", "label", "kind", "amount"))


def section_label(profile: Profile = STANDARD) -> Column:
    return F.when(F.col("is_total"), F.lit(profile.summary_label)).otherwise(
        F.concat(F.lit(profile.cashier_label), F.coalesce(F.col("emp"), F.lit(""))))


def section_total() -> Column:
    return money(F.col("cash") - F.col("payout") + F.col("debit") + F.col("credit"))


def payment_sections_of(sections: DataFrame, profile: Profile = STANDARD) -> DataFrame:
    """Shown sections of ``cashier_sections`` rows, numbered in print order.

    Cashiers in ascending code-point order (NULL first), then the
    all-cashiers section when the drawer has at least
    ``profile.all_cashiers_min`` cashiers. The windows run over section
    rows, a few per drawer, never over facts. Extra columns are kept.
    """
    drawer = Window.partitionBy(*K)
    shown = (sections
             .withColumn("n_cashiers", F.count(F.when(~F.col("is_total"), 1)).over(drawer))
             .where(~F.col("is_total") | (F.col("n_cashiers") >= profile.all_cashiers_min))
             .drop("n_cashiers"))
    order = Window.partitionBy(*K).orderBy(F.col("is_total").asc(), F.col("emp").asc_nulls_first())
    return shown.withColumns({
        "section_pos": F.row_number().over(order).cast("int"),
        "label": section_label(profile),
        "total": section_total(),
    })


def payment_sections(inv_pay: DataFrame, pay_out: DataFrame,
                     profile: Profile = STANDARD) -> DataFrame:
    """The shown payment sections of each drawer in print order, with totals."""
    return (payment_sections_of(cashier_sections(inv_pay, pay_out), profile)
            .select(*K, "section_pos", "is_total", "emp", "label", "total"))


ACTION_COLUMNS = (("delete_items", "delete_amt"), ("refund_items", "refund_amt"),
                  ("void_items", "void_amt"), ("disc_txns", "disc_amt"))


def action_matrix(action_log: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Per drawer and operator, count and amount of each action type, zero-filled."""
    code = F.col("action_code")
    aggs = []
    for (kind, value), (items, amt) in zip(ACTION_KINDS, ACTION_COLUMNS):
        aggs.append(F.count(F.when(code == value, F.lit(1))).alias(items))
        aggs.append(money(_zero(F.sum(F.when(code == value, F.col("affected_amt"))))).alias(amt))
    return actions(action_log, deduplicated=deduplicated).groupBy(*K, "emp").agg(*aggs)


# The eight report lines of an operator, in print order.
ACTION_LINES = (
    ("Delete Items", "count", "delete_items"), ("Delete Amt", "money", "delete_amt"),
    ("Refund Items", "count", "refund_items"), ("Refund Amt", "money", "refund_amt"),
    ("Void Items", "count", "void_items"), ("Void Amt", "money", "void_amt"),
    ("Disc Txns", "count", "disc_txns"), ("Disc Amt", "money", "disc_amt"),
)


def action_line_array() -> Column:
    """The eight labelled lines of one ``action_matrix`` row."""
    return F.array(*[_line(i + 1, label, kind, F.col(c))
                     for i, (label, kind, c) in enumerate(ACTION_LINES)])


def action_lines(action_log: DataFrame) -> DataFrame:
    """Eight labelled report lines per drawer operator."""
    return (action_matrix(action_log)
            .select(*K, "emp", F.inline(action_line_array()))
            .select(*K, "emp", "pos", "label", "kind", "amount"))
