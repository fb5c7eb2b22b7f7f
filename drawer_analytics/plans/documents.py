"""The nested per-drawer report document, its money formatting and merging.

A document is one row per drawer::

    store, dt, ws,
    header    struct of the store's receipt-header fields,
    measures  struct of every drawer-summary measure,
    payments  array of sections (section_pos, is_total, emp, label, total,
              lines: array of (pos, kind, label, amount)),
    operators array of (emp, lines: array of (pos, kind, label, amount))

Each fact runs through one linear pipeline to drawer grain: tender and
payout lines through one grouping-set aggregate that yields both the
sections and the drawer sums (``tender_part``), action lines through the
operator matrix (``operator_part``), invoices through their totals. Every fact is de-duplicated and shuffled once, and the
parts meet in full outer joins on the drawer key, so no join can multiply
amounts. The header is joined by store; Spark broadcasts it when its
statistics show it small.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    IntegralType,
    MapType,
    StructType,
)

from .. import K
from ..functions.text import format_money
from ..operators import pivots, rollups
from ..operators.aggregates import (
    ACTION_KINDS,
    CASH,
    COUPON,
    CREDIT,
    DEBIT,
    invoice_totals,
    money,
)
from ..operators.conform import payouts, tenders
from ..sources.schemas import MONEY
from .profiles import STANDARD, Profile
from .summary import SUMMARY_COLUMNS, measures


SUMS = ("total", "cash", "debit", "credit", "coupon", "discount", "line_amt", "pay_total")
COUNTS = ("n_pay", "n_pout", "n_debit", "n_credit")


def _tender_rows(inv_pay: DataFrame, pay_out: DataFrame, deduplicated: bool) -> DataFrame:
    m = F.col("method")
    amount = F.col("pay_amt")
    pay = tenders(inv_pay, deduplicated=deduplicated).select(
        *K, "emp", F.lit(1).alias("is_pay"), amount.alias("total"),
        F.when(m == CASH, amount).alias("cash"), F.when(m == DEBIT, amount).alias("debit"),
        F.when(m == CREDIT, amount).alias("credit"), F.when(m == COUPON, amount).alias("coupon"),
        F.col("payment_discount").alias("discount"),
        F.when(m == DEBIT, F.lit(1)).alias("is_debit"),
        F.when(m == CREDIT, F.lit(1)).alias("is_credit"))
    pout = payouts(pay_out).select(*K, "emp", F.lit(1).alias("is_pout"), "line_amt", "pay_total")
    return pay.unionByName(pout, allowMissingColumns=True)


def tender_part(inv_pay: DataFrame, pay_out: DataFrame, profile: Profile = STANDARD,
                deduplicated: bool = False) -> DataFrame:
    """Per drawer with tender or payout lines: ``payments`` and the raw drawer sums.

    One aggregation with two grouping sets gives every cashier section and
    the all-cashiers section, whose sums are also the drawer's tender and
    payout totals. Section numbering runs over these few rows per drawer,
    and one more ``groupBy`` on the same key collects the shown sections and
    picks the drawer sums, so the tender lines are shuffled once.
    """
    zero = F.lit(0).cast(MONEY)
    sec = (_tender_rows(inv_pay, pay_out, deduplicated)
           .groupingSets([[*K, "emp"], list(K)], *K, "emp")
           .agg(F.count("is_pay").alias("n_pay"), F.count("is_pout").alias("n_pout"),
                F.count("is_debit").alias("n_debit"), F.count("is_credit").alias("n_credit"),
                *[money(F.sum(c)).alias(c) for c in SUMS],
                (F.grouping("emp") == 1).alias("is_total")))
    sections = sec.select(
        "*",
        F.coalesce(F.col("cash"), zero).alias("s_cash"),
        F.coalesce(F.col("debit"), zero).alias("s_debit"),
        F.coalesce(F.col("credit"), zero).alias("s_credit"),
        F.coalesce(F.col("line_amt"), zero).alias("payout"),
        (F.col("n_pay") > 0).alias("has_payments"), (F.col("n_pout") > 0).alias("has_payout"),
        (F.col("n_debit") > 0).alias("has_debit"), (F.col("n_credit") > 0).alias("has_credit"))
    view = sections.select(*K, "is_total", "emp", F.col("s_cash").alias("cash"),
                           F.col("s_debit").alias("debit"), F.col("s_credit").alias("credit"),
                           "payout", "has_payments", "has_payout", "has_debit", "has_credit",
                           *[F.col(c).alias(f"raw_{c}") for c in SUMS + COUNTS])
    drawer = Window.partitionBy(*K)
    order = Window.partitionBy(*K).orderBy(F.col("is_total").asc(), F.col("emp").asc_nulls_first())
    n_cashiers = F.count(F.when(~F.col("is_total"), 1)).over(drawer)
    shown = ~F.col("is_total") | (n_cashiers >= profile.all_cashiers_min)
    numbered = view.select(
        "*", shown.alias("shown"), F.row_number().over(order).cast("int").alias("section_pos"),
        rollups.section_label(profile).alias("label"), rollups.section_total().alias("s_total"),
        rollups.tender_line_array(profile).alias("lines"))
    section = F.struct("section_pos", "is_total", "emp", "label",
                       F.col("s_total").alias("total"), "lines")
    total_row = F.col("is_total")
    return numbered.groupBy(*K).agg(
        F.array_sort(F.collect_list(F.when(F.col("shown"), section))).alias("payments"),
        *[F.max(F.when(total_row, F.col(f"raw_{c}"))).alias(c) for c in SUMS + COUNTS])


def operator_part(action_log: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Per drawer with actions: ``operators`` (eight lines each, by operator)
    and the drawer's count and amount of each action kind."""
    matrix = rollups.action_matrix(action_log, deduplicated)
    op = F.struct(F.col("emp").isNull().alias("_null_last"), "emp",
                  rollups.action_line_array().alias("lines"))
    ordered = F.array_sort(F.collect_list(op))
    return matrix.groupBy(*K).agg(
        F.transform(ordered, lambda o: o.dropFields("_null_last")).alias("operators"),
        *[F.sum(items).alias(f"{kind}_count")
          for (kind, _), (items, _amt) in zip(ACTION_KINDS, rollups.ACTION_COLUMNS)],
        *[money(F.sum(amt)).alias(f"{kind}_amount")
          for (kind, _), (_items, amt) in zip(ACTION_KINDS, rollups.ACTION_COLUMNS)])


def drawer_parts(inv_pay: DataFrame, invoice: DataFrame, pay_out: DataFrame,
                 action_log: DataFrame, profile: Profile = STANDARD, deduplicated: bool = False,
                 drawers: DataFrame | None = None) -> DataFrame:
    """One row per drawer: ``payments``, ``operators`` and the sums that measures need.

    ``drawers`` (distinct ``store, dt, ws``) adds drawers to report on without
    facts; their sums and counts are zero.
    ``deduplicated`` is for facts read from the conformed fact store.

    The three drawer-grain parts are each hash-partitioned on the drawer
    key by their own last aggregation, so their full outer joins need no
    further shuffle of fact rows.
    """
    parts = (tender_part(inv_pay, pay_out, profile, deduplicated)
             .join(operator_part(action_log, deduplicated), list(K), "full")
             .join(invoice_totals(invoice), list(K), "full"))
    if drawers is not None:
        parts = parts.join(drawers.select(*K), list(K), "full")
    zero_counts = ["n_pay", "n_pout", "n_debit", "n_credit", "n_inv"] + [
        f"{k}_count" for k, _ in ACTION_KINDS]
    return parts.withColumns(
        {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in zero_counts})


def report_document(inv_pay: DataFrame, invoice: DataFrame, pay_out: DataFrame,
                    action_log: DataFrame, system_parm: DataFrame,
                    profile: Profile = STANDARD, deduplicated: bool = False,
                    drawers: DataFrame | None = None) -> DataFrame:
    """One nested report record per drawer seen in any fact; options as in ``drawer_parts``."""
    parts = drawer_parts(inv_pay, invoice, pay_out, action_log, profile, deduplicated, drawers)
    return document_of(parts, system_parm, profile)


def document_of(parts: DataFrame, system_parm: DataFrame, profile: Profile = STANDARD,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """The report records of ``drawer_parts``, with further columns of it to ``keep``."""
    summary = measures(parts, profile, keep=("payments", "operators", *keep))
    header = pivots.store_header(system_parm, profile).select(
        "store", F.struct(*pivots.HEADER_NAMES).alias("header"))
    doc = (summary.select(*K, "payments", "operators", *keep,
                          F.struct(*SUMMARY_COLUMNS[3:]).alias("measures"))
           .join(header, "store", "left"))
    return doc.select(
        *K,
        F.coalesce("header", F.struct(*[F.lit(None).cast("string").alias(n)
                                        for n in pivots.HEADER_NAMES])).alias("header"),
        "measures",
        F.coalesce("payments", F.array().cast(doc.schema["payments"].dataType)).alias("payments"),
        F.coalesce("operators", F.array().cast(doc.schema["operators"].dataType)).alias("operators"),
        *keep,
    )


# Formatting ----------------------------------------------------------------

LeafRule = Callable[[str, Column, DataType], Column]


def _is_line(t: DataType) -> bool:
    return isinstance(t, StructType) and {"kind", "amount"} <= set(t.fieldNames())


def _format(c: Column, t: DataType, name: str, rule: LeafRule, counts_as_money: bool) -> Column:
    if _is_line(t):
        amount = F.when(c["kind"] == "count",
                        (format_money(c["amount"]) if counts_as_money
                         else c["amount"].cast("bigint").cast("string"))
                        ).otherwise(format_money(c["amount"]))
        fields = [(amount if f.name == "amount"
                   else _format(c[f.name], f.dataType, f.name, rule, counts_as_money)).alias(f.name)
                  for f in t.fields]
        return F.when(c.isNull(), F.lit(None)).otherwise(F.struct(*fields))
    if isinstance(t, StructType):
        fields = [_format(c[f.name], f.dataType, f.name, rule, counts_as_money).alias(f.name)
                  for f in t.fields]
        return F.when(c.isNull(), F.lit(None)).otherwise(F.struct(*fields))
    if isinstance(t, ArrayType):
        return F.transform(c, lambda x: _format(x, t.elementType, name, rule, counts_as_money))
    if isinstance(t, MapType):
        return F.transform_values(
            c, lambda _k, v: _format(v, t.valueType, name, rule, counts_as_money))
    return rule(name, c, t)


def money_text_rule(counts_as_money: bool = False) -> LeafRule:
    """Money leaves become two-decimal text; counts stay integers (or ``2.00``
    text when ``counts_as_money``); the invoice count is always an integer."""

    def rule(name: str, c: Column, t: DataType) -> Column:
        if isinstance(t, DecimalType):
            return format_money(c)
        if isinstance(t, IntegralType) and counts_as_money and name != "num_txn":
            return format_money(c)
        return c

    return rule


def format_document(doc: DataFrame, profile: Profile = STANDARD,
                    rule: LeafRule | None = None) -> DataFrame:
    """Apply ``rule`` to every leaf at any depth; by default money to text.

    The schema is walked once on the driver to build one nested expression
    of ``struct``, ``transform`` and ``transform_values``; the rows are
    rewritten inside a single projection. Report lines format their amount
    by their own kind, so count lines print as whole numbers.
    """
    rule = rule or money_text_rule(profile.counts_as_money)
    keys = set(K)
    cols = [F.col(f.name) if f.name in keys
            else _format(F.col(f.name), f.dataType, f.name, rule,
                         profile.counts_as_money).alias(f.name)
            for f in doc.schema.fields]
    return doc.select(*cols)


# Merging -------------------------------------------------------------------

def _merge(left: Column, right: Column, lt: DataType | None, rt: DataType | None,
           has_right: Column) -> Column:
    if lt is None:
        return right
    if rt is None:
        return left
    if isinstance(lt, StructType) and isinstance(rt, StructType):
        names = lt.fieldNames() + [n for n in rt.fieldNames() if n not in lt.fieldNames()]
        ltypes = {f.name: f.dataType for f in lt.fields}
        rtypes = {f.name: f.dataType for f in rt.fields}
        fields = []
        for n in names:
            sub = _merge(left[n] if n in ltypes else F.lit(None),
                         right[n] if n in rtypes else F.lit(None),
                         ltypes.get(n), rtypes.get(n), has_right)
            fields.append(sub.alias(n))
        # The right side wins with NULL too: a NULL right struct stays NULL;
        # without a right row a NULL left struct stays NULL.
        gone = (has_right & right.isNull()) | (~has_right & left.isNull())
        return F.when(gone, F.lit(None)).otherwise(F.struct(*fields))
    if isinstance(lt, MapType) and isinstance(rt, MapType):
        return (F.when(~has_right, left).when(right.isNull() | left.isNull(), right)
                .otherwise(_map_merge(left, right, lt.valueType, rt.valueType)))
    return F.when(has_right, right).otherwise(left)


def _map_merge(left: Column, right: Column, lt: DataType, rt: DataType) -> Column:
    """Keys of both maps; values under a key of the right map merge with the left one's."""
    return F.map_zip_with(left, right, lambda k, a, b: _merge(
        a, b, lt, rt, F.map_contains_key(right, k)))


def merge_documents(left: DataFrame, right: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Merge two documents by key, recursively; the right side wins.

    Drawers in one side only are kept as they are. Where both have a drawer,
    struct fields merge field by field (fields of either side kept), map
    entries merge by key, and anything else, arrays included, is taken
    whole from the right, even when it is NULL. One full outer join on the
    key; both sides are one row per key.
    """
    keys = keys or list(K)

    def side(docs: DataFrame, name: str) -> DataFrame:
        return docs.select(*keys, F.struct(*(c for c in docs.columns if c not in keys)).alias(name))

    return merge_sides(side(left, "left").join(side(right, "right"), keys, "full"), keys)


def merge_sides(both: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """``merge_documents`` of rows that hold both documents, as structs ``left`` and ``right``."""
    sides = {side: {f.name: f.dataType for f in both.schema[side].dataType} for side in ("left", "right")}
    names = dict.fromkeys([*sides["left"], *sides["right"]])

    def field(side: str, name: str) -> Column:
        return F.col(side)[name] if name in sides[side] else F.lit(None)

    return both.select(*(keys or K), *(
        _merge(field("left", n), field("right", n), sides["left"].get(n), sides["right"].get(n),
               F.col("right").isNotNull()).alias(n) for n in names))
