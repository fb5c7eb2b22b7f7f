"""The hand-worked drawer under every profile, and one case per rule."""

from __future__ import annotations

import datetime as dt
import xml.etree.ElementTree as ET
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from drawer_analytics.operators import aggregates, pivots, rollups
from drawer_analytics.operators.nesting import nest_to_lookup
from drawer_analytics.plans import chain, documents, receipts, requests, summary
from drawer_analytics.plans.profiles import PROFILES
from drawer_analytics.sources.schemas import TABLES
from drawer_analytics.sources.tables import read_facts

from . import worked
from .compare import rows_of

EXPECTED = {
    # profile: total_payment, payout, retail_sales, rounding, net_sales, avg_txn_amt,
    #          cash_in_drawer, total_in_drawer, refund_amount
    "standard": ("1749.80", "-34.55", "1739.80", "-0.01", "1558.04", "434.95", "1200.00",
                 "1700.25", "-12.50"),
    "basic": ("1749.80", "-34.55", "1739.80", "-0.01", "1558.04", "434.95", "1200.00",
              "1700.25", "-12.50"),
    "register": ("1734.80", "34.55", "1739.80", "-0.01", "1558.04", "434.95", "1200.00",
                 "1700.25", "12.50"),
    "gross": ("1749.80", "-69.10", "1749.80", "0.01", "1568.06", "437.45", "1165.45",
              "1665.70", "-12.50"),
}
COLUMNS = ("total_payment", "payout", "retail_sales", "rounding", "net_sales", "avg_txn_amt",
           "cash_in_drawer", "total_in_drawer", "refund_amount")


@pytest.mark.parametrize("profile", sorted(EXPECTED))
def test_worked_drawer_measures(spark, profile):
    row = summary.drawer_summary(*worked.facts(spark), profile=PROFILES[profile]).first()
    assert tuple(row[c] for c in COLUMNS) == tuple(D(v) for v in EXPECTED[profile])
    assert (row["cash_amount"], row["debit_amount"], row["credit_amount"], row["coupon"]) == (
        D("1234.55"), D("200.00"), D("300.25"), D("10.00"))
    assert (row["tax1"], row["tax2"], row["num_txn"]) == (D("175.50"), D("6.25"), 4)
    assert (row["start_time"], row["first_emp"]) == ("08:05:09", "E1")
    assert (row["delete_count"], row["delete_amount"], row["refund_count"]) == (2, D("5.00"), 1)
    assert (row["void_count"], row["discount_count"], row["discount_amount"]) == (0, 1, D("1.25"))


def test_worked_payment_sections_print_as_expected(spark):
    inv_pay, _, pay_out, _ = worked.facts(spark)
    part = documents.tender_part(inv_pay, pay_out).select("store", "dt", "ws", "payments")
    doc = part.select(F.struct("payments").alias("d"))
    formatted = documents.format_document(part).first()["payments"]
    text = []
    for s in formatted:
        text.append(s["label"])
        for ln in s["lines"]:
            if ln["kind"] != "rule":
                text.append(f"{ln['label']:<20}{ln['amount']:>14}")
        text.append(f"{'Total':<20}{s['total']:>14}")
    assert doc.count() == 1
    assert text == [
        "CASHIER:   E1", f"{'Sales Cash':<20}{'1,234.55':>14}", f"{'Pay Out':<20}{'-34.55':>14}",
        f"{'Net Cash':<20}{'1,200.00':>14}", f"{'Net Debit':<20}{'200.00':>14}",
        f"{'Total':<20}{'1,400.00':>14}",
        "CASHIER:   E2", f"{'Net Credit':<20}{'300.25':>14}", f"{'Total':<20}{'300.25':>14}",
        "SUMMARY:      ALL", f"{'Sales Cash':<20}{'1,234.55':>14}",
        f"{'Pay Out':<20}{'-34.55':>14}", f"{'Net Cash':<20}{'1,200.00':>14}",
        f"{'Net Debit':<20}{'200.00':>14}", f"{'Net Credit':<20}{'300.25':>14}",
        f"{'Total':<20}{'1,700.25':>14}"]


def test_unknown_action_code_lists_the_operator_with_zeros(spark):
    *_, action_log = worked.facts(spark)
    e3 = rollups.action_matrix(action_log).where(F.col("emp") == "E3").first()
    assert [e3[c] for c in ("delete_items", "refund_items", "void_items", "disc_txns")] == [0] * 4
    assert [e3[c] for c in ("delete_amt", "refund_amt", "void_amt", "disc_amt")] == [D(0)] * 4


def test_one_cashier_has_no_summary_section_except_gross(spark):
    inv_pay, _, pay_out, _ = worked.facts(spark)
    one = inv_pay.where(F.col("emp_num") == "E2")
    none = pay_out.limit(0)
    std = rollups.payment_sections(one, none).collect()
    assert [s["is_total"] for s in std] == [False]
    gross = rollups.payment_sections(one, none, PROFILES["gross"]).collect()
    assert sorted(s["is_total"] for s in gross) == [False, True]


def test_payout_by_a_cashier_without_payments(spark):
    inv_pay, _, _, _ = worked.facts(spark)
    pay_out = spark.createDataFrame(
        [(9, 901, "S1", worked.DAY, "01", "E9", D("5.00"), D("5.00"), None, worked.LOADED)],
        TABLES["pay_out"])
    lines = {(r["label"], r["amount"]) for r in rollups.tender_lines(inv_pay, pay_out)
             .where(F.col("emp") == "E9").collect()}
    assert ("Sales Cash", D("0")) in lines and ("Net Cash", D("-5.00")) in lines


def test_other_days_invoice_at_the_same_time_is_ignored(spark):
    _, invoice, _, _ = worked.facts(spark)
    other = spark.createDataFrame(
        [(500, "S1", dt.date(2014, 1, 5), "01", "A0", worked.at(8, 5, 9), D(0), D(0),
          worked.LOADED)], TABLES["invoice"])
    first = aggregates.first_employee(invoice.unionByName(other))
    got = {(r["dt"], r["first_emp"]) for r in first.collect()}
    assert got == {(worked.DAY, "E1"), (dt.date(2014, 1, 5), "A0")}


def test_actions_only_drawer_defaults(spark):
    inv_pay, invoice, pay_out, action_log = worked.facts(spark, ws="02")
    row = summary.drawer_summary(inv_pay.limit(0), invoice.limit(0), pay_out.limit(0),
                                 action_log).first()
    assert row["ws"] == "02" and row["total_payment"] == D(0) and row["num_txn"] == 0
    assert row["avg_txn_amt"] is None and row["start_time"] is None and row["first_emp"] is None


def test_all_and_null_employees_stay_apart_from_the_total(spark):
    inv_pay, _, _, _ = worked.facts(spark)
    odd = inv_pay.withColumn("emp_num", F.when(F.col("emp_num") == "E1", "ALL"))
    rows = rollups.tender_rollup(odd).collect()
    cashiers = {r["emp"] for r in rows if not r["is_total"]}
    assert cashiers == {"ALL", None}
    totals = {r["method"]: r["pay_amt"] for r in rows if r["is_total"]}
    assert totals["Cash"] == D("1234.55")


def test_tc1_homepage_wins(spark):
    parm = worked.settings(spark, [("S1", "COMP_HOMEPAGE", "www.a"), ("S1", "STANDARD_TC1", "www.b"),
                                   ("S2", "COMP_HOMEPAGE", "www.c"), ("S2", "STANDARD_TC1", None)])
    got = {r["store"]: r["homepage"] for r in pivots.store_header(parm).collect()}
    assert got == {"S1": "www.b", "S2": "www.c"}


def test_later_request_gives_print_metadata(spark):
    q = spark.createDataFrame(
        [(1, "S1", "2014-01-04", "01", "Receipt", "waiting", worked.at(9, 0, 0), None, "amy"),
         (2, "S1", "2014/01/04", "01", "Receipt", "waiting", worked.at(10, 0, 0), None, "bob")],
        TABLES["report_queue"])
    row = requests.attach_print_metadata(q).first()
    assert (row["request_id"], row["print_by"], row["print_at"]) == (
        2, "bob", requests.SNAPSHOT_TIME.replace(tzinfo=None))


def test_lookup_of_all_key_columns(spark):
    df = spark.createDataFrame([("a", "x", 1), ("a", "y", 2)], "k1 string, k2 string, v int")
    row = nest_to_lookup(df, [], ["k1", "k2", "v"]).first()
    assert row["lookup"] == {"a": {"x": 1, "y": 2}}


def test_xml_escapes_and_never_truncates(spark):
    inv_pay, invoice, pay_out, action_log = worked.facts(spark)
    title = 'A&B "x" <' + "W" * 60
    parm = worked.settings(spark, [("S1", "COMP_TITLE", title)])
    doc = documents.format_document(
        documents.report_document(inv_pay, invoice, pay_out, action_log, parm))
    meta = requests.attach_print_metadata(spark.createDataFrame([], TABLES["report_queue"]))
    printable = receipts.with_print_metadata(doc, meta, requests.SNAPSHOT_TIME)
    xml = receipts.receipt_xml(printable).first()["xml"]
    texts = [el.get("t") for el in ET.fromstring(xml).iter("l")]
    assert texts[0] == title
    assert texts[-1] == f"****** {title} ******"


def test_debit_summing_to_zero_still_prints(spark):
    inv_pay, _, pay_out, _ = worked.facts(spark)
    refund = spark.createDataFrame(
        [(50, 150, "S1", worked.DAY, "01", "E1", "Debit", D("-200.00"), D(0), worked.LOADED)],
        TABLES["inv_pay"])
    lines = rollups.tender_lines(inv_pay.unionByName(refund), pay_out.limit(0))
    debit = lines.where((F.col("emp") == "E1") & (F.col("label") == "Net Debit")).first()
    assert debit is not None and debit["amount"] == D(0)


def test_results_ignore_partitioning(spark, small_dir):
    facts = read_facts(spark, small_dir)
    base = rows_of(summary.drawer_summary(*facts))
    shuffled = [f.repartition(7, F.rand(seed=3)) for f in facts]
    assert rows_of(summary.drawer_summary(*shuffled)) == base


def test_register_profile_prints_counts_as_money_but_not_the_invoice_count(spark):
    register = PROFILES["register"]
    doc = documents.report_document(*worked.facts(spark), worked.settings(spark, []),
                                    profile=register)
    row = documents.format_document(doc, register).first()
    m = row["measures"]
    assert m["num_txn"] == 4 and m["delete_count"] == "2.00"
    assert m["refund_amount"] == "12.50" and m["payout"] == "34.55"
    counts = [ln["amount"] for op in row["operators"] for ln in op["lines"] if ln["kind"] == "count"]
    assert counts and all(c.endswith(".00") for c in counts)
    assert [s["label"] for s in row["payments"]] == ["CASHER:   E1", "CASHER:   E2",
                                                     "SUMMARY:      ALL"]


def test_closing_a_day_names_uncounted_and_unread_drawers(spark):
    drawers = summary.drawer_summary(*worked.facts(spark))
    day, at = worked.DAY, worked.at(22, 0, 0)
    counts = spark.createDataFrame(
        [("S1", day, "01", D("1190.00"), None, at), ("S1", day, "02", None, "x", at)],
        TABLES["cash_counts"])
    readings = spark.createDataFrame(
        [("S1", day, "01", D("1550.00"), None, None, None),
         ("S1", day, "09", D("5.00"), None, None, None)], TABLES["control_totals"])
    row = chain.store_day_close(chain.closed_drawers(drawers, counts, readings)).collect()
    assert [tuple(r) for r in row] == [
        ("S1", day, 2, 1, 1, D("1558.0400"), D("1200.0000"), D("1190.0000"), D("-10.0000"),
         D("8.0400"))]
