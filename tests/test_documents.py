"""The nested report document, its formatting, merging and JSON round trip."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from .compare import rows_of
from drawer_analytics import K
from drawer_analytics.plans import documents, jobs


@pytest.fixture(scope="module")
def doc(spark, odd_dir):
    return jobs.report_document(spark, odd_dir).cache()


def test_one_document_per_drawer_with_the_summary_measures(spark, odd_dir, doc):
    summary = jobs.drawer_summary(spark, odd_dir)
    flat = doc.select(*K, "measures.*")
    assert doc.count() == summary.count()
    assert rows_of(flat) == rows_of(summary.select(*flat.columns))


def test_sections_and_lines_match_their_tables(spark, odd_dir, doc):
    sections = (doc.select(*K, F.explode("payments").alias("s"))
                .select(*K, "s.section_pos", "s.is_total", "s.emp", "s.label", "s.total"))
    assert rows_of(sections) == rows_of(jobs.payment_sections(spark, odd_dir))
    lines = (doc.select(*K, F.explode("payments").alias("s"))
             .select(*K, "s.is_total", "s.emp", F.explode("s.lines").alias("l"))
             .select(*K, "is_total", "emp", "l.pos", "l.label", "l.kind", "l.amount"))
    shown = jobs.payment_sections(spark, odd_dir).select(*K, "is_total", "emp").alias("s")
    tl = jobs.tender_lines(spark, odd_dir).alias("t")
    same = [F.col(f"t.{c}").eqNullSafe(F.col(f"s.{c}")) for c in (*K, "is_total", "emp")]
    cond = same[0]
    for c in same[1:]:
        cond = cond & c
    expected = tl.join(shown, cond, "left_semi")
    assert rows_of(lines) == rows_of(expected)
    ops = (doc.select(*K, F.explode("operators").alias("o"))
           .select(*K, "o.emp", F.explode("o.lines").alias("l"))
           .select(*K, "emp", "l.pos", "l.label", "l.kind", "l.amount"))
    assert rows_of(ops) == rows_of(jobs.action_lines(spark, odd_dir))


def test_sections_print_in_order_with_summary_last(doc):
    for row in doc.select("payments").limit(200).collect():
        pos = [s["section_pos"] for s in row["payments"]]
        assert pos == list(range(1, len(pos) + 1))
        totals = [s["is_total"] for s in row["payments"]]
        assert totals == sorted(totals)


def test_formatting_turns_money_to_text_and_keeps_counts(doc):
    formatted = documents.format_document(doc)
    row = formatted.where(F.size("operators") > 0).first()
    m = row["measures"]
    assert isinstance(m["num_txn"], int) and isinstance(m["delete_count"], int)
    assert isinstance(m["net_sales"], str) and m["net_sales"].count(".") == 1
    for line in row["operators"][0]["lines"]:
        if line["kind"] == "count":
            assert line["amount"].isdigit()
        else:
            assert line["amount"].split(".")[-1].isdigit() and len(line["amount"].split(".")[-1]) == 2


def test_merge_right_wins_even_with_null_and_keeps_left_only_fields(spark):
    left = spark.createDataFrame(
        [("a", {"x": 1, "y": 2}, [1, 2], {"p": "1", "q": "2"}), ("b", {"x": 3, "y": 4}, [3], None)],
        "k string, s struct<x:int,y:int>, arr array<int>, m map<string,string>")
    right = spark.createDataFrame(
        [("a", {"x": None, "z": 9}, [7], {"q": None, "r": "3"}), ("c", None, None, None)],
        "k string, s struct<x:int,z:int>, arr array<int>, m map<string,string>")
    out = {r["k"]: r for r in documents.merge_documents(left, right, ["k"]).collect()}
    assert out["a"]["s"].asDict() == {"x": None, "y": 2, "z": 9}
    assert out["a"]["arr"] == [7]
    assert out["a"]["m"] == {"p": "1", "q": None, "r": "3"}
    assert out["b"]["s"].asDict() == {"x": 3, "y": 4, "z": None} and out["b"]["arr"] == [3]
    assert out["c"]["s"] is None and out["c"]["arr"] is None


def test_merged_report_takes_register_measures(spark, small_dir):
    merged = jobs.merge_documents(spark, small_dir)
    reg = jobs.drawer_summary_register(spark, small_dir)
    got = merged.select(*K, "measures.total_payment", "measures.payout", "measures.refund_amount",
                        "control.net_sales")
    want = reg.select(*K, "total_payment", "payout", "refund_amount", "ctl_net_sales")
    assert rows_of(got) == rows_of(want)
    std = jobs.drawer_summary(spark, small_dir).select(*K, "net_sales")
    assert rows_of(merged.select(*K, "measures.net_sales")) == rows_of(std)


def test_json_export_reads_back_unchanged(spark, small_dir):
    written = jobs.report_json_export(spark, small_dir)
    formatted = documents.format_document(jobs.report_document(spark, small_dir))
    assert written.schema.simpleString() == formatted.schema.simpleString()
    assert written.exceptAll(formatted).count() == 0 and formatted.exceptAll(written).count() == 0


def test_money_text_examples_in_documents(spark):
    df = spark.createDataFrame([("S", Decimal("-0.0010"), Decimal("1234.5650"))],
                               "store string, a decimal(19,4), b decimal(19,4)")
    row = documents.format_document(df).first()
    assert (row["a"], row["b"]) == ("0.00", "1,234.57")


def test_nested_maps_merge_at_every_level(spark):
    left = spark.sql("SELECT 1 AS id, map('a', map('x', 1, 'z', 3), 'b', map('x', 5)) AS m")
    right = spark.sql("SELECT 1 AS id, map('a', map('y', 2, 'z', CAST(NULL AS INT))) AS m")
    assert documents.merge_documents(left, right, ["id"]).first()["m"] == {
        "a": {"x": 1, "y": 2, "z": None}, "b": {"x": 5}}
