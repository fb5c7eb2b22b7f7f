"""Money text, money parsing, justified lines and request dates."""

from __future__ import annotations

import xml.etree.ElementTree as ET
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from drawer_analytics.functions import text


def _one(spark, values, kind, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_format_money_rounds_half_away_and_never_minus_zero(spark):
    values = [Decimal("0.125"), Decimal("-0.001"), Decimal("-1234567.891"), Decimal("5"),
              Decimal("-0.005"), Decimal("999.995"), None]
    assert _one(spark, values, "decimal(19,4)", text.format_money) == [
        "0.13", "0.00", "-1,234,567.89", "5.00", "-0.01", "1,000.00", None]


def test_parse_money_reads_the_leading_number(spark):
    values = ["1,234.50", "12abc", "$5", "", "555-0142", ".5", "  -7.25x", "1_000", "1e3",
              None, "-0.00005"]
    got = _one(spark, values, "string", text.parse_money)
    assert got == [Decimal("1234.5"), Decimal("12"), Decimal("0"), Decimal("0"), Decimal("555"),
                   Decimal("0.5"), Decimal("-7.25"), Decimal("1000"), Decimal("1000"), None,
                   Decimal("-0.0001")]


def test_exponents_move_the_point_before_rounding(spark):
    values = ["4.99999999999e-5", "1.23454999999999e0", "5e-5", "-12.5e-4x", "0.00123e+3", "1e15", "1e14",
              "0e99999999999999999999", "7e-99999999999999999999", "1" + "0" * 50 + "e-50", "1_2.3_4e0_1",
              "5.e1", "3e", "1." + "9" * 60]
    got = _one(spark, values, "string", text.parse_money)
    assert got == [None if v is None else Decimal(v) for v in (
        "0", "1.2345", "0.0001", "-0.0013", "1.23", None, "1e14", "0", "0", "1", "123.4", "5", "3", "2")]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(0, 14), st.integers(-12, 3)),
                min_size=50, max_size=50))
def test_parsed_amounts_equal_exact_rounding(spark, parts):
    values = [f"{Decimal(n).scaleb(-places):f}e{e}" for n, places, e in parts]
    want = [Decimal(v).quantize(Decimal("0.0001"), ROUND_HALF_UP) for v in values]
    got = _one(spark, values, "string", text.parse_money)
    assert got == [w if abs(w) < 10**15 else None for w in want]


def test_xml_values_parse_whatever_they_hold(spark):
    value = "".join(map(chr, [*range(0x80), 0xE9, 0xFFFD, 0xFFFE, 0xFFFF, 0x1F600]))
    [escaped] = _one(spark, [value], "string", text.xml_attr)
    # A parser reads white space in an attribute as blanks.
    assert ET.fromstring(f'<l t="{escaped}"/>').get("t") == "   " + value[0x20:0x80] + "é\ufffd\U0001f600"


def test_parsing_formatted_money_gives_the_amount_in_cents(spark):
    values = [Decimal("0.125"), Decimal("-1234567.891"), Decimal("42"), Decimal("-0.004")]
    df = spark.createDataFrame([(v,) for v in values], "v decimal(19,4)")
    rows = df.select(F.round("v", 2).alias("cents"),
                     text.parse_money(text.format_money(F.col("v"))).alias("back")).collect()
    assert all(r["cents"] == r["back"] for r in rows)


def test_justified_pads_to_width_and_never_cuts(spark):
    df = spark.createDataFrame([("NAME", "value"), ("é", None), ("x" * 40, "y" * 20)],
                               "l string, r string")
    lines = [r[0] for r in df.select(text.justified(F.col("l"), F.col("r"), 50)).collect()]
    assert lines[0] == "NAME" + " " * 41 + "value" and len(lines[0]) == 50
    assert lines[1] == "é" + " " * 49
    assert lines[2] == "x" * 40 + "y" * 20


def test_request_dates_accept_dashes_and_slashes_only(spark):
    values = ["2026-11-05", "2026/11/05", "05/11/2026", "2026-13-01", "2026-11-5", None]
    got = _one(spark, values, "string", lambda c: text.shown_date(text.request_date(c)))
    assert got == ["2026/11/05", "2026/11/05", None, None, None, None]


def test_report_name_by_type_ignoring_case(spark):
    df = spark.createDataFrame([("receipt",), ("Report",), ("PDF",), (None,)], "t string")
    names = [r[0] for r in df.select(text.report_name(
        F.lit("NE0001"), F.to_date(F.lit("2026-11-05")), F.lit("03"), F.col("t"))).collect()]
    assert names == ["NE0001_2026_11_05_03.txt", "NE0001_2026_11_05_03.pdf", None, None]


def test_parse_money_gives_null_for_numbers_too_large_for_an_amount(spark):
    values = ["9" * 16, "9" * 40, "123456789012345.12345"]
    got = _one(spark, values, "string", text.parse_money)
    assert got == [None, None, Decimal("123456789012345.1235")]


def test_parse_money_rounds_once(spark):
    values = ["0.00004999999999", "1.23454999999999", "1.23455", "-0.00005", "1.5e3"]
    got = _one(spark, values, "string", text.parse_money)
    assert [str(v) for v in got] == ["0.0000", "1.2345", "1.2346", "-0.0001", "1500.0000"]
