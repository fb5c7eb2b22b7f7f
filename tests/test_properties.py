"""Laws over random drawers: totals add up, parsing inverts formatting."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from drawer_analytics import K
from drawer_analytics.functions.text import format_money, parse_money
from drawer_analytics.operators import rollups
from drawer_analytics.plans import summary
from drawer_analytics.sources.schemas import TABLES

DAY = dt.date(2026, 11, 10)
LOADED = dt.datetime(2026, 11, 11)
cents = st.integers(min_value=-500_000, max_value=500_000).map(lambda c: Decimal(c).scaleb(-2))
emps = st.sampled_from(["E1", "E2", " 07", "ALL", None])
methods = st.sampled_from(["Cash", "Debit", "Credit", "Coupon", "CASH", None])
wss = st.sampled_from(["01", "02"])
tender = st.tuples(wss, emps, methods, st.one_of(st.none(), cents))
payout = st.tuples(wss, emps, st.one_of(st.none(), cents))
SLOW = settings(max_examples=8, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frames(spark, tenders, payouts):
    inv_pay = spark.createDataFrame(
        [(i, i, "S1", DAY, w, e, m, a, Decimal(0), LOADED)
         for i, (w, e, m, a) in enumerate(tenders)], TABLES["inv_pay"])
    pay_out = spark.createDataFrame(
        [(i, i, "S1", DAY, w, e, a, a, None, LOADED) for i, (w, e, a) in enumerate(payouts)],
        TABLES["pay_out"])
    return inv_pay, pay_out


@SLOW
@given(st.lists(tender, max_size=12), st.lists(payout, max_size=4))
def test_all_cashiers_row_adds_up_and_matches_the_drawer(spark, tenders, payouts):
    inv_pay, pay_out = _frames(spark, tenders, payouts)
    rec = rollups.cashier_reconciliation(inv_pay, pay_out)
    per = (rec.where(~F.col("is_total")).groupBy(*K)
           .agg(F.sum("total").alias("t"), F.sum("net_cash").alias("n")))
    tot = rec.where(F.col("is_total")).select(*K, "total", "net_cash")
    for r in per.join(tot, list(K), "full").collect():
        assert r["t"] == r["total"] and r["n"] == r["net_cash"]
    empty = [spark.createDataFrame([], TABLES[n]) for n in ("invoice", "action_log")]
    bal = summary.drawer_summary(inv_pay, empty[0], pay_out, empty[1])
    got = {(r["ws"]): r["total_in_drawer"] for r in bal.collect()}
    want = {(r["ws"]): r["total"] for r in tot.collect()}
    assert got == want


@SLOW
@given(st.lists(st.integers(min_value=-10**12, max_value=10**12), min_size=1, max_size=20))
def test_parsing_formatted_money_gives_cents(spark, units):
    values = [Decimal(u).scaleb(-4) for u in units]
    df = spark.createDataFrame([(v,) for v in values], "v decimal(19,4)")
    for r in df.select(F.round("v", 2).alias("c"), parse_money(format_money(F.col("v"))).alias("b")
                       ).collect():
        assert r["c"] == r["b"]
