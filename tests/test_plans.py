"""Plan checks: filters reach the scans, no row-at-a-time Python, no cartesian joins."""

from __future__ import annotations

import pytest

from drawer_analytics.plans import jobs, refresh
from drawer_analytics.sources.tables import jdbc_column_types, read_facts, read_store


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


NAMES = ["drawer_summary", "report_document", "receipt_xml", "request_drawer_summaries",
         "tender_lines", "payment_sections", "store_day_totals", "nest_by_keys", "merge_documents",
         "route_requests", "top_refund_operators", "cashier_day_totals", "drawer_slice"]


@pytest.mark.parametrize("name", NAMES)
def test_no_python_and_no_cartesian(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} uses {bad}"


def test_filters_reach_the_scan(spark, small_dir):
    day = _plan(jobs.business_day(spark, small_dir))
    assert "PushedFilters: [IsNotNull(pay_date), EqualTo(pay_date,2026-11-14)]" in day
    changed = _plan(refresh.late_rows(*read_facts(spark, small_dir)))
    assert changed.count("GreaterThanOrEqual(loaded_at") == 4


def test_summary_reads_only_needed_columns(spark, small_dir):
    plan = _plan(jobs.drawer_summary(spark, small_dir))
    assert "loaded_at" not in plan and "reason" not in plan and "act_time" not in plan


def test_one_store_source_reads_only_that_store(spark, small_dir):
    df = read_store(spark, small_dir, "NE0001")
    assert 'EqualTo(store,NE0001)' in _plan(df)
    assert {r["store"] for r in df.select("store").distinct().collect()} == {"NE0001"}


def test_database_reads_declare_text_keys_and_money():
    types = jdbc_column_types("inv_pay")
    assert "workstation_id STRING" in types and "emp_num STRING" in types
    assert "pay_amt DECIMAL(19,4)" in types and "pay_date DATE" in types


@pytest.mark.parametrize("name", ["report_document", "drawer_summary", "receipt_xml"])
def test_each_fact_is_deduplicated_once(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    # The de-duplication shuffles are the ones keyed by a row id.
    keys = [k.split(")")[0] for k in plan.split("Exchange hashpartitioning(")[1:]]
    assert sum("pay_id" in k for k in keys) == 1
    assert sum("log_id" in k for k in keys) == 1


@pytest.mark.parametrize(("name", "tables"), [
    ("report_document", 5), ("drawer_summary", 4), ("drawer_balance", 4), ("merge_documents", 6)])
def test_each_table_is_read_once(spark, small_dir, name, tables):
    plan = getattr(jobs, name)(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == tables
