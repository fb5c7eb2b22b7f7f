"""Audit views and queue repairs on small made-up tables, and what a second run changes."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from drawer_analytics.plans import audit, jobs, queue_table
from drawer_analytics.session import locked
from drawer_analytics.sources.schemas import TABLES
from drawer_analytics.sources.tables import read_table

from .compare import rows_of

DAY = dt.date(2026, 11, 3)


def test_usual_variance_is_the_least_squares_fit(spark):
    """Three drawers of store A, whose cashiers overlap, and one of B; a null cashier counts."""
    drawers = {("A", "1"): (["x", "y"], -6), ("A", "2"): (["x", None], 3), ("A", "3"): (["y"], 1),
               ("A", "4"): (["z"], None), ("B", "1"): (["x"], 10)}
    columns = {c: None for c in TABLES["inv_pay"].fieldNames()}
    lines = [columns | {"store": s, "pay_date": DAY, "workstation_id": ws, "emp_num": e}
             for (s, ws), (staff, _) in drawers.items() for e in staff * 2]
    counted = spark.createDataFrame([(s, DAY, ws, v) for (s, ws), (_, v) in drawers.items()],
                                    "store string, dt date, ws string, variance int")
    found = audit.usual_variance(spark.createDataFrame(lines, TABLES["inv_pay"]),
                                 spark.createDataFrame([], TABLES["pay_out"]), counted).collect()
    used = np.array([[1, 1, 0], [1, 0, 1], [0, 1, 0]])
    fit, *_ = np.linalg.lstsq(np.vstack([used, np.eye(3)]), [-6, 3, 1, 0, 0, 0])
    want = {("A", "x"): (2, fit[0]), ("A", "y"): (2, fit[1]), ("A", None): (1, fit[2]), ("B", "x"): (1, 5)}
    assert {(r["store"], r["emp"]): (r["drawers"], pytest.approx(r["usual_variance"])) for r in found} == want


def test_shared_out_actions_add_up(spark, odd_dir):
    rows = jobs.cashier_exceptions(spark, odd_dir).where("expected is not null")
    sums = rows.groupBy("store", "action").agg(F.sum("expected").alias("e"), F.sum("action_count").alias("n"))
    assert sums.where("abs(e - n) > 1e-6").count() == 0


def test_journal_balances_and_posts_once(spark, small_dir, tmp_path):
    ledger = str(tmp_path / "ledger")
    first = rows_of(jobs.post_sales_journal(spark, small_dir, ledger))
    again = jobs.post_sales_journal(spark, small_dir, ledger)
    assert rows_of(again) == first
    assert again.groupBy("store", "dt", "posted_on").agg(F.sum("amount").alias("s")).where("s <> 0").count() == 0


def test_stuck_requests_wait_again(spark, odd_dir, tmp_path):
    stuck = {r["id"] for r in jobs.requeue_stuck_requests(spark, odd_dir, str(tmp_path)).collect()}
    before = {r["id"]: r["status"] for r in read_table(spark, odd_dir, "report_queue").collect()}
    path = f"{tmp_path}/report_queue"
    want = {i: "waiting" if i in stuck else status for i, status in before.items()}
    assert stuck and {r["id"]: r["status"] for r in queue_table.read_queue(spark, path).collect()} == want
    merged = queue_table.upsert_status(spark, path, spark.read.parquet(f"{tmp_path}/queue_events"))
    assert {r["status"] for r in merged.collect() if r["id"] in stuck} == {"waiting"}


def test_outdated_reports_are_queued_once(spark, odd_dir, tmp_path):
    outdated = jobs.reprint_outdated_reports(spark, odd_dir, str(tmp_path)).collect()
    path = f"{tmp_path}/report_queue"
    old = read_table(spark, odd_dir, "report_queue")
    new = queue_table.read_queue(spark, path)
    assert outdated and rows_of(new.join(old, "id", "left_semi").select(old.columns)) == rows_of(old)
    added = new.join(old, "id", "left_anti").collect()
    assert len({r["id"] for r in added}) == len(added)
    waiting = {(r["store"], r["dt"].replace("/", "-"), r["ws"]) for r in old.where("status = 'waiting'").collect()}
    drawers = {(r["store"], str(r["dt"]), r["ws"]) for r in outdated}
    assert {(r["store"], r["dt"], r["ws"]) for r in added} == drawers - waiting


def test_a_second_change_of_the_queue_fails(spark, odd_dir, tmp_path):
    path, events = f"{tmp_path}/queue", read_table(spark, odd_dir, "queue_events")
    read_table(spark, odd_dir, "report_queue").write.parquet(path)
    with locked(spark, path):
        before = rows_of(queue_table.read_queue(spark, path))
        with pytest.raises(RuntimeError, match="another job"):
            queue_table.claim_waiting(spark, path, f"{tmp_path}/claims")
        assert rows_of(queue_table.read_queue(spark, path)) == before
    claims = queue_table.claim_waiting(spark, path, f"{tmp_path}/claims")
    assert claims.count() and queue_table.upsert_status(spark, path, events).count() == sum(before.values())
