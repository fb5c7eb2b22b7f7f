"""Queries without a SQL statement, checked against brute-force versions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from drawer_analytics.plans import documents, jobs, queue_table, refresh
from drawer_analytics.session import new_work_dir
from drawer_analytics.sources import exports
from drawer_analytics.sources.tables import read_facts, read_table

from .compare import rows_of


def test_refresh_counts_equal_each_staged_job(spark, small_dir):
    got = jobs.refresh_store_day(spark, small_dir)
    facts = read_facts(spark, small_dir)
    frames = refresh.staged_frames(*facts, read_table(spark, small_dir, "system_parm"))
    expected = None
    for name, df in frames.items():
        counts = (df.groupBy("store", "dt").agg(F.count(F.lit(1)).alias("rows"))
                  .select(F.lit(name).alias("staged_table"), "store", "dt", "rows"))
        expected = counts if expected is None else expected.unionByName(counts)
    assert rows_of(got) == rows_of(expected)


def test_settings_lookup_flattens_back_to_the_settings(spark, odd_dir):
    nested = jobs.nest_to_lookup(spark, odd_dir)
    flat = nested.select("store", F.explode("settings").alias("field_id", "field_value"))
    parm = read_table(spark, odd_dir, "system_parm")
    expected = parm.groupBy("store", "field_id").agg(F.max("field_value").alias("field_value"))
    assert rows_of(flat) == rows_of(expected)


def test_store_day_receipts_equal_the_receipt_files(spark, small_dir):
    by_day = jobs.store_day_receipts(spark, small_dir).select("name", "text")
    files = jobs.receipt_export(spark, small_dir)
    assert rows_of(by_day) == rows_of(files)


def test_saved_documents_import_with_their_schema(spark, small_dir):
    saved = new_work_dir(spark, "documents")
    docs = documents.format_document(jobs.report_document(spark, small_dir))
    exports.export_json(docs, saved)
    back = jobs.report_json_import(spark, small_dir, saved=saved)
    assert back.schema.simpleString() == docs.schema.simpleString()
    assert back.exceptAll(docs).count() == 0 and docs.exceptAll(back).count() == 0


def test_cashier_days_equal_cashier_rows_summed_over_workstations(spark, odd_dir):
    rec = jobs.cashier_reconciliation(spark, odd_dir).where(~F.col("is_total"))
    summed = rec.groupBy("store", "dt", "emp").agg(
        *[F.sum(c).cast("decimal(19,4)").alias(c)
          for c in ("cash", "debit", "credit", "payout", "net_cash", "total")],
        F.count(F.lit(1)).alias("workstations"))
    days = jobs.cashier_day_totals(spark, odd_dir).select(*summed.columns)
    assert rows_of(days) == rows_of(summed)


def test_store_days_add_up_to_their_drawers(spark, odd_dir):
    per_day = jobs.store_day_totals(spark, odd_dir).groupBy("store").agg(
        F.sum("net_sales").alias("n"), F.sum("num_txn").alias("t"))
    per_drawer = jobs.drawer_summary(spark, odd_dir).groupBy("store").agg(
        F.sum("net_sales").alias("n"), F.sum("num_txn").alias("t"))
    assert rows_of(per_day) == rows_of(per_drawer)


def test_queue_merge_in_place_is_idempotent(spark, odd_dir):
    path = new_work_dir(spark, "queue") + "/report_queue"
    read_table(spark, odd_dir, "report_queue").write.parquet(path)
    events = read_table(spark, odd_dir, "queue_events")
    once = rows_of(queue_table.upsert_status(spark, path, events))
    twice = rows_of(queue_table.upsert_status(spark, path, events))
    assert once == twice
    queue_ids = {r["id"] for r in read_table(spark, odd_dir, "report_queue").collect()}
    assert sum(once.values()) == len(queue_ids)


def test_a_failed_queue_merge_leaves_the_queue_as_it_was(spark, odd_dir):
    path = new_work_dir(spark, "queue") + "/report_queue"
    read_table(spark, odd_dir, "report_queue").write.parquet(path)
    events = read_table(spark, odd_dir, "queue_events")
    for _ in range(3):
        before = rows_of(queue_table.upsert_status(spark, path, events))
        broken = queue_table.read_queue(spark, path).withColumn(
            "log", F.raise_error(F.lit("made up for the test")).cast("string"))
        with pytest.raises(Exception, match="made up for the test"):
            queue_table.replace_queue(spark, path, broken)
        after = queue_table.read_queue(spark, path).select(*queue_table.QUEUE_COLUMNS)
        assert rows_of(after) == before


def test_claims_take_every_waiting_request_once_and_set_it_running(spark, small_dir, tmp_path):
    claims = jobs.report_queue_claims(spark, small_dir, str(tmp_path)).collect()
    queue = read_table(spark, small_dir, "report_queue").collect()
    oldest = sorted((r["submitted_at"], r["id"]) for r in queue if r["status"] == "waiting")
    dealt = sorted(claims, key=lambda r: (r["claim"], r["pos"]))
    assert [r["id"] for r in dealt] == [i for _, i in oldest]
    assert [(r["claim"], r["worker"], r["pos"]) for r in dealt] == [
        (i // 10 + 1, i // 10 % 3 + 1, i % 10 + 1) for i in range(len(oldest))]
    after = {r["id"]: r["status"] for r in
             queue_table.read_queue(spark, f"{tmp_path}/report_queue").collect()}
    assert after == {r["id"]: "running" if r["status"] == "waiting" else r["status"]
                     for r in queue}
