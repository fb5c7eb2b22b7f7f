"""Staged tables: refresh replaces only its store-days, re-runs change nothing,
late rows enter when their day is refreshed, and emptied days are dropped."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import functions as F

from drawer_analytics.operators import aggregates as agg
from drawer_analytics.plans import documents, jobs, refresh, summary
from drawer_analytics.session import spread
from drawer_analytics.sources import exports, staging
from drawer_analytics.sources.schemas import FACT_TABLES, TABLES
from drawer_analytics.sources.tables import read_fact_store, read_facts, read_table

from .compare import rows_of
from .worked import facts, settings

CUT = dt.datetime(2026, 11, 20, tzinfo=dt.timezone.utc)


def _root(spark):
    return os.path.join(spark.conf.get("spark.checkpoint.dir"), f"staging-{uuid.uuid4().hex[:8]}")


def _run(spark, facts, parm, root, store_days=None):
    return refresh.refresh_store_days(spark, *facts, parm, root, store_days)


def _tables(spark, root, facts, parm):
    frames = refresh.staged_frames(*facts, parm)
    return {n: rows_of(staging.read_staged(spark, f"{root}/{n}", frames[n].schema))
            for n in refresh.STAGED_TABLES}


def test_refresh_is_idempotent_and_late_rows_enter(spark, small_dir):
    facts = read_facts(spark, small_dir)
    parm = read_table(spark, small_dir, "system_parm")
    early = [f.where(F.col("loaded_at") < F.lit(CUT)) for f in facts]
    one = _root(spark)
    _run(spark, early, parm, one)
    first = rows_of(_run(spark, facts, parm, one))
    again = rows_of(_run(spark, facts, parm, one))
    fresh = _root(spark)
    direct = rows_of(_run(spark, facts, parm, fresh))
    assert first == again == direct
    assert _tables(spark, one, facts, parm) == _tables(spark, fresh, facts, parm)


def test_only_chosen_store_days_change_and_emptied_days_go(spark, small_dir):
    facts = read_facts(spark, small_dir)
    parm = read_table(spark, small_dir, "system_parm")
    root = _root(spark)
    _run(spark, facts, parm, root)
    before = _tables(spark, root, facts, parm)
    day = dt.date(2026, 11, 14)
    chosen = spark.createDataFrame([("NE0001", day)], "store string, dt date")
    # Refresh one store-day from facts that no longer hold its coupon lines.
    no_coupons = [facts[0].where(~((F.col("store") == "NE0001") & (F.col("pay_date") == day)
                                   & (F.col("method") == "Coupon")))] + facts[1:]
    _run(spark, no_coupons, parm, root, chosen)
    after = _tables(spark, root, facts, parm)
    for name in refresh.STAGED_TABLES:
        if name != "coupon_totals":
            assert after[name] == before[name], name
    kept = {r for r in before["coupon_totals"] if not (r[0][1] == "NE0001" and r[1][1] == day)}
    assert set(after["coupon_totals"]) == kept


def test_late_rows_name_exactly_the_store_days_loaded_since(spark, small_dir):
    facts = read_facts(spark, small_dir)
    since = dt.datetime(2026, 11, 30, tzinfo=dt.timezone.utc)
    late = refresh.late_rows(*facts, since=since)
    days = set()
    for f, dcol in zip(facts, ("pay_date", "date_sent", "pay_date", "act_date")):
        days |= {(r[0], r[1]) for r in f.where(F.col("loaded_at") >= F.lit(since))
                 .select("store", dcol).distinct().collect()}
    assert {(r["store"], r["dt"]) for r in late.collect()} == days


def test_delimited_export_has_one_header_per_file_and_values_as_stored(spark, odd_dir):
    out = _root(spark)
    lines = jobs.delimited_export(spark, odd_dir, out=out)
    header = "\t".join(jobs.DELIMITED_COLUMNS)
    files = spark.read.text(out).withColumn("f", F.input_file_name())
    per_file = files.groupBy("f").agg(F.sum((F.col("value") == header).cast("int")).alias("h"),
                                      F.first("value").alias("first"))
    assert all(r["h"] == 1 and r["first"] == header for r in per_file.collect())
    staged = agg.payments_by_method(read_table(spark, odd_dir, "inv_pay"))
    expected = staged.select(F.concat_ws("\t", *[
        F.coalesce(F.col(c).cast("string"), F.lit("")) for c in jobs.DELIMITED_COLUMNS]))
    assert rows_of(lines) == rows_of(expected)


def test_ingest_spreads_a_large_store_day_and_removes_copies(spark, odd_dir):
    root = _root(spark)
    inv_pay = read_table(spark, odd_dir, "inv_pay")
    # A store-day is split when it outgrows a task; here a task holds very little.
    small = {"spark.sql.adaptive.coalescePartitions.enabled": "false",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}
    for key, value in small.items():
        spark.conf.set(key, value)
    try:
        out = refresh.ingest_facts({"inv_pay": inv_pay}, root)
        counts = {(r["store"], r["dt"]): (r["rows_read"], r["rows_kept"]) for r in out.collect()}
    finally:
        for key in small:
            spark.conf.unset(key)
    (store, day), (read, kept) = max(counts.items(), key=lambda kv: kv[1][0])
    assert read > 80
    files = (spark.read.parquet(f"{root}/inv_pay")
             .where((F.col("store") == store) & (F.col("dt") == day))
             .select(F.input_file_name()).distinct().count())
    assert files >= 2
    distinct = inv_pay.where((F.col("store") == store) & (F.col("pay_date") == day)).distinct()
    assert kept == distinct.count()


def test_reports_from_the_fact_store_skip_deduplication_and_agree(spark, odd_dir):
    root = _root(spark)
    raw = read_facts(spark, odd_dir)
    names = ("inv_pay", "invoice", "pay_out", "action_log")
    refresh.ingest_facts(dict(zip(names, raw)), root).collect()
    stored = [read_fact_store(spark, root, n) for n in names]
    def exchanges(df):
        plan = df._jdf.queryExecution().executedPlan().toString()
        return plan.count("Exchange hashpartitioning(")

    fast = summary.drawer_summary(*stored, deduplicated=True)
    # Without the two de-duplication shuffles (tender and action lines).
    assert exchanges(fast) == exchanges(summary.drawer_summary(*raw)) - 2
    assert rows_of(fast) == rows_of(summary.drawer_summary(*raw))
    parm = read_table(spark, odd_dir, "system_parm")
    doc_fast = documents.report_document(*stored, parm, deduplicated=True)
    assert rows_of(doc_fast.select("store", "dt", "ws", "measures.*")) == rows_of(
        documents.report_document(*raw, parm).select("store", "dt", "ws", "measures.*"))


def test_full_refresh_clears_a_store_day_that_left_all_facts(spark, tmp_path):
    both = [a.unionByName(b) for a, b in zip(facts(spark), facts(spark, store="S2"))]
    empty = settings(spark, [])
    refresh.refresh_store_days(spark, *both, empty, str(tmp_path))
    refresh.refresh_store_days(spark, *facts(spark), empty, str(tmp_path))
    table = spark.read.parquet(str(tmp_path / "invoice_stats"))
    assert {r["store"] for r in table.where("num_txn is not null").collect()} == {"S1"}


def test_loading_again_replaces_the_loaded_store_days_only(spark, tmp_path):
    first, other = facts(spark)[0], facts(spark, store="S2")[0]
    refresh.ingest_facts({"inv_pay": first.unionByName(other)}, str(tmp_path))
    fewer = other.where("pay_id <= 2")
    counts = refresh.ingest_facts({"inv_pay": fewer.unionByName(fewer)}, str(tmp_path)).collect()
    assert [(r["store"], r["rows_read"], r["rows_kept"]) for r in counts] == [("S2", 4, 2)]
    stored = read_fact_store(spark, str(tmp_path), "inv_pay")
    assert rows_of(stored) == rows_of(first.unionByName(fewer))
    raw = spark.read.parquet(str(tmp_path / "inv_pay"))
    assert {"store", "dt", "ws", "emp"} <= set(raw.columns)


def test_a_new_table_is_committed_as_a_whole(spark, tmp_path):
    """Replacing store-days one by one leaves no mark of a finished write on the table."""
    row = spark.createDataFrame([("S1", dt.date(2014, 1, 4), 1)], "store string, dt date, n int")
    staging.write_store_days(row, str(tmp_path / "table"))
    assert (tmp_path / "table" / "_SUCCESS").exists()


def _writers(path):
    """The tasks that wrote the files under ``path``."""
    return {file.name.split("-")[1] for file in path.rglob("part-*")}


def test_small_store_days_are_written_by_several_tasks(spark, tmp_path):
    rows = [(f"S{i}", dt.date(2014, 1, 4), i) for i in range(40)]
    staging.write_store_days(spark.createDataFrame(rows, "store string, dt date, n int"),
                             str(tmp_path / "table"))
    assert len(_writers(tmp_path / "table")) > 4


def test_staged_tables_do_not_shuffle_their_shared_sums_again(spark):
    def shuffles(df):
        return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(")

    inv_pay, invoice, pay_out, action_log = facts(spark)
    tenders, invoices = shared = refresh.shared_sums(inv_pay, invoice)
    try:
        assert tenders.count() and invoices.count()
        frames = refresh._staged(*shared, pay_out, action_log, settings(spark, []))
        for sums, names in ((tenders, ("payments_by_method", "sales_and_rounding", "coupon_totals")),
                            (invoices, ("invoice_stats", "first_employee"))):
            for name in names:
                written = spread(frames[name], *staging.PARTITION_COLUMNS)
                assert shuffles(written) == shuffles(sums.select("*")) > 0, name
    finally:
        for sums in shared:
            sums.unpersist()


def test_small_facts_are_loaded_by_several_tasks(spark, tmp_path):
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging, None)
    payouts = facts(spark)[2]
    many = payouts.crossJoin(spark.range(40)).withColumn(
        "store", F.concat(F.lit("S"), F.col("id"))).drop("id")
    refresh.ingest_facts({"pay_out": many}, str(tmp_path))
    assert len(_writers(tmp_path / "pay_out")) > 4
    assert spark.conf.get(merging, None) == before


def test_small_documents_are_written_by_several_tasks(spark, tmp_path):
    rows = [(f"S{i}", dt.date(2014, 1, 4), ws, i) for i in range(40) for ws in ("01", "02")]
    docs = spark.createDataFrame(rows, "store string, dt date, ws string, n int")
    exports.export_json(docs, str(tmp_path / "json"))
    assert len(_writers(tmp_path / "json")) > 4
    assert len(list((tmp_path / "json").rglob("part-*"))) == len(rows)
    assert rows_of(exports.import_json(spark, str(tmp_path / "json"), docs.schema)) == rows_of(docs)


def test_emptied_store_days_are_cleared_in_the_same_write(spark, tmp_path):
    path = str(tmp_path / "table")
    rows = [(f"S{i}", dt.date(2014, 1, 4), i) for i in range(6)]
    schema = "store string, dt date, n int"
    staging.write_store_days(spark.createDataFrame(rows, schema), path)
    covered = spark.createDataFrame(rows[:5], schema)
    new = spark.createDataFrame([("S0", dt.date(2014, 1, 4), 10)], schema)
    for _ in range(2):
        staging.replace_store_days(spark, new, path, covered)
        left = staging.read_staged(spark, path, new.schema).collect()
        assert sorted((r["store"], r["n"]) for r in left) == [("S0", 10), ("S5", 5)]


def test_closing_twice_replaces_and_never_adds(spark, tmp_path):
    for name, schema in TABLES.items():
        rows = facts(spark)[FACT_TABLES.index(name)] if name in FACT_TABLES \
            else spark.createDataFrame([], schema)
        rows.write.parquet(str(tmp_path / f"{name}.parquet"))
    root = str(tmp_path / "close")
    first, second = (rows_of(jobs.close_store_days(spark, str(tmp_path), root)) for _ in range(2))
    assert first == second and sum(first.values()) == 1
    assert spark.read.parquet(f"{root}/open_drawers").count() == 1
    assert spark.read.text(f"{root}/receipts", wholetext=True).count() == 1
