"""Loading and refreshing: the conformed fact store and the staged aggregates.

``ingest_facts`` writes each fact table, copies removed, partitioned by
store and business date. ``refresh_store_days`` rebuilds the staged
aggregates of chosen store-days (all of them by default) and replaces
exactly those partitions. ``late_rows`` finds the store-days that received
rows since the last run, so that only they are rebuilt.
"""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import K
from ..operators import aggregates as agg
from ..operators import conform
from ..session import spread, stored
from ..sources import staging
from ..sources.schemas import FACT_KEYS, FACT_TABLES, conformed_names

# Staged tables a refresh rebuilds, in refresh order.
STAGED_TABLES = ("payments_by_method", "payouts_by_cashier", "sales_and_rounding",
                 "invoice_stats", "first_employee", "actions_by_operator", "coupon_totals",
                 "header_params")


def ingest_facts(facts: dict[str, DataFrame], root: str) -> DataFrame:
    """Write the conformed fact store; return rows read and kept per store-day.

    Each fact names its business date, workstation and employee ``dt``, ``ws``
    and ``emp``; other columns are as declared. Copies of a row are combined
    before the shuffle that removes them, and the write splits a store-day too
    large for one task by its size. Re-loading replaces the loaded store-days
    only.
    """
    counts = []
    for name, raw in facts.items():
        path = f"{root.rstrip('/')}/{name}"
        df = raw.withColumnsRenamed(conformed_names(name))
        staging.write_fact_days(df.distinct(), path)
        read = df.groupBy("store", "dt").agg(F.count(F.lit(1)).alias("rows_read"))
        written = (staging.read_staged(df.sparkSession, path, df.schema)
                   .groupBy("store", "dt").agg(F.count(F.lit(1)).alias("rows_kept")))
        counts.append(read.join(written, ["store", "dt"], "left")
                      .select(F.lit(name).alias("fact"), "store", "dt", "rows_read", "rows_kept"))
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out


def fact_store_days(inv_pay: DataFrame, invoice: DataFrame, pay_out: DataFrame,
                    action_log: DataFrame) -> DataFrame:
    """Every ``(store, dt)`` present in any fact."""
    parts = [df.select("store", F.col(FACT_KEYS[n][1]).alias("dt"))
             for n, df in zip(FACT_TABLES, (inv_pay, invoice, pay_out, action_log))]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def staged_frames(inv_pay: DataFrame, invoice: DataFrame, pay_out: DataFrame,
                  action_log: DataFrame, system_parm: DataFrame) -> dict[str, DataFrame]:
    """The staged aggregates, each exactly as its own job computes it."""
    return _staged(agg.tender_sums(inv_pay), agg.invoice_totals(invoice), pay_out, action_log,
                   system_parm)


def _staged(tenders: DataFrame, invoices: DataFrame, pay_out: DataFrame,
            action_log: DataFrame, system_parm: DataFrame) -> dict[str, DataFrame]:
    return {
        "payments_by_method": tenders.drop("payment_discount"),
        "payouts_by_cashier": agg.payouts_by_cashier(pay_out),
        "sales_and_rounding": agg.drawer_sales(tenders),
        "invoice_stats": invoices.select(
            *K, F.col("n_inv").alias("num_txn"), agg.hhmmss(F.col("first_time")).alias("start_time"),
            "tax1", "tax2"),
        "first_employee": agg.opener(invoices),
        "actions_by_operator": agg.actions_by_operator(action_log),
        "coupon_totals": agg.drawer_coupons(tenders),
        "header_params": conform.header_params(system_parm)
        .withColumn("dt", F.lit(None).cast("date")),
    }


def shared_sums(inv_pay: DataFrame, invoice: DataFrame) -> list[DataFrame]:
    """The tender sums, which three staged tables read, and the invoice totals, which two read.

    Each is computed once and kept dealt out by store-day, as the tables are
    written, so that none of them shuffles it again.
    """
    return [spread(sums, *staging.PARTITION_COLUMNS).persist()
            for sums in (agg.tender_sums(inv_pay), agg.invoice_totals(invoice))]


def _restrict(df: DataFrame, dt: str, days: DataFrame, stores: list, dates: list) -> DataFrame:
    """Rows of ``df`` on ``days``; the IN lists reach the scan and prune it."""
    df = df.where(F.col("store").isin(stores) & F.col(dt).isin(dates))
    keys = days.select(F.col("store").alias("_s"), F.col("dt").alias("_d"))
    return df.join(keys, (df["store"] == keys["_s"]) & (df[dt] == keys["_d"]), "left_semi")


def refresh_store_days(spark: SparkSession, inv_pay: DataFrame, invoice: DataFrame,
                       pay_out: DataFrame, action_log: DataFrame, system_parm: DataFrame,
                       root: str, store_days: DataFrame | None = None,
                       whole_tables: bool = False, parallel_writes: int = 4) -> DataFrame:
    """Rebuild the staged tables for ``store_days`` (default: every store-day
    of the facts) and replace exactly those partitions under ``root``.

    Facts are cut to the chosen store-days before aggregating (a left-semi
    join, broadcast by Spark when the list is small), so a late-row refresh
    reads and aggregates only its days. Header settings are store-level rows
    (``dt`` NULL) and are refreshed for every store with settings. Returns
    ``staged_table, store, dt, rows`` for the refreshed store-days.

    A refresh of everything also covers store-days that are staged but have left
    all facts, so their old rows go. ``whole_tables`` overwrites each staged
    table entirely instead (a full rebuild).
    """
    facts = (inv_pay, invoice, pay_out, action_log)
    if store_days is None:
        days = stored(fact_store_days(*facts), "store-days")
    else:
        days = stored(store_days.select("store", "dt").distinct(), "store-days")
        # The refreshed stores and dates: bounded by stores and business days.
        bounds = days.agg(F.collect_set("store").alias("s"), F.collect_set("dt").alias("d")).first()
        stores, dates = list(bounds["s"]), list(bounds["d"])
        facts = tuple(_restrict(df, FACT_KEYS[n][1], days, stores, dates)
                      for n, df in zip(FACT_TABLES, facts))
    shared = shared_sums(*facts[:2])
    frames = _staged(*shared, *facts[2:], system_parm)
    header_days = system_parm.select("store").distinct().withColumn("dt", F.lit(None).cast("date"))

    def rebuild(name: str) -> DataFrame:
        df = frames[name]
        covered = header_days if name == "header_params" else days
        path = f"{root.rstrip('/')}/{name}"
        if whole_tables:
            staging.overwrite_table(df, path)
        elif store_days is None:
            staging.replace_store_days(
                spark, df, path, staging.staged_days(spark, path, df.schema, covered))
        else:
            staging.replace_store_days(spark, df, path, covered)
        rows = staging.read_staged(spark, path, df.schema)
        return (rows.join(covered, staging.same_store_day(rows, covered), "left_semi")
                .groupBy("store", "dt").agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(name).alias("staged_table"), "store", "dt", "rows"))

    # The staged tables are independent: their writes run as concurrent
    # Spark jobs, sharing the cluster rather than waiting on each other.
    with ThreadPoolExecutor(max_workers=parallel_writes) as pool:
        results = list(pool.map(rebuild, STAGED_TABLES))
    for sums in shared:
        sums.unpersist()
    out = results[0]
    for part in results[1:]:
        out = out.unionByName(part)
    return out


LAST_RUN = _dt.datetime(2026, 11, 30, 0, 0, 0, tzinfo=_dt.timezone.utc)


def late_rows(inv_pay: DataFrame, invoice: DataFrame, pay_out: DataFrame,
              action_log: DataFrame, since: _dt.datetime = LAST_RUN) -> DataFrame:
    """Store-days with rows loaded at or after ``since``: ``store, dt, new_rows``.

    The load-time filter reaches the Parquet scans; copies of a row count
    once.
    """
    parts = []
    for name, df in zip(FACT_TABLES, (inv_pay, invoice, pay_out, action_log)):
        row_id, dt, _, _ = FACT_KEYS[name]
        fresh = df.where(F.col("loaded_at") >= F.lit(since))
        parts.append(fresh.select(F.lit(name).alias("fact"), F.col(row_id).alias("row_id"),
                                  "store", F.col(dt).alias("dt")))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return (rows.distinct().groupBy("store", "dt")
            .agg(F.count(F.lit(1)).alias("new_rows")))
