"""Nesting rows into maps: last duplicate wins, lookups, and a round trip."""

from __future__ import annotations

from pyspark.sql import functions as F

from .compare import rows_of
from drawer_analytics.operators.nesting import nest_by_keys, nest_to_lookup
from drawer_analytics.plans import jobs
from drawer_analytics.sources.tables import read_table


def test_last_duplicate_wins_and_null_keys_stay_apart(spark):
    rows = [("d1", "a", "x", 1, 10), ("d1", "a", "x", 2, 20), ("d1", None, "y", 1, 30),
            ("d1", "", "y", 1, 31), ("d1", "\\N", "y", 1, 32),
            ("d2", "b", "z", 5, 40)]
    df = spark.createDataFrame(rows, "g string, k1 string, k2 string, o int, v int")
    out = {r["g"]: r["nested"] for r in
           nest_by_keys(df, ["g"], ["k1", "k2"], ["o"]).collect()}
    assert out["d1"]["a"]["x"]["v"] == 20
    assert [out["d1"][k]["y"]["v"] for k in ("\\N", "", "\\\\N")] == [30, 31, 32]
    assert out["d2"]["b"]["z"].asDict() == {"o": 5, "v": 40}


def test_last_key_is_the_leaf_when_every_column_is_a_key(spark):
    df = spark.createDataFrame([("g", "a", "x")], "g string, k1 string, k2 string")
    assert nest_by_keys(df, ["g"], ["k1", "k2"], ["k2"]).first()["nested"] == {"a": {"x": "x"}}


def test_lookup_collapses_the_last_level(spark):
    df = spark.createDataFrame([("S1", "K1", "v1"), ("S1", "K2", "v2"), ("S2", "K1", None)],
                               "store string, field_id string, field_value string")
    out = {r["store"]: r["lookup"] for r in
           nest_to_lookup(df, ["store"], ["field_id", "field_value"]).collect()}
    assert out == {"S1": {"K1": "v1", "K2": "v2"}, "S2": {"K1": None}}


def test_nested_tenders_flatten_back_to_the_last_line_per_key(spark, odd_dir):
    nested = jobs.nest_by_keys(spark, odd_dir)
    flat = (nested.select("store", "pay_date", "workstation_id",
                          F.explode("tenders").alias("emp", "by_method"))
            .select("*", F.explode("by_method").alias("method", "by_invoice"))
            .select("*", F.explode("by_invoice").alias("invoice_no", "leaf"))
            .select("store", "pay_date", "workstation_id", "emp", "method",
                    F.col("invoice_no").cast("bigint").alias("invoice_no"), "leaf.pay_id"))
    inv_pay = read_table(spark, odd_dir, "inv_pay")
    key = ["store", "pay_date", "workstation_id", "emp", "method", "invoice_no"]
    expected = (inv_pay.select("store", "pay_date", "workstation_id",
                               F.coalesce("emp_num", F.lit("\\N")).alias("emp"),
                               F.coalesce("method", F.lit("\\N")).alias("method"),
                               "invoice_no", "loaded_at", "pay_id")
                .groupBy(*key).agg(F.max_by("pay_id", F.struct("loaded_at", "pay_id")).alias("pay_id")))
    assert rows_of(flat) == rows_of(expected)
