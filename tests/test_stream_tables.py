"""Tables that streams add to: every batch counts once, in few files."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from drawer_analytics.plans.requests import request_history
from drawer_analytics.sources.tables import read_table
from drawer_analytics.streaming import history_stream, sink
from drawer_analytics.streaming.sink import BatchTable, MergedResult

from .compare import rows_of

COUNTS = StructType([StructField("key", StringType()), StructField("n", LongType())])


def added(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def totals(table, spark, **bounds):
    return {r["key"]: r["n"] for r in added(table.read(spark, **bounds)).collect()}


def test_batches_are_merged_and_repeated_ones_count_once(spark, tmp_path):
    def batch(n):
        return spark.createDataFrame([("all", 1), (f"{n % 2}", n)], COUNTS).coalesce(1)

    table = BatchTable(str(tmp_path), COUNTS, added, fan=2)
    for n in range(8):
        table.append(batch(n), n)
        if n in (3, 6):
            # A run that starts again repeats its last batch; its known keys are still there.
            table = BatchTable(str(tmp_path), COUNTS, added, fan=2)
            assert totals(table, spark, before=n)["all"] == n
            table.append(batch(n), n)
        assert totals(table, spark) == {
            "all": n + 1, "0": sum(range(0, n + 1, 2)), **({"1": sum(range(1, n + 1, 2))} if n else {})}
    assert len(table.read(spark).inputFiles()) == 1
    assert len(os.listdir(tmp_path)) < 2 * 8 - 1


def test_no_batches_give_no_rows(spark, tmp_path):
    assert BatchTable(str(tmp_path / "none"), COUNTS, added).read(spark).count() == 0


def test_history_stream_equals_the_batch_job(spark, odd_dir, tmp_path):
    """Events arrive in two files, all of the first again in the second."""
    events = read_table(spark, odd_dir, "queue_events")
    landing = str(tmp_path / "landing")
    for part in (events.where("request_id % 3 = 0 or seq = 2"), events):
        part.coalesce(1).write.mode("append").parquet(landing)
        history_stream.start_history_stream(spark, landing, str(tmp_path)).awaitTermination()
    assert rows_of(history_stream.read_history(spark, str(tmp_path))) == rows_of(
        request_history(events))


def test_a_large_batch_is_compared_in_more_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sink, "ROWS_PER_TASK", 20, raising=False)
    keys = StructType([StructField("id", LongType())])
    files = []

    def summarise(new):
        files.append(len(new.inputFiles()))
        return new.select(F.lit("all").alias("key"), F.lit(1).cast("long").alias("n"))

    result = MergedResult(str(tmp_path), keys, "id", COUNTS, summarise, added)
    rows = spark.range(800)
    result(rows.unionByName(rows), 0)
    result(spark.range(400, 1000), 1)
    assert [r["n"] for r in result.read(spark).collect()] == [1000]
    assert files[0] > 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
