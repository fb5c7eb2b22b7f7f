"""Rows delivered again in a later batch count once."""

from __future__ import annotations

from drawer_analytics.plans.summary import drawer_summary
from drawer_analytics.sources.schemas import FACT_TABLES
from drawer_analytics.streaming import summary_stream

from .compare import rows_of
from .worked import facts


def test_copies_in_separate_batches_count_once(spark, tmp_path):
    first, other = facts(spark), facts(spark, store="S2")
    landing = {name: str(tmp_path / name) for name in FACT_TABLES}
    for batch in (first, [a.unionByName(b) for a, b in zip(first, other)]):
        for name, rows in zip(FACT_TABLES, batch):
            rows.coalesce(1).write.mode("append").parquet(landing[name])
        summary_stream.start_summary_stream(spark, landing, str(tmp_path)).awaitTermination()
    expected = drawer_summary(*(a.unionByName(b) for a, b in zip(first, other)))
    assert rows_of(summary_stream.read_summary(spark, str(tmp_path))) == rows_of(expected)
