"""Nest rows into maps under key columns, one output row per outer group.

``nest_by_keys`` turns ``(k1, ..., kn, v...)`` rows into
``{k1: {k2: ... {kn: leaf}}}`` where the leaf is a struct of the remaining
columns or, when no column remains, the last key again. ``nest_to_lookup``
ends one level earlier, with the last key as a plain value. Duplicate keys keep
the row that comes last by an explicit order.

Rows are brought together by outer group once; every level then nests within
that partitioning, innermost first. The outer ``group`` columns are never
nested: callers choose a group (a drawer, a store) whose rows are bounded, and
no row ever holds a whole table. Map keys cannot be NULL in Spark, so a NULL key
is written ``\\N``; a key that itself starts with a backslash gets one more.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _key(c: str) -> Column:
    text = F.col(c).cast("string")
    return (F.when(text.isNull(), F.lit("\\N"))
            .when(text.startswith("\\"), F.concat(F.lit("\\"), text)).otherwise(text))


def _nest(df: DataFrame, group: Sequence[str], keys: Sequence[str], leaf: Column,
          order: Sequence[str], name: str) -> DataFrame:
    levels = [f"_k{i}" for i in range(len(keys))]
    rows = df.select(*group, *[_key(k).alias(a) for k, a in zip(keys, levels)],
                     leaf.alias("_v"), F.struct(*order).alias("_o"))
    cur = ((rows.repartition(*group) if group else rows)
           .groupBy(*group, *levels).agg(F.max_by("_v", "_o").alias("_v")))
    for depth in reversed(range(len(levels))):
        entry = F.struct(F.col(levels[depth]).alias("key"), F.col("_v").alias("value"))
        cur = (cur.groupBy(*group, *levels[:depth])
               .agg(F.map_from_entries(F.collect_list(entry)).alias("_v")))
    return cur.select(*group, F.col("_v").alias(name))


def nest_by_keys(df: DataFrame, group: Sequence[str], keys: Sequence[str],
                 order: Sequence[str], name: str = "nested") -> DataFrame:
    """One row per ``group`` with ``name``: maps nested by ``keys``.

    ``order`` decides which duplicate is last: the row with the greatest
    ``order`` values wins. Leaves are structs of the columns outside ``group``
    and ``keys``, or the last key where there are none.
    """
    if not keys:
        raise ValueError("nest_by_keys needs at least one key column")
    rest = [c for c in df.columns if c not in group and c not in keys]
    leaf = F.struct(*rest) if rest else F.col(keys[-1])
    return _nest(df, group, keys, leaf, order, name)


def nest_to_lookup(df: DataFrame, group: Sequence[str], keys: Sequence[str],
                   name: str = "lookup") -> DataFrame:
    """Nest by all ``keys`` but the last, which is the plain value.

    Among duplicates the greatest value wins. Other columns are left out.
    """
    if len(keys) < 2:
        raise ValueError("a lookup needs two or more key columns")
    return _nest(df, group, keys[:-1], F.col(keys[-1]), [keys[-1]], name)
