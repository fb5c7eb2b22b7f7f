"""Dataset manifests against a tree built by hand."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from drawer_analytics.llm.manifest import prove_rows, root_from, row_digest


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The last node and, for every first one, the digests left and right of its way."""
    ways: list[list[tuple[str, str]]] = [[] for _ in nodes]
    below = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for at in run:
                for leaf in below[at]:
                    ways[leaf].append(("".join(nodes[run.start:at]), "".join(nodes[at + 1:run.stop])))
        below = [[leaf for at in run for leaf in below[at]] for run in runs]
        nodes = [sha(*(nodes[at] for at in run)) for run in runs]
    return nodes[0], ways


def by_hand(rows: list[tuple]) -> set[tuple]:
    """``rows`` hold an id, a part and a leaf."""
    parts = sorted({r[1] for r in rows}, key=lambda p: (p is not None, (p or "").encode()))
    ordered = {p: sorted((r for r in rows if r[1] == p), key=lambda r: (r[0] is not None, r[0] or 0, r[2]))
               for p in parts}
    trees = {p: climb([r[2] for r in ordered[p]]) for p in parts}
    root, above = climb([trees[p][0] for p in parts])
    return {(*row, trees[p][0], root, tuple(way + over))
            for p, over in zip(parts, above) for row, way in zip(ordered[p], trees[p][1])}


@pytest.mark.parametrize("sizes", [
    {"a": 1}, {"a": 9, None: 1, "": 8}, {"a": 513, "b": 512, "é": 65, "z": 2},
    {f"p{i}": 1 for i in range(600)}], ids=["one", "small", "blocks", "parts"])
def test_proofs_equal_those_by_hand(spark, sizes):
    rows = [(i * 7 % 1009, part, sha(str(i), str(part))) for part, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame(rows, "id long, part string, leaf string").repartition(3)
    proved = prove_rows(table, "part", "id", "leaf")
    found = {(*r[:5], tuple(map(tuple, r["proof"]))) for r in proved.collect()}
    assert found == by_hand(rows)
    assert proved.where(root_from("leaf", "proof") != F.col("root")).count() == 0
    assert proved.where(root_from(F.sha2("leaf", 256), "proof") == F.col("root")).count() == 0


def test_rows_with_clashing_names_nulls_and_repeats(spark):
    rows = [(None, "x", sha("n"), "a", 1), (2, "x", sha("r"), "b", 2), (2, "x", sha("r"), "b", 2)]
    table = spark.createDataFrame(rows, "rank long, part string, hash string, root string, row int")
    found = prove_rows(table, "part", "rank", "hash").collect()
    want = climb([sha("n"), sha("r"), sha("r")])[0]
    assert [r["root"] for r in found] == [want] * 3
    assert sorted(r["row"] for r in found) == [1, 2, 2]
    assert prove_rows(table.limit(0), "part", "rank", "hash").count() == 0


def test_values_cannot_run_into_each_other(spark):
    rows = [("ab", "c"), ("a", "bc"), (None, "abc"), ("", "abc"), ("-", "abc"), ("é", None)]
    table = spark.createDataFrame(rows, "a string, b string")
    found = [r[0] for r in table.select(row_digest("a", "b")).collect()]
    assert len(set(found)) == len(rows)
    assert found[0] == sha("2:ab1:c") and found[5] == sha("2:é-")
