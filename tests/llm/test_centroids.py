"""Centroid clustering against plain integer arithmetic over all vectors."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from drawer_analytics.llm.centroids import cluster, subvector_blocks, whole_steps


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def by_hand(vectors: list[tuple[int, list[int]]], k: int, rounds: int) -> list[tuple]:
    centroids = [v for _, v in sorted(vectors, key=lambda r: (sha(f"2:{r[0]}"), r[1]))[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        groups: dict[int, list] = {}
        for _, v in vectors:
            groups.setdefault(nearest(v)[1], []).append(v)
        for c, members in groups.items():
            centroids[c] = [sum(x) // len(members) for x in zip(*members)]
    found = [(i, *nearest(v)) for i, v in vectors]
    return sorted((i, c, d, sum(q for _, q, e in found if e == c), sum(q for _, q, _ in found),
                   sha(",".join(map(str, centroids[c])))) for i, d, c in found)


def test_clusters_equal_those_by_hand(spark):
    rng = random.Random(3)
    vectors = [(i, [rng.randrange(-9, 9) for _ in range(6)]) for i in range(300)]
    vectors += [(i, vectors[0][1]) for i in range(300, 500)] + [(7, vectors[7][1])]
    table = spark.createDataFrame(vectors, "vec_id long, vector array<long>").repartition(5)
    assert sorted(map(tuple, cluster(table, 6, 8, 4).collect())) == by_hand(vectors, 8, 4)


def test_fewer_vectors_than_centroids(spark):
    table = spark.createDataFrame([(1, [5, -5]), (2, [5, -5]), (3, None)],
                                  "vec_id long, vector array<long>")
    rows = cluster(table, 2, 40, 2).collect()
    assert sorted((r["vec_id"], r["cluster"], r["distance"]) for r in rows) == [(1, 0, 0), (2, 0, 0)]
    assert cluster(table.limit(0), 2, 40, 2).count() == 0


def test_only_whole_finite_vectors_count(spark):
    rows = [[0.5, -0.001], [1.0], None, [None, 1.0], [math.nan, 1.0], [math.inf, 1.0], [1e300, 0.0]]
    table = spark.createDataFrame([(r,) for r in rows], "embedding array<double>")
    found = [r[0] for r in table.select(whole_steps("embedding", 2)).collect()]
    assert found == [[128, -1]] + [None] * 6


@given(st.integers(1, 7), st.lists(st.integers(-3, 3), min_size=1, max_size=200))
@settings(max_examples=100, deadline=None)
def test_codes_lead_back_to_the_vectors(width, values):
    vectors = np.resize(np.array(values, "<i4"), (len(values), width))
    blocks = [found[codes] for found, codes in subvector_blocks(vectors)]
    assert (np.concatenate(blocks, axis=1) == vectors).all()
