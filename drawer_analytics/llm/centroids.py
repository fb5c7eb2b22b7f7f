"""Centroid clustering of integer vectors, exact in every distance and mean.

Vectors are stored once in encoded chunks.  In a chunk, a block of dimensions is
replaced by codes into the distinct subvectors that occur there.  A round works out
the distance of each distinct subvector to its part of every centroid once; a
vector's distance to a centroid is the sum of these by its codes.  Only sums per
centroid leave a task, so nothing that grows with the data is shuffled or sent to
the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read, stored

LARGEST = 1 << 27
"""Components below this keep squared distances within 64 bits."""
CHUNK_ROWS = 1 << 14
BLOCKS = pa.list_(pa.struct([("subvectors", pa.binary()), ("codes", pa.binary())]))
CHUNKS = "ids array<long>, blocks array<struct<subvectors: binary, codes: binary>>"


def subvector_blocks(vectors: np.ndarray, repeats: int = 4) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Cut the dimensions into blocks; each as its distinct subvectors and a code per vector.

    A block is halved until its subvectors occur ``repeats`` times on average, or
    until it is one dimension, so copied vectors stay whole and others are cut
    into parts that repeat.
    """
    if vectors.shape[1] == 1:
        found, codes = np.unique(vectors[:, 0], return_inverse=True)
        yield found[:, None], codes
        return
    rows = np.ascontiguousarray(vectors).view(f"V{vectors.itemsize * vectors.shape[1]}")[:, 0]
    _, first, codes = np.unique(rows, return_index=True, return_inverse=True)
    if len(first) * repeats <= len(vectors):
        yield vectors[first], codes
        return
    half = vectors.shape[1] // 2
    yield from subvector_blocks(vectors[:, :half], repeats)
    yield from subvector_blocks(vectors[:, half:], repeats)


def encode(vectors: DataFrame, dims: int) -> DataFrame:
    """``vec_id`` and ``vector`` (``dims`` integers) as encoded chunks of many vectors."""
    def chunks(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK_ROWS):
                part = batch.slice(at, CHUNK_ROWS)
                values = part.column(1).flatten().to_numpy().astype("<i4").reshape(-1, dims)
                blocks = [{"subvectors": found.tobytes(), "codes": codes.astype("<u2").tobytes()}
                          for found, codes in subvector_blocks(values)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.column(0).to_pylist()], pa.list_(pa.int64())),
                     pa.array([blocks], BLOCKS)], ["ids", "blocks"])

    return vectors.select("vec_id", "vector").mapInArrow(chunks, CHUNKS)


class Chunk:
    """The vectors of one encoded chunk, each assigned to its nearest centroid."""

    def __init__(self, ids: pa.Scalar, blocks: pa.Scalar, centroids: np.ndarray):
        self.ids = ids.values
        self._blocks = []
        distances = np.zeros((len(self.ids), len(centroids)), "i8")
        at = 0
        for block in blocks:
            codes = np.frombuffer(block["codes"].as_buffer(), "<u2")
            found = np.frombuffer(block["subvectors"].as_buffer(), "<i4").astype("i8")
            found = found.reshape(codes.max() + 1, -1)
            part = centroids[:, at:at + found.shape[1]]
            at += found.shape[1]
            # One dimension at a time: a table of subvectors by centroids is all it holds.
            table = sum((found[:, d, None] - part[None, :, d]) ** 2 for d in range(found.shape[1]))
            distances += table[codes]
            self._blocks.append((found, codes))
        self.cluster = distances.argmin(axis=1)
        self.distance = distances[np.arange(len(distances)), self.cluster]

    def sums(self, k: int) -> Iterator[tuple[int, int, int, list[int]]]:
        """For each centroid in use: number, vectors, total distance, componentwise sum."""
        n = np.bincount(self.cluster, minlength=k)
        total = np.zeros(k, "i8")
        np.add.at(total, self.cluster, self.distance)
        parts = []
        for found, codes in self._blocks:
            uses = np.bincount(self.cluster * len(found) + codes, minlength=k * len(found))
            parts.append(uses.reshape(k, -1) @ found)
        sums = np.concatenate(parts, axis=1)
        for c in np.flatnonzero(n):
            yield int(c), int(n[c]), int(total[c]), sums[c].tolist()


def assign(chunks: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id``, ``cluster`` and squared ``distance`` of every encoded vector."""
    def nearest(batches):
        for batch in batches:
            for ids, blocks in zip(*batch.columns):
                chunk = Chunk(ids, blocks, centroids)
                yield pa.record_batch([chunk.ids, pa.array(chunk.cluster, pa.int32()),
                                       pa.array(chunk.distance)], ["vec_id", "cluster", "distance"])

    return chunks.mapInArrow(nearest, "vec_id long, cluster int, distance long")


def cluster_sums(chunks: DataFrame, centroids: np.ndarray) -> DataFrame:
    """One row per centroid in use: ``cluster``, ``n``, ``distance`` and ``sums``, over all vectors."""
    k, dims = centroids.shape

    def add(batches):
        for batch in batches:
            rows = [row for ids, blocks in zip(*batch.columns)
                    for row in Chunk(ids, blocks, centroids).sums(k)]
            cluster, n, distance, sums = zip(*rows) if rows else [()] * 4
            yield pa.record_batch(
                [pa.array(cluster, pa.int32()), pa.array(n, pa.int64()), pa.array(distance, pa.int64()),
                 pa.array(sums, pa.list_(pa.int64()))], ["cluster", "n", "distance", "sums"])

    partial = chunks.mapInArrow(add, "cluster int, n long, distance long, sums array<long>")
    return partial.groupBy("cluster").agg(
        F.sum("n").alias("n"), F.sum("distance").alias("distance"),
        F.array(*(F.sum(F.get("sums", F.lit(d))) for d in range(dims))).alias("sums"))


def whole_steps(vector: str, dims: int, steps: int = 256) -> Column:
    """Each component as the integer ``floor(steps * x)``; null for vectors that can't be clustered.

    These are vectors of another length, with null or non-finite components, or
    with integers of ``LARGEST`` and more.
    """
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * steps))
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < LARGEST / steps))
    return F.when((F.size(vector) == dims) & usable, scaled)


def cluster(vectors: DataFrame, dims: int, k: int, rounds: int, seed: int = 2) -> DataFrame:
    """Cluster ``vec_id`` and ``vector`` (``dims`` integers); rows with a null vector are left out.

    The first centroids are the vectors of the ``k`` smallest hashes of seed and id,
    or all if there are fewer; a null id comes last.  Each round moves a centroid to the
    floor of its vectors' mean; unused ones stay.  Returns ``vec_id``, ``cluster``,
    ``distance`` (squared), ``cluster_inertia``, ``inertia`` and ``centroid_sha256``.
    Repeated rows count each time.  An empty table gives no rows.
    """
    vectors = vectors.where(F.col("vector").isNotNull())
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = vectors.orderBy(order.asc_nulls_last(), "vector").limit(k).collect()
    centroids = np.array([r["vector"] for r in first], "i8").reshape(-1, dims)
    chunks = stored(encode(vectors, dims), "vector-chunks")
    for _ in range(rounds):
        for row in cluster_sums(chunks, centroids).collect():
            centroids[row["cluster"]] = np.array(row["sums"]) // row["n"]
    totals = {r["cluster"]: r["distance"] for r in cluster_sums(chunks, centroids).collect()}
    facts = [(c, d, sum(totals.values()),
              hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest())
             for c, d in totals.items()]
    # One row per centroid, at most k.
    described = vectors.sparkSession.createDataFrame(
        facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assign(chunks, centroids).join(F.broadcast(described), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def clustered_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings of 64 components in 40 clusters after 5 rounds."""
    rows = read(spark, data_dir, "embeddings")
    return cluster(rows.select("vec_id", whole_steps("embedding", 64).alias("vector")), 64, 40, 5)
