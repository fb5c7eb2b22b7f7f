"""Link vectors by cosine similarity, comparing all of them in tiles.

Vectors are scaled to length one and rounded to 8-bit codes.  How far rounding
moved each vector is known exactly, which bounds the error of any product of
codes: ``x.y`` lies within ``|e_x| + |e_y| + |e_x||e_y|`` of it.  Only pairs
whose interval holds the threshold are computed again in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components, roots
from .tables import read, stored

PAIRS_AT_ONCE = 1 << 21
TILE_VALUES = 1 << 21
MIN_TILES, SMALL_TILE = 8, 2048
SCHEMA = "a long, b long, n long"


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes of unit vectors, the scale of each row and how far it was moved."""
    scale = np.abs(vectors).max(axis=1) / 127
    codes = np.rint(vectors / scale[:, None]).astype("i1")
    return codes, scale, np.linalg.norm(vectors - codes * scale[:, None], axis=1)


def close_pairs(left: np.ndarray, right: np.ndarray, threshold: float):
    """Yield row numbers (i, j) of all pairs at or above the cosine ``threshold``."""
    unit = [x / np.linalg.norm(x, axis=1, keepdims=True) for x in (left, right)]
    (a, a_scale, a_off), (b, b_scale, b_off) = map(quantise, unit)
    # Single precision holds sums of products of codes exactly up to 1040 dimensions
    # and rounds by far less than the slack beyond.
    wide = b.astype("f4").T
    stripe = max(1, PAIRS_AT_ONCE // max(1, len(b)))
    for start in range(0, len(a), stripe):
        rows = slice(start, start + stripe)
        about = (a[rows].astype("f4") @ wide) * (a_scale[rows, None] * b_scale).astype("f4")
        off = (a_off[rows, None] + b_off * (1 + a_off[rows, None]) + 1e-5).astype("f4")
        i, j = np.nonzero(about + off >= threshold)
        unsure = about[i, j] - off[i, j] < threshold
        sure = ~unsure
        exact = np.einsum("ij,ij->i", unit[0][start + i[unsure]], unit[1][j[unsure]])
        sure[unsure] = exact >= threshold
        yield start + i[sure], j[sure]


def similarity_links(vectors: DataFrame, threshold: float, tile_rows: int | None) -> DataFrame:
    """Links between distinct vectors: rows (``a``, ``b``, ``n``).

    ``vectors`` holds ``id``, ``vector`` (finite, not zero, distinct) and ``copies``.
    Rows with ``b`` join ids that are linked, directly or not; rows without give
    ``n``, copies of other vectors linked to ``a`` in one pair of tiles.  A task
    compares two tiles and sends out rows in proportion to them, not to their pairs.

    Vectors of each width have tiles of their own, and each is sent once per tile.
    Tiles are large, so that a task computes far longer than it reads; few
    vectors are cut in up to ``MIN_TILES`` tiles, to keep all cores busy.
    """
    n, width = F.col("_n"), F.size("vector").alias("width")
    most = F.lit(tile_rows) if tile_rows else F.greatest(F.lit(1), F.floor(TILE_VALUES / F.col("width")))
    tiles = stored(vectors.groupBy(width).agg(F.count("*").alias("_n")).select("width", F.greatest(
        F.ceil(n / most), F.least(F.lit(MIN_TILES), F.floor(n / SMALL_TILE))).cast("int").alias("tiles")),
        "tile-numbers")
    placed = (vectors.withColumn("width", width).join(tiles, "width")
              .withColumn("tile", F.pmod(F.xxhash64("id"), "tiles").cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
              .withColumns({"low": F.least("tile", "other"), "high": F.greatest("tile", "other")})
              .drop("other", "tiles"))

    def compare(pair: pa.Table) -> pa.Table:
        same = pair["low"][0].as_py() == pair["high"][0].as_py()
        in_low = pair["tile"].to_numpy() == pair["low"][0].as_py()
        ids, copies = pair["id"].to_numpy(), pair["copies"].to_numpy()
        values = pair["vector"].combine_chunks()
        values = values.flatten().to_numpy(zero_copy_only=False).astype("f8").reshape(len(ids), -1)
        first = np.flatnonzero(in_low)
        second = first if same else np.flatnonzero(~in_low)
        linked, root = np.zeros(len(ids), "i8"), np.arange(len(ids))
        for i, j in close_pairs(values[first], values[second], threshold):
            i, j = first[i], second[j]
            if same:
                i, j = i[i != j], j[i != j]
            if not len(i):
                continue
            np.add.at(linked, i, copies[j])
            if not same:
                np.add.at(linked, j, copies[i])
            root = roots(np.append(np.arange(len(ids)), i), np.append(root, j), len(ids))
        joined, counted = np.flatnonzero(root != np.arange(len(ids))), np.flatnonzero(linked)
        none = pa.nulls(len(joined), pa.int64())
        return pa.table({
            "a": np.append(ids[joined], ids[counted]),
            "b": pa.chunked_array([pa.array(ids[root[joined]]),
                                   pa.nulls(len(counted), pa.int64())]),
            "n": pa.chunked_array([none, pa.array(linked[counted])])})

    return placed.groupBy("width", "low", "high").applyInArrow(compare, SCHEMA)


def link_embeddings(table: DataFrame, threshold: float = 0.9,
                    tile_rows: int | None = None) -> DataFrame:
    """``table`` with ``n_links``, ``component_id`` and ``kept`` for each vector.

    Needs ``vec_id`` and ``embedding``; vectors of different lengths never link.
    A vector that is null, empty, zero or holds a null or non-finite component
    links with nothing.  Equal vectors are compared once and count as linked.
    ``component_id`` is the smallest id reachable; ``kept`` marks that vector.
    Other columns stay, save any named like the three added ones.  A tile holds
    ``tile_rows`` vectors, or as many as have ``TILE_VALUES`` components in all.
    """
    own = [c for c in table.columns if c not in ("n_links", "component_id", "kept")]
    numbers = F.col("embedding").cast("array<double>")
    usable = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) != float("inf"))) & F.exists(numbers, lambda x: x != 0)
    vector = F.when(usable, numbers)
    distinct = stored(
        table.select("vec_id", vector.alias("vector")).where("vector is not null")
        .groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")),
        "distinct-vectors")
    links = stored(similarity_links(distinct, threshold, tile_rows), "vector-links")
    counts = links.where("b is null").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    groups = connected_components(links.where("b is not null").select("a", "b"))
    found = (distinct.join(counts, "id", "left")
             .join(groups.withColumnRenamed("node", "id"), "id", "left")
             .select(F.col("vector").alias("_vector"),
                     (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    return (table.select(F.struct(*own).alias("_row"), vector.alias("_own"))
            .join(found, F.col("_own") == F.col("_vector"), "left")
            .select("_row.*", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "_row.vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def linked_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all vectors at a cosine of 0.9."""
    return link_embeddings(read(spark, data_dir, "embeddings").select("vec_id", "embedding"))
