"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drawer_analytics.session import shared_root


def roots(left: np.ndarray, right: np.ndarray, n: int) -> np.ndarray:
    """The smallest member of each of ``n`` nodes' components, for links between them.

    Used inside tasks to reduce the links of one block to one per node.
    """
    root = np.arange(n)
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked to, directly or not.

    ``links`` holds two columns of whole numbers, in either direction, repeats
    allowed; nodes without a link to another get no row.  Each round replaces a
    node's links by ones to smaller nodes until each has a single link, to the
    smallest.  Rounds grow with the logarithm of the longest chain.  The larger
    node is the key, so a node with very many partners is no hot key, and each
    round is checkpointed.
    """
    shared_root(links.sparkSession)
    a, b = links.columns
    edges = (links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to"))
             .where("node > to").distinct().checkpoint())
    state = None
    while True:
        summary = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)")))
        if (now := summary.first()) == state:
            return edges.withColumnRenamed("to", "component")
        state = now
        lowest = edges.groupBy("node").agg(F.min("to").alias("low"))
        moved = edges.join(lowest, "node").select(
            F.when(F.col("to") == F.col("low"), F.col("node")).otherwise(F.col("to")).alias("node"),
            F.col("low").alias("to"))
        further = lowest.select(F.col("node").alias("to"), F.col("low").alias("next"))
        # A node whose smallest partner has a smaller one itself is linked to that.
        edges = (moved.unionByName(lowest.withColumnRenamed("low", "to"))
                 .join(further, "to", "left")
                 .select("node", F.coalesce("next", "to").alias("to")).distinct().checkpoint())
