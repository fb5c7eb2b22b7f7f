"""A Merkle tree over a dataset, with a proof for every row.

Rows are leaves in their order within a part of the dataset.  Runs of ``FAN``
nodes become one node, whose digest is that of its children's digests, until one
node per part remains; these nodes form a last tree of the same kind.  Whoever
holds the root can check any row with the digests beside its way up.

The digits of a row's rank, written to base ``FAN``, name its way.  A block of
``FAN ** DEPTH`` rows is nested digit by digit into one row of structs, which holds
all proofs inside the block.  Blocks are the leaves of the next, much smaller
level of blocks; each learns its way above from there, one row per block.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import read, stored

FAN = 8
DEPTH = 3
BLOCK = FAN ** DEPTH


def digest(*parts: str | Column) -> Column:
    """The lowercase hex SHA-256 of texts put together."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def row_digest(*columns: str | Column) -> Column:
    """One digest of several values, told apart by their lengths; null is a value of its own."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                    for t in texts))


def ranked(nodes: DataFrame, *order: str) -> DataFrame:
    """Add ``rank`` (from 0) and ``size``, the number of nodes, within each ``part``.

    The order is cut into ranges, so that no task holds a whole part.
    """
    sorted_by = ["part", *order]
    rows = stored(nodes.repartitionByRange(*sorted_by).sortWithinPartitions(*sorted_by)
                  .withColumn("_at", F.monotonically_increasing_id())
                  .withColumn("_range", F.shiftright("_at", 33)), "ranked-nodes")
    ranges = (rows.groupBy("part", "_range").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
              .withColumns({"size": F.sum("_n").over(Window.partitionBy("part")),
                            "_upto": F.sum("_n").over(Window.partitionBy("part").orderBy("_range"))}))
    return (rows.join(ranges, ["part", "_range"])
            .withColumn("rank", F.col("_at") - F.col("_first") + F.col("_upto") - F.col("_n"))
            .select(*nodes.columns, "rank", "size"))


def _nested(nodes: DataFrame) -> DataFrame:
    """One row per block: ``part``, ``rank`` (of the block), ``size``, ``hash`` and ``children``."""
    digits = [f"_digit{k}" for k in range(DEPTH)]
    block = ["part", "_block", "size"]
    rows = nodes.select(
        "part", "size", "hash", F.col("row").alias("children"),
        F.expr(f"rank div {BLOCK}").alias("_block"),
        *(F.expr(f"rank div {FAN ** k} % {FAN}").alias(d) for k, d in enumerate(digits)))
    rows = rows.repartition("part", "_block")
    for k, digit in enumerate(digits):
        runs = rows.groupBy(*block, *digits[k + 1:]).agg(
            F.array_sort(F.collect_list(F.struct(digit, "hash", "children"))).alias("children"))
        # A part whose nodes have become one keeps that node as it is.
        rows = runs.withColumn("hash", F.when(
            F.col("size") > FAN ** k, digest(F.array_join("children.hash", "")))
            .otherwise(F.col("children")[0]["hash"]))
    return rows.withColumnRenamed("_block", "rank")


def _proofs(children: Column, size: Column, k: int = DEPTH - 1,
            above: tuple[Column, ...] = ()) -> Column:
    """All rows below ``children`` with the digests beside their way up, lowest first."""
    hashes = children["hash"]

    def beside(child: Column, at: Column) -> Column:
        step = F.when(size > FAN ** k, F.struct(
            F.array_join(F.slice(hashes, F.lit(1), at), "").alias("left"),
            F.array_join(F.slice(hashes, at + 2, F.lit(FAN)), "").alias("right")))
        way = (step, *above)
        if k:
            return _proofs(child["children"], size, k - 1, way)
        return F.struct(child["children"].alias("row"), F.array_compact(F.array(*way)).alias("proof"))

    below = F.transform(children, beside)
    return F.flatten(below) if k else below


def _prove(nodes: DataFrame, above: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``row``, ``subroot``, ``root`` and ``proof`` of every node.

    ``nodes`` has ``part``, ``rank``, ``size``, ``hash`` and ``row``.  ``above`` gives
    the last node of each part its ``subroot``, ``root`` and ``proof``.
    """
    blocks = stored(_nested(nodes), "tree-blocks")
    largest = blocks.agg(F.max("size")).first()[0] or 0
    tops = blocks.select("part", "rank", F.ceil(F.col("size") / BLOCK).alias("size"), "hash",
                         F.struct("part", "rank").alias("row"))
    ways = _prove(tops, above) if largest > BLOCK else above(tops)
    ways = ways.select("row.part", "row.rank", "subroot", "root", F.col("proof").alias("_above"))
    return (blocks.join(ways, ["part", "rank"])
            .select("subroot", "root", "_above",
                    F.explode(_proofs(F.col("children"), F.col("size"))).alias("_leaf"))
            .select("_leaf.row", "subroot", "root",
                    F.concat("_leaf.proof", "_above").alias("proof")))


def prove_rows(rows: DataFrame, part: str, order: str, leaf: str) -> DataFrame:
    """``rows`` with ``subroot`` (of its part), ``root`` and ``proof``.

    ``leaf`` names the column with a row's digest, ``part`` a text column, whose
    parts are ordered bytewise with null first.  Within a part, rows ascend by
    ``order``, null first, and rows equal in it by their digest.  ``proof`` lists,
    from the leaf to the root, the digests to the ``left`` and to the ``right`` of the
    row's way.  Other columns stay; any named like the three added ones are
    replaced.  An empty table gives no rows.
    """
    own = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    leaves = rows.select(
        # Ordered like the parts themselves, but never null.
        F.coalesce(F.concat(F.lit("="), F.col(part)), F.lit("")).alias("part"),
        F.col(order).alias("_order"), F.col(leaf).alias("hash"), F.struct(*own).alias("row"))

    def root(last: DataFrame) -> DataFrame:
        return last.select("row", F.col("hash").alias("subroot"), F.col("hash").alias("root"),
                           F.array().cast("array<struct<left:string,right:string>>").alias("proof"))

    def join_parts(tops: DataFrame) -> DataFrame:
        parts = tops.select(F.lit("").alias("part"), F.col("part").alias("_order"), "hash",
                            F.struct("row", "hash").alias("row"))
        return _prove(ranked(parts, "_order"), root).select(
            "row.row", F.col("row.hash").alias("subroot"), "root", "proof")

    proved = _prove(ranked(leaves, "_order", "hash"), join_parts)
    return proved.select("row.*", "subroot", "root", "proof")


def root_from(leaf: str | Column, proof: str | Column) -> Column:
    """The root that a row's digest and its proof lead to."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, start, lambda node, step: digest(step["left"], node, step["right"]))


def checked_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of all documents, checked against a copy in which some texts lost their capitals.

    The copy changes the documents whose id's CRC-32 is divisible by 3.  Those
    without capitals are still as they were and pass.
    """
    docs = read(spark, data_dir, "documents")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    fields = ["doc_id", "source", "lang", "n_chars"]
    changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    leaves = docs.select(
        "doc_id", "lang", row_digest(*fields, "text").alias("leaf"),
        F.when(changed, row_digest(*fields, F.translate("text", capitals, capitals.lower())))
        .alias("copy_leaf"))
    proved = prove_rows(leaves, "lang", "doc_id", "leaf")
    beside = F.array_join(F.transform("proof", lambda s: F.concat(s["left"], s["right"])), "")
    return (proved.withColumn("folded_root", root_from(F.coalesce("copy_leaf", "leaf"), "proof"))
            .select("doc_id", "leaf", "subroot", "root", digest(beside).alias("proof_sha256"),
                    "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))
