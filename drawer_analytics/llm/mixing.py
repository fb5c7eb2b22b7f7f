"""Mix sources to weighted word targets by repeating or sampling documents.

A source whose target exceeds its size gets each document once for every
whole multiple; the rest of the target is drawn by Pareto order sampling.
Each document draws a number u in (0, 1) from its id and is ranked by
``u / (1 - u)`` over the odds of its inclusion; the first documents of that
order, as many as fill the target, form the sample.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import WORD, read, stored

WEIGHTS = (5, 2, 1)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """One row per source: ``source``, ``source_size`` and its ``target``, in words.

    Sources in code-point order, null last, take the ``weights`` in turn and
    divide ``share`` times the total size by them.  A target stops at ``most``
    times its source's size; the excess goes to the others by weight.
    """
    # One row per source from here on, so numbering them in one task is safe.
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    capped = Window.orderBy("_cap_rate", F.col("source").asc_nulls_last())
    before = capped.rowsBetween(Window.unboundedPreceding, -1)
    onwards = capped.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    # Words per unit of weight for a source once all with a lower limit are at theirs.
    rate = ((share * F.sum("source_size").over(everything)
             - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))) / F.sum("_weight").over(onwards))
    return (sources.withColumns({"_weight": weight, "_cap": most * F.col("source_size")})
            .withColumn("_cap_rate", F.col("_cap") / F.col("_weight"))
            .withColumn("_rate", rate)
            .withColumn("_free", F.min(F.when(F.col("_rate") < F.col("_cap_rate"),
                                              F.struct("_cap_rate", "_rate"))).over(everything))
            .withColumn("target", F.least("_cap", F.coalesce(
                F.col("_weight") * F.col("_free._rate"), "_cap")))
            .select("source", "source_size", "target"))


def draw(seed: int, *keys: str) -> Column:
    """A number strictly between 0 and 1 that depends on the keys and seed alone."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11)
    return (bits + 0.5) / float(1 << 53)


def mix(docs: DataFrame, seed: int = 7, odds: Column | None = None, bins: int = 4096,
        keys: tuple[str, ...] = ("doc_id",), **targets) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``copies``: how often the mix takes a row.

    ``docs`` needs ``source``, ``size`` (its words) and the ``keys`` that tell rows
    apart.  Other columns stay, save any named like the three added ones.  ``odds``
    (positive; default 1) favours documents within their source.  A null source is a
    source of its own.  Documents without words are taken or not like others, at no
    cost.  Rows equal in all keys are taken together.

    Only keys and sizes are sorted: they tell where each source's sample ends, and
    the documents themselves are then kept or left out where they lie.  The order of a
    source is cut into ``bins`` ranges whose sizes are summed first, so that no task
    has to sort a whole source.
    """
    own = [c for c in docs.columns if c not in ("source_size", "target", "copies")]
    u = draw(seed, *keys)
    # The odds of the source itself are common to its documents and cancel out.
    rank = u / (1 - u) / (F.lit(1.0) if odds is None else odds)
    place = F.struct(rank.alias("rank"), F.xxhash64(F.lit(~seed), *keys).alias("tie"))
    rows = stored(docs.select("source", "size", place.alias("_place"))
                  .groupBy("source", "_place").agg(F.sum("size").alias("size"))
                  .withColumn("_bin", F.floor(F.col("_place.rank") / (1 + F.col("_place.rank")) * bins)),
                  "mix-places")
    ratio = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    targets = (source_targets(rows, **targets).withColumn("_whole", F.floor(ratio))
               .withColumn("_extra", F.col("target") - F.col("_whole") * F.col("source_size")))
    up_to = Window.partitionBy("source").orderBy("_bin")
    ranges = stored(
        _join(rows.groupBy("source", "_bin").agg(F.sum("size").alias("_words")), targets, "source")
        .withColumn("_before", F.sum("_words").over(up_to) - F.col("_words")), "mix-ranges")
    across = (F.col("_end") > F.col("_extra")) & (F.col("_end") - F.col("size") < F.col("_extra"))
    ending = ranges.where("_before < _extra and _before + _words > _extra")
    left_out = _ends(rows, ending).where(across).select(
        "source", F.col("size").alias("_gap"), F.col("_place").alias("_left_out"))
    # The document across the end of the target may be very long: leave it out and
    # fill its room with the next ones, of which the last may stand out by half.
    filled = F.col("_end") - F.col("size") / 2 - F.coalesce("_gap", F.lit(0)) < F.col("_extra")
    last = (_join(_ends(rows, ranges), left_out, "source", how="left")
            .where((F.col("_end") <= F.col("_extra")) | (filled & ~across))
            .groupBy("source").agg(F.max("_place").alias("_last")))
    # One row per source; stored, so that Spark knows how small it is.
    ends = stored(_join(_join(targets, left_out.drop("_gap"), "source", how="left"),
                        last, "source", how="left"), "mix-ends")
    taken = ((F.col("_extra") > 0) & (place <= F.col("_last"))
             & ~place.eqNullSafe(F.col("_left_out")))
    return (_join(docs.select(*own), ends, "source")
            .withColumn("copies", F.col("_whole") + F.coalesce(taken, F.lit(False)).cast("long"))
            .select(*own, "source_size", "target", "copies"))


def _join(left: DataFrame, right: DataFrame, *keys: str, how: str = "inner") -> DataFrame:
    """Join on equal or both-null keys, which appear once."""
    named = right.withColumnsRenamed({k: f"{k}_right" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"{k}_right")) for k in keys]
    return left.join(named, same, how).drop(*(f"{k}_right" for k in keys))


def _ends(rows: DataFrame, ranges: DataFrame) -> DataFrame:
    """``rows`` of the ranges with ``_end``, the words of their source up to and with them."""
    order = Window.partitionBy("source", "_bin").orderBy("_place")
    so_far = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0))
    return _join(rows, ranges, "source", "_bin").withColumn("_end", F.col("_before") + so_far)


def words(text: str = "text") -> Column:
    """The number of words in a text column; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mixed_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from each document, with the target of its source.

    Longer documents have higher odds, growing with the logarithm of their words:
    short ones are more often mere notices.
    """
    docs = read(spark, data_dir, "documents").select("doc_id", "source", words().alias("size"))
    return mix(docs, odds=F.log2(F.col("size") + 2)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
