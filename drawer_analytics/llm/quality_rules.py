"""Text-quality rules per document, and verdicts on the hosts they come from.

A document fails on its own if it is very short or mostly repeats itself.
Failures are then counted per host (here the ``source``).  Small hosts tell
little, so each host's rate is shrunk towards the rate of all hosts: a beta
prior is fitted to the hosts' rates by their mean and variance, and a host is
rejected where the posterior mean is above a limit.  Its documents go with it.

All expressions are built-in ones.  Columns that later steps read more than
once are projections of their own, so Spark computes them once per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import WORD, read, stored

FIGURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")


def _repeats(items: str) -> Column:
    return F.size(items) - F.size(F.array_distinct(items))


def _neighbours(items: str, join) -> Column:
    """``join`` of each element and the next one."""
    n = F.greatest(F.size(items) - 1, F.lit(0))
    return F.zip_with(F.slice(items, F.lit(1), n), F.slice(items, F.lit(2), n), join)


def document_figures(docs: DataFrame, min_words: int = 50,
                     max_repeated_percent: int = 50) -> DataFrame:
    """``docs`` with ``FIGURES`` added; a null text has no words.

    ``n_symbols`` counts ``#*$%&|<>``; ``n_dup_lines`` lines with a word that
    equal an earlier line; ``n_repeat_words`` words inside windows of three that
    occur at least twice in the text.  ``base_failed`` marks fewer than
    ``min_words`` words or more than ``max_repeated_percent`` of them repeated.
    Other columns stay, save any named like a figure.
    """
    own = [c for c in docs.columns if c not in FIGURES]
    text = F.coalesce("text", F.lit(""))
    read_words = docs.select(
        F.struct(*own).alias("_row"),
        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("_words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("_lines"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"))
    windows = F.transform(
        F.slice("_words", F.lit(1), F.greatest(F.size("_words") - 2, F.lit(0))),
        lambda word, i: F.xxhash64(word, F.get("_words", i + 1), F.get("_words", i + 2)))
    hashed = read_words.select(
        "_row", "n_symbols", F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        _repeats("_lines").cast("long").alias("n_dup_lines"), windows.alias("_windows"))
    # Equal windows are neighbours once sorted; most texts have none and skip the sort.
    ordered = hashed.withColumn("_sorted", F.when(_repeats("_windows") > 0, F.sort_array(
        F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    repeated = ordered.withColumn("_at", F.sort_array(F.flatten(_neighbours(
        "_sorted", lambda a, b: F.when(a.h == b.h, F.array(a.i, b.i)).otherwise(
            F.array().cast("array<int>"))))))
    # A repeated window adds three words, or as many as lie before the next one.
    covered = F.when(F.size("_at") > 0, 3 + F.aggregate(
        _neighbours("_at", lambda a, b: F.least(F.lit(3), b - a)), F.lit(0), lambda x, y: x + y))
    figures = repeated.withColumn("n_repeat_words",
                                  F.coalesce(covered, F.lit(0)).cast("long"))
    failed = ((F.col("n_words") < min_words)
              | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words")))
    return figures.withColumn("base_failed", failed).select("_row.*", *FIGURES)


def host_failure_rates(figures: DataFrame, host: str = "source") -> DataFrame:
    """One row per host: its documents, failures and shrunk failure rate."""
    hosts = figures.groupBy(F.col(host).alias("host")).agg(
        F.count("*").alias("n_docs"), F.sum(F.col("base_failed").cast("long")).alias("n_failed"))
    rate = F.col("n_failed") / F.col("n_docs")
    # One row per host, so one task can fit the prior.
    everywhere = Window.partitionBy()
    fitted = hosts.withColumns({"mean": F.avg(rate).over(everywhere),
                                "variance": F.var_pop(rate).over(everywhere)})
    strength = F.greatest(F.lit(0.0), F.try_divide(
        F.col("mean") * (1 - F.col("mean")), "variance") - 1)
    # Hosts that all fail alike have no variance; then the mean is each one's rate.
    shrunk = F.coalesce((F.col("n_failed") + F.col("mean") * strength)
                        / (F.col("n_docs") + strength), "mean")
    return fitted.select("host", "n_docs", "n_failed", shrunk.alias("failure_rate"))


def judge(figures: DataFrame, host: str = "source", max_failure_rate: float = 0.8) -> DataFrame:
    """``figures`` with ``host_failure_rate`` and ``kept``.

    ``figures`` should be a stored table, since it is read twice.  A null host
    is a host of its own.  Kept are documents that pass on their own and come
    from a host whose shrunk failure rate is at most ``max_failure_rate``.
    """
    rates = host_failure_rates(figures, host).select(
        F.col("host").alias("_host"), F.col("failure_rate").alias("host_failure_rate"))
    own = figures.drop("host_failure_rate", "kept")
    return (own.join(rates, F.col(host).eqNullSafe(F.col("_host"))).drop("_host")
            .withColumn("kept", ~F.col("base_failed")
                        & (F.col("host_failure_rate") <= max_failure_rate)))


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figures and verdict of every document."""
    docs = read(spark, data_dir, "documents").select("doc_id", "source", "text")
    return judge(stored(document_figures(docs).drop("text"), "text-figures"))
