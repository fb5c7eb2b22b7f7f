"""Allow or block addresses by rules, and by learned path templates elsewhere.

Addresses form a tree per host, one level per path segment.  Segments that few
addresses share (numbers, titles) become the wildcard ``*``, so a branch reads
like ``/en/*``.  The addresses that a rule decides label the branches: a branch
whose share of blocked ones does not differ significantly from its siblings'
is merged with them, and a template is blocked where that share, smoothed by
the overall one, is above a limit.  A branch without a blocked address of its own
is allowed, whatever its siblings are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read, stored

# (host, start of the path, verdict)
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_and_path(url: str = "url") -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; empty where it has no ``://``."""
    part = [F.coalesce(F.regexp_extract(url, ADDRESS, i), F.lit("")) for i in (1, 2)]
    return F.translate(part[0], "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part[1]


def longest_rule(rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest fitting rule as a struct (``rule``, ``verdict``), null if none fits.

    A rule holds for its host and all subdomains.  Needs ``host`` and ``path``;
    meant for lists of some hundred rules, which become one expression.
    """
    def fits(host, path):
        same = (F.col("host") == host) | F.col("host").endswith(f".{host}")
        return same & F.col("path").startswith(path)

    return F.coalesce(*(
        F.when(fits(host, path), F.struct(F.lit(host + path).alias("rule"),
                                          F.lit(verdict).alias("verdict")))
        for host, path, verdict in sorted(rules, key=lambda r: -len(r[0] + r[1]))),
        F.lit(None).cast("struct<rule:string,verdict:string>"))


def path_templates(addresses: DataFrame, depth: int = 4, min_addresses: int = 20) -> DataFrame:
    """``addresses`` with ``template``: host and path with rare segments as ``*``.

    Needs distinct ``host`` and ``path``.  A segment stays as it is where at
    least ``min_addresses`` continue the same branch with it.  Segments beyond
    ``depth`` count as one.
    """
    parts = F.split(F.ltrim(F.col("path"), F.lit("/")), "/")
    tail = F.array_join(F.slice(parts, depth, F.greatest(F.size(parts), F.lit(1))), "/")
    tree = addresses.withColumns({
        "_parts": F.concat(F.slice(parts, 1, depth - 1), F.filter(F.array(tail), lambda t: t != "")),
        "template": F.col("host")})
    for level in range(depth):
        tree = tree.withColumn("_part", F.get("_parts", F.lit(level)))
        common = (tree.groupBy("template", "_part").agg(F.count("*").alias("_n"))
                  .where((F.col("_n") >= min_addresses) & F.col("_part").isNotNull())
                  .withColumn("_kept", F.col("_part")).drop("_n"))
        step = F.when(F.col("_part").isNotNull(),
                      F.concat(F.lit("/"), F.coalesce("_kept", F.lit("*"))))
        tree = (tree.join(common, ["template", "_part"], "left")
                .withColumn("template", F.concat("template", F.coalesce(step, F.lit(""))))
                .drop("_part", "_kept"))
    return tree.drop("_parts")


def template_verdicts(labelled: DataFrame, max_blocked: float = 0.8, prior: float = 10.0,
                      z: float = 1.96) -> DataFrame:
    """``template`` and its ``verdict``.

    Needs ``template`` and the counts ``n_allowed`` and ``n_blocked`` of labelled
    addresses.  A branch and its siblings, which differ in the last segment that
    is no wildcard, are told apart by a two-proportion test at ``z``.  ``prior``
    labels at the overall share of blocked ones are added to each count.  Templates
    without blocked addresses are allowed.
    """
    n = F.col("n_allowed") + F.col("n_blocked")
    branches = (labelled.groupBy("template")
                .agg(F.sum("n_allowed").alias("n_allowed"), F.sum("n_blocked").alias("n_blocked"))
                .select("template", F.col("n_blocked").cast("double").alias("blocked"),
                        n.cast("double").alias("n"),
                        F.regexp_replace("template", r"/[^/*]+((?:/\*)*)$", "/*$1").alias("parent")))
    parents = branches.groupBy("parent").agg(F.sum("blocked").alias("all_blocked"),
                                             F.sum("n").alias("all_n"))
    overall = labelled.agg(F.sum("n_blocked").alias("b"), F.sum(n).alias("t")).first()
    share = overall["b"] / overall["t"] if overall["t"] else 0.0
    pooled = F.try_divide("all_blocked", "all_n")
    rest = F.col("all_n") - F.col("n")
    apart = F.abs(F.try_divide("blocked", "n")
                  - F.try_divide(F.col("all_blocked") - F.col("blocked"), rest))
    spread = F.sqrt(pooled * (1 - pooled) * (F.try_divide(F.lit(1.0), "n")
                                             + F.try_divide(F.lit(1.0), rest)))
    own = F.coalesce(apart > z * spread, F.lit(False))
    smoothed = (F.when(own, F.col("blocked")).otherwise(F.col("all_blocked")) + prior * share) / (
        F.when(own, F.col("n")).otherwise(F.col("all_n")) + prior)
    return branches.join(parents, "parent").select(
        "template", F.when((F.col("blocked") > 0) & (smoothed > max_blocked), "block")
        .otherwise("allow").alias("verdict"))


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` for each ``url``.

    ``rule`` is the longest fitting one, as host and path, or null; ``verdict``
    (``allow`` or ``block``) is that rule's or else the template's.  Addresses
    that are null or have no ``://`` are allowed unless their template is not.
    Other columns stay, save any named like the four added ones.
    """
    added = ("host", "path", "rule", "verdict")
    host, path = host_and_path("_row.url")
    rows = (pages.select(F.struct(*(c for c in pages.columns if c not in added)).alias("_row"))
            .select("_row", host.alias("host"), path.alias("path"))
            .withColumn("_rule", longest_rule(rules)))
    addresses = rows.groupBy("host", "path").agg(F.first("_rule.verdict").alias("label"))
    labelled = stored(path_templates(addresses).withColumns({
        "n_allowed": F.coalesce(F.col("label") == "allow", F.lit(False)).cast("long"),
        "n_blocked": F.coalesce(F.col("label") == "block", F.lit(False)).cast("long")}),
        "path-templates")
    # Only addresses that no rule decides need a template's verdict.
    learned = stored(labelled.where("label is null").join(template_verdicts(labelled), "template")
                     .select("host", "path", F.col("verdict").alias("_learned")), "path-verdicts")
    return rows.join(learned, ["host", "path"], "left").select(
        "_row.*", "host", "path", F.col("_rule.rule").alias("rule"),
        F.coalesce("_rule.verdict", "_learned").alias("verdict"))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's address."""
    return filter_urls(read(spark, data_dir, "pages").select("page_id", "url"))
