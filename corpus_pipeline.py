"""Turn raw documents into packed training sequences, one stage after another.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps,
with the columns it was given; the last returns the pieces of each document with
their place in a training sequence.  ``run`` stores every stage's result, so a
failed stage starts again from the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drawer_analytics.llm.line_dedup import drop_shared_lines
from drawer_analytics.llm.mixing import mix, words
from drawer_analytics.llm.packing import pack_documents
from drawer_analytics.llm.quality_rules import document_figures, judge
from drawer_analytics.llm.simhash import near_duplicates
from drawer_analytics.llm.tables import read, stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the text rules or come from a host that mostly fails them.

    A null text has no words, so it fails.
    """
    return judge(stored(document_figures(docs), "text-figures")).where("kept").select(docs.columns)


def cut_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut lines that earlier documents hold too; a document may end up empty."""
    return (drop_shared_lines(docs).withColumn("n_chars", F.length("text").cast("long"))
            .select(docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Different texts all stay, also where they share an id or have none; a
    document without an id is kept only if none of its group has one.
    """
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    groups = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text")).select(
        F.col("doc_id").alias("_row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row"))
    kept = (rows.select("_row", "doc_id").join(groups, "_row")
            .groupBy("component_id").agg(first.alias("_first")).select("_first._row"))
    return rows.join(kept, "_row", "left_semi").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat, keep or leave out documents so that sources reach their word targets.

    Documents without a source form a source of their own; a null text has no words.
    """
    mixed = mix(docs.select(F.struct(*docs.columns).alias("_doc"), "doc_id", "text", "source",
                            words().alias("size")), keys=("doc_id", "text"))
    return mixed.select("_doc", F.explode(F.array_repeat(
        F.lit(0), F.col("copies").cast("int")))).select("_doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place all pieces of the mixed documents in sequences of 2048 tokens; null texts are empty."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", cut_shared_lines),
    ("near duplicates", keep_one_of_each_group),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
