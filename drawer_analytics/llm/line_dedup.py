"""Drop lines that several documents share.

A line is compared by its key: blanks stripped at both ends and A-Z in lower
case.  Keys of some length found in enough documents lose their lines
everywhere but in the document with the smallest id that holds them.
"""

from __future__ import annotations

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read, stored

BLANK_BYTES = b" \t\n\v\f\r"


def line_keys(text: str | None, min_chars: int) -> list[bytes | None]:
    """A 128-bit hash of each line's key by position; None where it is too short."""
    # The lower case of bytes changes A-Z only.
    lines = (line.strip(BLANK_BYTES) for line in (text or "").encode().lower().split(b"\n"))
    return [xxhash.xxh3_128_digest(line)
            if len(line.decode()) >= min_chars else None
            for line in lines]


def shared_lines(docs: DataFrame, min_chars: int = 10, min_docs: int = 2) -> DataFrame:
    """Per key to drop and document to drop it from: ``doc_id`` and ``key``."""
    def explode(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                keys = [list({*line_keys(t.as_py(), min_chars)} - {None}) for t in part.column(1)]
                flat = pa.array([k for own in keys for k in own], pa.binary())
                ids = [d for d, own in zip(part.column(0).to_pylist(), keys) for _ in own]
                yield pa.record_batch([pa.array(ids, pa.int64()), flat], ["doc_id", "key"])

    lines = docs.select("doc_id", "text").mapInArrow(explode, "doc_id long, key binary")
    # Two steps, so a line that every document holds is counted on the map side.
    holders = F.count_distinct(F.struct("doc_id")) if min_docs > 2 else F.when(
        F.min("doc_id") != F.max("doc_id"), 2).when(
        F.count("*") > F.count("doc_id"), 1 + (F.count("doc_id") > 0).cast("int")).otherwise(1)
    common = stored(lines.groupBy("key").agg(F.min("doc_id").alias("_first"),
                                             holders.alias("_docs"))
                    .where(F.col("_docs") >= min_docs).drop("_docs"), "common-lines")
    return lines.join(common, "key").where(
        ~F.col("doc_id").eqNullSafe(F.col("_first"))).select("doc_id", "key")


def drop_shared_lines(docs: DataFrame, min_chars: int = 10, min_docs: int = 2) -> DataFrame:
    """``docs`` with shared lines cut from ``text``, plus ``n_lines`` and ``n_dropped``.

    ``text`` is never null after this: a null or empty text is one empty line.
    Documents with a null id count as one, the last.  Rows that repeat an id are
    treated alike.  Other columns stay, save any named ``n_lines`` or
    ``n_dropped``; a text that loses all lines becomes empty.
    """
    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def cut(texts, drops):
        import pandas as pd

        rows = []
        for text, drop in zip(texts, drops):
            lines = (text or "").split("\n")
            kept = lines
            if drop is not None:
                gone = set(drop)
                kept = [x for x, k in zip(lines, line_keys(text, min_chars)) if k not in gone]
            rows.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    drops = (shared_lines(docs, min_chars, min_docs).groupBy(F.col("doc_id").alias("_id"))
             .agg(F.collect_set("key").alias("_keys")))
    own = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    rows = docs.select(F.struct(*own).alias("_row"))
    cleaned = (rows.join(drops, F.col("_row.doc_id").eqNullSafe(F.col("_id")), "left")
               .withColumn("_cut", cut("_row.text", "_keys")))
    return cleaned.select(*(F.col(f"_cut.{c}" if c == "text" else f"_row.`{c}`") for c in own),
                          "_cut.n_lines", "_cut.n_dropped")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and dropped lines of every document, with the hash of what is left."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped",
                                          F.sha2("text", 256).alias("kept_sha256"))
