"""Route each report request to its output: plain receipt, XML receipt or JSON.

``Receipt`` requests print in the layout that the layout table names for their
store, ``Report`` requests get the formatted document as JSON. Other or missing
types produce nothing. Each request prints with its own login and stamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import K
from ..functions.text import report_name
from . import receipts, requests

PLAIN, XML, XML_SPACED = "plain", "xml", "xml_spaced"
"""Receipt layouts; the spaced one adds a blank line after a negative Net Cash."""


def store_layout(layouts: DataFrame) -> DataFrame:
    """``store_key, layout`` per store code in upper case; unknown layouts are plain.

    Of several codes that differ in case only, the first in code-point order counts.
    """
    known = F.col("first.layout").isin(PLAIN, XML, XML_SPACED)
    return (layouts.groupBy(F.upper("store").alias("store_key"))
            .agg(F.min(F.struct("store", "layout")).alias("first"))
            .select("store_key", F.when(known, F.col("first.layout")).otherwise(PLAIN)
                    .alias("layout")))


def route(report_queue: DataFrame, docs: DataFrame, layouts: DataFrame,
          match_case: bool = False) -> DataFrame:
    """``request_id, store, dt, ws, type, format, layout, name, body`` per routed request.

    ``docs`` are formatted documents of at least the requested drawers; ``layouts`` holds ``store, layout``. Types are compared
    ignoring case unless ``match_case``. ``format`` is text, xml or json.
    """
    kind = F.col("type") if match_case else F.initcap("type")
    req = (requests.requested_drawers(report_queue)
           .select(F.col("id").alias("request_id"), "store", F.col("day").alias("dt"), "ws",
                   "type", kind.alias("kind"), "print_by",
                   F.coalesce("print_at", F.lit(requests.SNAPSHOT_TIME)).alias("print_at"))
           .where(F.col("kind").isin("Receipt", "Report")))
    is_receipt = F.col("kind") == "Receipt"
    rows = (req.join(receipts.printed_documents(docs), list(K))
            .withColumn("store_key", F.upper("store"))
            .join(store_layout(layouts), "store_key", "left")
            .withColumn("layout", F.when(is_receipt, F.coalesce("layout", F.lit(PLAIN))))
            .withColumn("format", F.when(~is_receipt, "json")
                        .when(F.col("layout") == PLAIN, "text").otherwise("xml")))
    spaced = receipts.xml_lines("doc", negative_net_cash_spacer=True)
    body = (F.when(F.col("format") == "json", F.to_json("doc", {"ignoreNullFields": "false"}))
            .when(F.col("layout") == PLAIN,
                  F.concat(F.array_join(receipts.plain_lines("doc"), "\n"), F.lit("\n")))
            .when(F.col("layout") == XML_SPACED, receipts.xml_document(spaced))
            .otherwise(receipts.xml_document(receipts.xml_lines("doc"))))
    ending = F.when(F.col("format") == "text", ".txt").otherwise(F.concat(F.lit("."), "format"))
    base = report_name(F.col("store"), F.col("dt"), F.col("ws"), F.lit("Receipt"))
    return rows.select("request_id", *K, "type", "format", "layout",
                       F.concat(F.regexp_replace(base, r"\.txt$", ""), ending).alias("name"),
                       body.alias("body"))
