"""Plain and XML receipts: blocks, order, escaping, routing and files."""

from __future__ import annotations

import json
import xml.etree.ElementTree as ET
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from .compare import rows_of
from .worked import DAY, at, facts, settings
from drawer_analytics import K
from drawer_analytics.plans import documents, jobs, routing
from drawer_analytics.sources.schemas import TABLES
from drawer_analytics.sources.tables import read_table

EXPECTED = Path(__file__).parent / "expected"
# Made-up settings of the worked example's store.
HEADER = {"COMP_TITLE": "Shop & Co", "COMP_STREET": "1 Main", "COMP_CITY": "Town",
          "COMP_PROV": "ON", "COMP_POS": "A1A", "COMP_PHONE_AREA": "416",
          "COMP_PHONE_NUM": "5550142", "GST NUMBER": "R1", "COMP_HOMEPAGE": "shop.example"}


@pytest.fixture(scope="module")
def lines(spark, small_dir):
    return jobs.receipt_text(spark, small_dir).cache()


def test_every_drawer_gets_a_receipt_with_ordered_blocks(spark, small_dir, lines):
    drawers = jobs.drawer_summary(spark, small_dir).select(*K)
    assert rows_of(lines.select(*K).distinct()) == rows_of(drawers)
    one = lines.select(*K).first()
    text = [r["line"] for r in lines.where(
        (F.col("store") == one["store"]) & (F.col("dt") == one["dt"]) & (F.col("ws") == one["ws"]))
        .orderBy("pos").collect()]
    assert text[0].startswith("<center><b>") and text[-1] == "<cut>"
    order = ["-----Daily Cash Drawer Summary-------", "========== PAYMENT SUMMARY ========",
             "=========== SALES SUMMARY ========="]
    assert [text.index(t) for t in order] == sorted(text.index(t) for t in order)
    assert any(t.startswith(" Pay Out") for t in text)
    assert all(len(t) == 30 for t in text if t.startswith(" Net Sales"))


def test_xml_receipts_parse_and_escape(spark, small_dir):
    xml = jobs.receipt_xml(spark, small_dir)
    for row in xml.collect():
        root = ET.fromstring(row["xml"])
        texts = [el.get("t") for el in root.iter("l")]
        assert "=========== SALES SUMMARY =========" in texts


def test_routing_by_type(spark, small_dir):
    routed = jobs.route_requests(spark, small_dir).collect()
    queue = read_table(spark, small_dir, "report_queue")
    kinds = {r["id"]: (r["type"] or "").lower() for r in queue.collect()}
    for r in routed:
        assert kinds[r["request_id"]] in ("receipt", "report")
        assert (r["format"] == "json") == (kinds[r["request_id"]] == "report")
        assert r["body"]


def test_receipt_files_one_per_drawer(spark, small_dir):
    files = jobs.receipt_export(spark, small_dir)
    assert files.count() == files.select("name").distinct().count()
    assert files.count() == jobs.drawer_summary(spark, small_dir).count()
    assert files.where(~F.col("name").rlike(r"^[A-Z]{2}\d{4}_\d{4}_\d{2}_\d{2}_.+\.txt$")).count() == 0


def test_small_receipts_are_written_by_several_tasks(spark, small_dir, tmp_path):
    jobs.store_day_receipts(spark, small_dir, str(tmp_path / "receipts"))
    writers = {file.name.split("-")[1] for file in (tmp_path / "receipts").rglob("part-*")}
    assert len(writers) > 1


@pytest.fixture(scope="module")
def routed(spark):
    """Request, layout and output of the worked drawer 01 and of 02, which has no facts."""
    drawers = spark.createDataFrame([("S1", DAY, "01"), ("S1", DAY, "02")],
                                    "store string, dt date, ws string")
    docs = documents.format_document(documents.report_document(
        *facts(spark), settings(spark, [("S1", k, v) for k, v in HEADER.items()]),
        drawers=drawers))
    queue = spark.createDataFrame(
        [(i, "S1", "2014/01/04", ws, kind, "waiting", at(9, 0, 0), at(10, 0, 0), "mgr")
         for i, ws, kind in ((1, "01", "Receipt"), (2, "02", "receipt"), (3, "02", "Report"),
                             (4, "01", "PDF"))], TABLES["report_queue"])

    def run(*layouts, **options):
        table = spark.createDataFrame(list(layouts), TABLES["store_layouts"])
        rows = routing.route(queue, docs, table, **options).collect()
        return {r["request_id"]: r for r in rows}
    return run


def test_whole_plain_receipt(routed):
    assert routed(("S1", "plain"))[1]["body"] == (EXPECTED / "receipt.txt").read_text()


def test_whole_xml_receipt(routed):
    found = routed(("s1", "xml_spaced"))[1]
    assert (found["format"], found["body"]) == ("xml", (EXPECTED / "receipt.xml").read_text())


def test_drawers_without_facts_print_zeros(routed):
    found = routed()
    assert sorted(found) == [1, 2, 3]
    assert " Net Sales                0.00" in found[2]["body"].split("\n")
    assert json.loads(found[3]["body"])["measures"]["net_sales"] == "0.00"


def test_layout_of_a_store(routed):
    assert routed(("S1", "XML"))[1]["layout"] == "plain"
    assert routed(("s1", "plain"), ("S1", "xml"))[1]["layout"] == "xml"
    assert 2 not in routed(match_case=True)
