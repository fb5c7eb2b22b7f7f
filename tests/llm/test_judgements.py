"""Quality rules, vectors, addresses and page text on small tables."""

from __future__ import annotations

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from drawer_analytics.llm.embedding_dedup import close_pairs, link_embeddings
from drawer_analytics.llm.main_text import blocks, extract_main_text
from drawer_analytics.llm.quality_rules import document_figures, judge
from drawer_analytics.llm.url_filter import filter_urls

WORDS = " ".join(f"w{i}" for i in range(60))


def test_figures(documents):
    row = document_figures(documents((1, "a b c a b c # é\nx\n\nx\n"))).first()
    assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"],
            row["n_repeat_words"], row["base_failed"]) == (10, 10, 1, 1, 6, True)


def test_hosts_that_mostly_fail_take_their_documents_along(documents):
    rows = [(i, "short", "bad") for i in range(60)] + [(60, WORDS, "bad")]
    rows += [(100 * h + i, WORDS, f"good{h}") for h in range(1, 9) for i in range(5)]
    rows += [(900, "short", "tiny"), (901, WORDS, "tiny")]
    kept = {r["doc_id"] for r in judge(document_figures(documents(*rows))).where("kept").collect()}
    assert 60 not in kept and 901 in kept and len(kept) == 41


def test_rules_on_odd_documents(odd_documents):
    judged = judge(document_figures(odd_documents.withColumn("kept", F.lit("x"))))
    assert judged.count() == 6 and judge(document_figures(odd_documents.limit(0))).count() == 0


def test_close_pairs_equal_exact_products():
    rng = np.random.default_rng(4)
    base = rng.normal(size=(40, 24))
    vectors = np.concatenate([base, base + rng.normal(size=base.shape) * 0.48])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    want = set(zip(*map(np.ndarray.tolist, np.nonzero(unit @ unit.T >= 0.9))))
    got = {(i, j) for a, b in close_pairs(vectors, vectors, 0.9) for i, j in zip(a.tolist(), b.tolist())}
    assert got == want and len(want) > 100


@pytest.mark.parametrize("tile_rows", [2, 4096])
def test_linked_vectors(spark, tile_rows):
    nan, inf = float("nan"), float("inf")
    rows = [(5, [1.0, 0.0]), (3, [2.0, 0.1]), (9, [1.0, 0.0]), (7, [0.0, 1.0]), (1, None), (2, [0.0, 0.0]),
            (4, [nan, 1.0]), (6, [inf, 1.0]), (8, [None, 1.0]), (10, []), (11, [1.0, 0.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("kept", F.lit(0))
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"])
           for r in link_embeddings(table, tile_rows=tile_rows).collect()}
    linked = {5: (2, 3, False), 3: (2, 3, True), 9: (2, 3, False)}
    assert got == {i: linked.get(i, (0, i, True)) for i, _ in rows}
    assert link_embeddings(table.limit(0)).count() == 0


@pytest.mark.parametrize("tile_rows", [None, 50])
def test_links_and_groups_equal_those_of_all_pairs(spark, tile_rows):
    """Chains of vectors in two widths, some of them repeated."""
    rng, rows = np.random.default_rng(8), []
    for width in (12, 20):
        at = rng.normal(size=(30, width))
        for _ in range(5):
            at = at + rng.normal(size=at.shape) * 0.42
            rows += at.tolist()
        rows += at[:9].tolist()
    order = rng.permutation(len(rows)).tolist()
    same = [[0.0] * len(rows) for _ in rows]
    for i, a in enumerate(rows):
        for j, b in enumerate(rows):
            if i != j and len(a) == len(b):
                same[i][j] = np.dot(a, b) / np.sqrt(np.dot(a, a) * np.dot(b, b))
    linked = np.array(same) >= 0.9
    group = np.array(order)
    for _ in rows:
        group = np.minimum(group, np.where(linked, group, len(rows)).min(axis=1))
    table = spark.createDataFrame(list(zip(order, rows)), "vec_id long, embedding array<double>")
    got = {r["vec_id"]: (r["n_links"], r["component_id"])
           for r in link_embeddings(table, tile_rows=tile_rows).collect()}
    assert got == {v: (int(linked[i].sum()), int(group[i])) for i, v in enumerate(order)}
    assert len(set(group.tolist())) < len(rows) - 50


def test_urls(spark):
    urls = ["http://A.org", "http://a.org/x", "x://example.org/es/1?q", "x://w.example.org/en/12#a",
            "x://fr.com/de/1", "x://notcom/de/", None, "no address", "x://é.net/a"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"])
           for r in filter_urls(pages.withColumn("host", F.lit(1))).collect()}
    assert got == {
        0: ("a.org", "", None, "allow"), 1: ("a.org", "/x", "org/", "allow"),
        2: ("example.org", "/es/1", "example.org/es/", "block"),
        3: ("w.example.org", "/en/12", "example.org/en/1", "block"),
        4: ("fr.com", "/de/1", "com/de/", "block"), 5: ("notcom", "/de/", None, "allow"),
        6: ("", "", None, "allow"), 7: ("", "", None, "allow"), 8: ("é.net", "/a", None, "allow")}
    assert filter_urls(pages.limit(0)).count() == 0


def test_templates_follow_labelled_addresses(spark):
    rules = [("h.net", f"/spam/{i}", "block") for i in range(60)]
    rules += [("h.net", f"/news/{i}", "allow") for i in range(60)]
    urls = [f"x://{h}{p}" for h, p, _ in rules] + ["x://h.net/spam/new", "x://h.net/news/new"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["url"]: r["verdict"] for r in filter_urls(pages, rules).where("rule is null").collect()}
    assert got == {"x://h.net/spam/new": "block", "x://h.net/news/new": "allow"}


def test_article_text(spark):
    page = """<html><head><title>T</title></head><body><nav><a href=x>Menu</a></nav>
      <div class="cookie-notice">Accept</div><div class="post-12"><article><h1>A  title &amp; more</h1>
      <p>First <b>bold</b>\n text<p>Second<script>var a = "</p>";</script> part
      <div class="ads">Buy</div><ul><li>one<li>two</ul></article>
      <section class="comments"><p>I disagree with all of this</section></div><footer>end</footer>"""
    rows = [(1, "http://h/1", page), (2, "http://h/2", None), (3, None, "<p>plain</p>"), (4, "http://h/4", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("path", F.lit(1))
    got = {r["page_id"]: r["text"] for r in extract_main_text(pages).collect()}
    assert got == {1: "A title & more\nFirst bold text\nSecond part\none\ntwo", 2: "", 3: "plain", 4: ""}
    assert extract_main_text(pages.limit(0)).count() == 0


def test_branches_without_labels_are_allowed(spark):
    urls = [f"x://h.com/{part}/{i}" for part, n in (("de", 60), ("en", 30), ("es", 30), ("fr", 1))
            for i in range(n)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    blocked = {r["url"] for r in filter_urls(pages).where("verdict = 'block'").collect()}
    assert blocked == set(urls[:60])


LEAD, BODY = "What it is about.", "A long story. " * 40


@pytest.mark.parametrize("page", [
    "<body class='has-sidebar'>{}<div class='sidebar'>More</div>", "<main class=no-sidebar>{}</main>",
    "<article class='post comments-open'>{}</article>", "<form id=f><div>{}</div></form>",
    "<div class='cookie'>Accept</div><div class='with-sidebar'>{}</div>",
    "<div class='with-sidebar'>{}</div><div id=comments>" + "<p>I disagree.</p>" * 99 + "</div>",
    "<article>{}<article class=comment>I disagree.</article></article>"])
def test_named_wrappers_keep_their_text(page):
    found = blocks(page.format(f"<p>{LEAD}</p><p>{BODY}</p>"))
    assert [text for _, text, _ in found if text] == [LEAD, BODY]


@pytest.mark.parametrize(("page", "text"), [
    ("<article><h1>T</h1><svg class=i/><p>After</p></article>", ["T", "After"]),
    ("<article><script src='a.js' /><p>After</p><title lang=en>no</title></article>", ["After"]),
    ("<p>Short post.</p><div id=comments><p>" + "I disagree. " * 50 + "</p></div>", ["Short post."]),
    ("<main><header><h1>T</h1></header><p>Body</p></main>", ["T", "Body"]),
    ("<header>Site</header><main><p>Body</p></main>", ["Body"]),
    ("<p title=\"a > b\" it's>Body</p><p>More</p>", ["Body", "More"])])
def test_what_belongs_to_an_article(page, text):
    assert [t for _, t, _ in blocks(page) if t.strip()] == text


@pytest.mark.parametrize("part", ["<a '", '<a b="', "<!", "<svg ", "<p>", "<", "<div class='", "<title>"])
def test_broken_pages_take_no_longer_than_others(part):
    begin = time.process_time()
    blocks(part * (1_000_000 // len(part)))
    assert time.process_time() - begin < 5


@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_headline_and_lead_outside_the_body_stay(spark, tag):
    page = f"<body><{tag}><h1>Title</h1><p>{LEAD}</p><div class=entry><p>{BODY}</div></{tag}>"
    pages = spark.createDataFrame([(i, f"http://h/{i}", page) for i in range(3)],
                                  "page_id long, url string, html string")
    assert {r["text"] for r in extract_main_text(pages).collect()} == {
        f"Title\n{LEAD}\n{BODY.strip()}"}


def test_different_texts_stay_without_or_with_equal_ids(spark, documents):
    texts = [" ".join(f"{name}{i}" for i in range(80)) for name in "abcdef"]
    docs = documents(*zip([None, None, None, 7, 7, 8], texts), (None, texts[5]), (9, texts[5]),
                     (None, texts[0]))
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted((r["text"], r["doc_id"]) for r in kept) == list(
        zip(texts, [None, None, None, 7, 7, 8]))


def test_pipeline_stages_keep_the_columns(spark, documents, odd_documents):
    good = documents(*((i, f"{WORDS} own{i}\nline number {i}", "a") for i in range(10, 14)))
    for docs in (good.unionByName(odd_documents), odd_documents.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, docs, "")
            assert kept.columns == docs.columns
            docs = kept
        assert (corpus_pipeline.STAGES[-1][1](spark, docs, "").count() > 0) == (docs.count() > 0)
