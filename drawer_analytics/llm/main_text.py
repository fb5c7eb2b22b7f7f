"""The article text of web pages, found by agreement among a host's pages.

Pages of a host share a layout.  Each page scores its containers by the text in
them that is no link and no boilerplate, and finds the smallest one with most of
that text.  Headline and lead may stand outside it, so the page votes for the path
of the article or main element around it, or else for the whole page.  A path lists
tags with their classes, digits left out.  The host's winning path then says what
to extract from all its pages.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read, stored
from .url_filter import host_and_path

# A quote opens a value only after "=".  Whatever is left open runs to the end of the
# page, so that no part of a broken page is searched twice.
ATTRS = r"""(?:=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))|[^>])*+"""
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)"
    r"|<(?P<raw>script|style|noscript|template|svg|iframe|textarea|title)\b" + ATTRS
    + r"(?:(?<=/)>|>.*?(?:</(?P=raw)\s*>|\Z)|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attrs>" + ATTRS + r")(?:>|\Z)",
    re.DOTALL | re.IGNORECASE)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
CLASS = re.compile(r"""\bclass\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track".split())
# Elements that hold text; all others but inline ones count as containers.
TEXT = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figcaption caption td th tr".split())
BOILERPLATE_TAGS = frozenset("head nav footer aside button select menu dialog".split())
PAGE_TAGS = frozenset("html body main".split())
COMMENT_NAMES = frozenset("comment comments respond disqus".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored banner promo nav navbar navigation menu "
    "breadcrumb breadcrumbs sidebar footer cookie cookies consent notice newsletter subscribe "
    "signup login search popup modal share sharing social related".split()) | COMMENT_NAMES
MOST = 0.8


def blocks(html: str) -> list[tuple[str, str, int]]:
    """Each text block outside boilerplate: its container's path, raw text, characters in links.

    Headers count as boilerplate unless they stand inside an article or main element.
    Forms and elements with a boilerplate name do unless they hold most of the page's
    text.  Comments follow an article: with any text before them, they are boilerplate.
    """
    doubtful: list[bool] = []
    found = list(_blocks(html, doubtful))
    sizes, before, total = _sizes(found)
    dropped = {e for e in sizes if doubtful[e] and before[e]}
    sizes, _, total = _sizes([b for b in found if dropped.isdisjoint(b[3])])
    dropped |= {e for e, size in sizes.items() if 2 * size <= total}
    return [b[:3] for b in found if dropped.isdisjoint(b[3])]


def own_text(text: str, linked: int) -> int:
    """How much a block counts as text of the page: links count against it."""
    return max(0, len(text.strip()) - 2 * linked)


def _sizes(found: list[tuple]) -> tuple[dict[int, int], dict[int, int], int]:
    """Text in and before each doubtful element, and in all blocks."""
    sizes, before, total = {}, {}, 0
    for _, text, linked, around in found:
        size = own_text(text, linked)
        for element in around:
            before.setdefault(element, total)
            sizes[element] = sizes.get(element, 0) + size
        total += size
    return sizes, before, total


def _blocks(html: str, doubtful: list[bool]) -> Iterator[tuple[str, str, int, tuple[int, ...]]]:
    """Blocks outside sure boilerplate, each with the numbers of the doubtful elements around it.

    Adds to ``doubtful``, for each such element, whether it is named for comments.
    """
    # Open elements: tag, path of the container, whether inside boilerplate, doubtful ones around.
    stack = [("", "", False, ())]
    parts, linked, in_link, at = [], 0, False, 0
    for match in MARKUP.finditer(html):
        if match.start() > at and not stack[-1][2]:
            parts.append(html[at:match.start()])
            linked += in_link * (match.start() - at)
        at = match.end()
        if not (tag := match["tag"]):
            continue
        tag, closing = tag.lower(), match["end"]
        if tag in INLINE:
            if tag == "a":
                in_link = not closing
            continue
        if tag == "br":
            parts.append("\n")
            continue
        if parts:
            yield stack[-1][1], "".join(parts), linked, stack[-1][3]
            parts, linked = [], 0
        if closing:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == tag:
                    del stack[depth:]
                    break
        elif tag not in VOID:
            # A paragraph ends where the next block begins, a list item or cell at the next.
            if stack[-1][0] == "p" or stack[-1][0] == tag and tag in TEXT:
                stack.pop()
            _, path, skip, around = stack[-1]
            attrs = match["attrs"]
            inside = "/article" in path or "/main" in path
            skip = skip or tag in BOILERPLATE_TAGS or tag == "header" and not inside
            # An article inside another one may be a comment on it.
            if not skip and tag not in PAGE_TAGS and (tag != "article" or "/article" in path):
                names = " ".join(a or b or c for a, b, c in NAMES.findall(attrs)).lower()
                words = re.split(r"[^a-z]+", names)
                if tag == "form" or not BOILERPLATE_NAMES.isdisjoint(words):
                    around = *around, len(doubtful)
                    doubtful.append(not COMMENT_NAMES.isdisjoint(words))
            if tag not in TEXT:
                found = CLASS.search(attrs)
                classes = re.sub(r"\d+", "", found[1] or found[2] or found[3] or "") if found else ""
                path = f"{path}/{'.'.join([tag, *sorted(set(classes.split()))])}"
            stack.append((tag, path, skip, around))
    if not stack[-1][2]:
        parts.append(html[at:])
    if parts:
        yield stack[-1][1], "".join(parts), linked, stack[-1][3]


def clean(text: str) -> str:
    return " ".join(unescape(text).split())


def best_path(found: list[tuple[str, str, int]]) -> tuple[str, int]:
    """The path of the container to extract from a page, and how much text the page has.

    That is the outermost article or main element around most of the text; the
    path is empty, for all blocks, where there is none.
    """
    scores: Counter = Counter()
    for path, text, linked in found:
        steps = path.split("/")
        score = own_text(text, linked)
        for depth in range(1, len(steps) + 1):
            scores["/".join(steps[:depth])] += score
    enough = [p for p, s in scores.items() if s and s >= MOST * scores[""]]
    steps = max(enough, key=lambda p: p.count("/"), default="").split("/")
    for depth, step in enumerate(steps, 1):
        if step.split(".")[0] in ("article", "main"):
            return "/".join(steps[:depth]), scores[""]
    return "", scores[""]


def text_at(found: list[tuple[str, str, int]], path: str) -> str:
    """The text of all blocks in containers with this path; of all blocks if it is empty."""
    lines = (clean(text) for own, text, _ in found if own == path or own.startswith(f"{path}/"))
    return "\n".join(filter(None, lines))


def host_paths(pages: DataFrame) -> DataFrame:
    """``host`` and ``path``, the one that most of the text on the host's pages votes for."""
    def vote(batches):
        for batch in batches:
            hosts, votes = [], []
            for host, html in zip(batch.column(0).to_pylist(), batch.column(1)):
                if host:
                    hosts.append(host)
                    votes.append(best_path(blocks(html.as_py() or "")))
            yield pa.record_batch([pa.array(hosts, pa.string()),
                                   pa.array([p for p, _ in votes], pa.string()),
                                   pa.array([n for _, n in votes], pa.int64())],
                                  ["host", "path", "score"])

    votes = pages.select("host", "html").mapInArrow(vote, "host string, path string, score long")
    return (votes.where("score > 0").groupBy("host", "path").agg(F.sum("score").alias("score"))
            .groupBy("host").agg(F.max_by("path", F.struct("score", "path")).alias("path")))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the page's article, in place of ``html``, and ``n_chars``.

    Blocks are joined by a newline, white space inside a block is one space.  A
    page without text under its host's path, or without a host, uses its own best
    container; one without any text gives ``''``, as does a null ``html``.
    Other columns stay, save any named like the two added ones.
    """
    own = [c for c in pages.columns if c not in ("html", "text", "n_chars")]
    hosted = pages.select(F.struct(*own).alias("_row"), "html", host_and_path("url")[0].alias("host"))
    agreed = stored(host_paths(hosted), "host-paths")

    @F.pandas_udf("string")
    def extract(pages, paths):
        import pandas as pd

        texts = []
        for html, path in zip(pages, paths):
            found = blocks(html or "")
            texts.append(path and text_at(found, path) or text_at(found, best_path(found)[0]))
        return pd.Series(texts, dtype=object)

    return (hosted.join(agreed, "host", "left").withColumn("text", extract("html", "path"))
            .select("_row.*", "text", F.length("text").cast("long").alias("n_chars")))


def article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read(spark, data_dir, "pages").select("page_id", "url", "html"))
