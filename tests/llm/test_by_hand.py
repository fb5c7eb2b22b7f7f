"""Line de-duplication, text figures and packing against plain Python over random small texts."""

from __future__ import annotations

import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from drawer_analytics.llm.line_dedup import drop_shared_lines
from drawer_analytics.llm.packing import pack_documents
from drawer_analytics.llm.quality_rules import FIGURES, document_figures
from drawer_analytics.llm.tokens import default_vocabulary

WHITE = " \t\n\v\f\r"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up texts whose lines and words repeat within and between documents."""
    rng = random.Random(11)
    lines = ["", "short", "Shared by many texts", " shared BY many texts\t", "É shared by some", "é shared by some",
             "x" * 10, "x" * 9, "a b c a b c", "# $ % & | < > *", "one word only", "a a a a a", "  wide"]
    made = {i: "\n".join(rng.choices(lines, k=rng.randrange(12))) for i in range(60)}
    return made | {60: None, 61: "", 62: "\n", 63: "word " * 3000 + "\n" + "Shared by many texts"}


def test_shared_lines(documents, texts):
    def key(line: str) -> str:
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(WHITE))

    holders: dict[str, set[int]] = {}
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    want = {i: "\n".join(line for line in (text or "").split("\n")
                         if len(key(line)) < 10 or min(holders[key(line)]) == i) for i, text in texts.items()}
    found = {r["doc_id"]: r["text"] or "" for r in drop_shared_lines(documents(*texts.items())).collect()}
    assert found == want


def test_figures_of_texts(documents, texts):
    def figures(text: str) -> tuple:
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        seen: dict[tuple, int] = {}
        for window in windows:
            seen[window] = seen.get(window, 0) + 1
        repeated = {i + k for i, window in enumerate(windows) if seen[window] > 1 for k in range(3)}
        return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
                len(lines) - len(set(lines)), len(repeated),
                len(words) < 50 or 100 * len(repeated) > 50 * len(words))

    found = {r["doc_id"]: tuple(r[f] for f in FIGURES)
             for r in document_figures(documents(*texts.items())).collect()}
    assert found == {i: figures(text or "") for i, text in texts.items()}


def test_packed_pieces(documents, texts):
    """Every piece holds the ids it should, and sequences are filled without gaps."""
    tokenizer, want = Tokenizer.from_file(default_vocabulary()), {}
    for i, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        edges = [0, *range(len(ids) % 64 or 64, len(ids) + 1, 64)]
        want |= {(i, k): (a, b - a, zlib.crc32(ids[a:b].tobytes()))
                 for k, (a, b) in enumerate(zip(edges[:-1], edges[1:]))}
    rows = pack_documents(documents(*texts.items()), 64).collect()
    assert len(rows) == len(want)
    assert {(r["doc_id"], r["piece"]): (r["start"], r["length"], r["ids_crc32"]) for r in rows} == want
    filled: dict[int, int] = {}
    for row in sorted(rows, key=lambda r: r["offset"]):
        assert row["offset"] == filled.get(row["sequence_id"], 0)
        filled[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(filled.values()) <= 64
