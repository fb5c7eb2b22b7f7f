"""Line, passage and near-duplicate removal against plain Python versions."""

from __future__ import annotations

import os
import random

import pytest
import xxhash
from pyspark.sql import functions as F

from drawer_analytics.llm import simhash
from drawer_analytics.llm.line_dedup import drop_shared_lines
from drawer_analytics.llm.simhash import near_duplicates
from drawer_analytics.llm.suffix_dedup import WINDOW, SuffixIndex, cut_repeats


def test_shared_lines_stay_in_the_first_document(documents):
    docs = documents((1, "A shared line here\nshort"), (2, " a SHARED line here\t\nown text two\nshort"),
                     (3, "a shared line here\na shared line here"), (4, "twice in one\ntwice in one"))
    rows = {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"])
            for r in drop_shared_lines(docs).collect()}
    assert rows == {1: ("A shared line here\nshort", 2, 0), 2: ("own text two\nshort", 3, 1),
                    3: ("", 2, 2), 4: ("twice in one\ntwice in one", 2, 0)}


def test_shared_lines_can_need_more_documents(documents):
    docs = documents(*((i, "a line of three") for i in range(3)), (5, "a line of two"), (6, "a line of two"))
    rows = {r["doc_id"]: r["n_dropped"] for r in drop_shared_lines(docs, min_docs=3).collect()}
    assert rows == {0: 0, 1: 1, 2: 1, 5: 0, 6: 0}


def test_lines_of_odd_documents(odd_documents):
    clashing = odd_documents.withColumn("key", F.lit(1)).withColumn("n_lines", F.lit(-1))
    rows = drop_shared_lines(clashing).collect()
    assert len(rows) == 6 and all(r["n_lines"] == 1 and r["n_dropped"] == 0 for r in rows)
    assert drop_shared_lines(clashing.limit(0)).count() == 0


def covered(texts: list[bytes], length: int) -> list[list[bool]]:
    seen: dict[bytes, int] = {}
    for t in texts:
        for i in range(len(t) - length + 1):
            seen[t[i:i + length]] = seen.get(t[i:i + length], 0) + 1
    marks = [[False] * len(t) for t in texts]
    for mark, t in zip(marks, texts):
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                mark[i:i + length] = [True] * length
    return marks


@pytest.mark.parametrize("batches", [1, 4])
def test_repeated_passages_are_cut(documents, batches):
    rng, length = random.Random(5), WINDOW + 44
    def noise(n):
        return "".join(rng.choice("abcdé \n") for _ in range(n))
    passage = noise(420)
    texts = [noise(300) + passage + noise(90), passage[5:] + noise(200), noise(700), "ab" * 400,
             passage[:length - 30], noise(50) + passage[60:390] + noise(10) + passage[60:390]]
    texts += [texts[2][:350] + "X" + texts[2][351:], "", "y" * (length - 1), "y" * length]
    docs = documents(*enumerate(texts), (99, None))
    rows = {r["doc_id"]: r for r in cut_repeats(docs, length, batches).collect()}
    data = [t.encode() for t in texts]
    for i, mark in enumerate(covered(data, length)):
        assert bytes(rows[i]["kept"]) == bytes(b for b, m in zip(data[i], mark) if not m), i
        assert rows[i]["n_spans"] == sum(m and not (k and mark[k - 1]) for k, m in enumerate(mark))
    assert (rows[99]["n_bytes"], rows[99]["n_removed"]) == (0, 0)


def test_equal_levels_merge_and_are_removed(spark, documents):
    rng = random.Random(2)
    text = "".join(rng.choice("abcdef ") for _ in range(900))
    texts = documents(*((i, text[i:]) for i in range(4))).select(F.col("doc_id").alias("text_key"), "text")
    index, held = SuffixIndex(), []
    for i in range(4):
        index.add(texts.where(F.col("text_key") == i))
        held.append([level is not None for level in index.levels])
        assert (index.matches[-1].count() > 0) == (i > 0)
    assert held == [[True], [False, True], [True, True], [False, False, True]]
    near = [r["near"] for r in index.suffixes().collect()]
    assert near == sorted(near)
    files = [f.removeprefix("file://") for f in index.suffixes().inputFiles()]
    starts = index.repeated_starts(texts)
    index.close()
    assert files and not any(map(os.path.exists, files))
    assert {r["text_key"] for r in starts.collect()} == {0, 1, 2, 3}


def test_passages_of_odd_documents(odd_documents):
    rows = cut_repeats(odd_documents.withColumn("near", F.lit(1))).collect()
    assert sorted(r["n_removed"] for r in rows) == [0, 0, 0, 0, 0, 250_000]
    assert cut_repeats(odd_documents.limit(0)).count() == 0


def slow_fingerprint(text: str) -> int:
    words = text.split()
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_equal_those_of_comparing_all_pairs(documents):
    rng = random.Random(3)
    texts = []
    for _ in range(12):
        words = [f"w{rng.randrange(400)}" for _ in range(150)]
        for _ in range(6):
            copy = words[:]
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = "new"
            texts.append(" ".join(copy))
    bits = [slow_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(bits):
        for j in range(i):
            if (a ^ bits[j]).bit_count() <= 3:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = {r["doc_id"]: (r["fingerprint"] % (1 << 64), r["component_id"])
             for r in near_duplicates(documents(*enumerate(texts))).collect()}
    assert found == {i: (bits[i], group[i]) for i in range(len(texts))}
    assert len(set(group)) < len(texts)


def components(links, nodes) -> dict[int, int]:
    group = {n: n for n in nodes}
    for a, b in links:
        low, high = sorted((group[a], group[b]))
        group = {n: low if g == high else g for n, g in group.items()}
    return group


def test_crowded_blocks_are_split(spark, monkeypatch):
    """300 fingerprints that share their upper 40 bits, in blocks that hold 100 at most."""
    monkeypatch.setattr(simhash, "FEW", 100)
    rng = random.Random(5)
    bits = dict(enumerate(rng.sample(range(1 << 24), 200)))
    for i in range(200, 300):
        bits[i] = bits[rng.randrange(i)] ^ 1 << rng.randrange(24) ^ 1 << rng.randrange(24)
    nodes = spark.createDataFrame(list(bits.items()), "id long, fingerprint long")
    found = [(r["a"], r["b"]) for r in simhash.fingerprint_links(nodes).collect()]
    close = [(a, b) for a in bits for b in range(a) if (bits[a] ^ bits[b]).bit_count() <= 3]
    assert components(found, bits) == components(close, bits)


def test_groups_of_odd_documents(odd_documents):
    rows = near_duplicates(odd_documents).collect()
    empty = {r["doc_id"]: r["component_id"] for r in rows if r["fingerprint"] == 0}
    assert len(rows) == 6 and empty == {1: 1, 2: 1}
    assert near_duplicates(odd_documents.limit(0)).count() == 0
