"""Tokens, files, packing and mixing: round trips and exact sums."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from drawer_analytics.llm.mixing import mix, words
from drawer_analytics.llm.packing import Plan, pack_documents
from drawer_analytics.llm.token_files import SequenceFile, read_token_files, write_token_files
from drawer_analytics.llm.tokens import default_vocabulary, text_encoder


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(default_vocabulary())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@given(st.lists(st.lists(st.sampled_from([*"ab1é \n\t\x1c\x85\u00a0'st.#日<|>", "<|endoftext|>"]))
                .map("".join), max_size=5))
@settings(max_examples=150, deadline=None)
def test_ids_equal_those_of_encoding_at_once(plain, texts):
    encoder = text_encoder(default_vocabulary())
    assert [encoder.ids(t).tolist() for t in texts] == [plain(t) for t in texts]


@pytest.mark.parametrize("part", [" ", "\n", "a", "1", "-", "é", " a", "\u3000"])
def test_long_runs_have_the_same_ids(plain, part):
    for text in (part * 200_000, part * 2_000 + "b", "b" + part * 2_000):
        assert text_encoder(default_vocabulary()).ids(text).tolist() == plain(text)


def test_added_tokens_keep_their_ids():
    assert text_encoder(default_vocabulary()).ids("a<|endoftext|>b").tolist() == [64, 50256, 65]


def test_token_files_give_back_every_document(odd_documents, plain, tmp_path):
    files = write_token_files(odd_documents, str(tmp_path), length=16)
    rows = sorted(read_token_files(files).collect(), key=lambda r: r["start"])
    want = sorted(((r["doc_id"], plain(r["text"]) + [2]) for r in odd_documents.collect()),
                  key=lambda r: (r[0] is not None, r[0], len(r[1])))
    assert [(r["doc_id"], r["n_tokens"], r["ids_crc32"]) for r in rows] == [
        (d, len(ids), zlib.crc32(np.array(ids, "<u4"))) for d, ids in want]
    assert [r["start"] for r in rows] == np.cumsum([0] + [len(i) for _, i in want])[:-1].tolist()
    for row in files.collect():
        file = SequenceFile(row["file"])
        tokens, mask = file[len(file) - 1]
        assert len(tokens) == 16 and mask.sum() == (row["n_tokens"] - 1) % 16 + 1
        assert sum(int(file[i][1].sum()) for i in range(len(file))) == row["n_tokens"]


def test_no_documents_give_no_files(odd_documents, tmp_path):
    assert read_token_files(write_token_files(odd_documents.limit(0), str(tmp_path))).count() == 0


@given(st.dictionaries(st.integers(1, 63), st.integers(1, 40), max_size=20), st.integers(1, 9))
@settings(max_examples=300, deadline=None)
def test_plan_fills_sequences_without_gaps(counts, groups):
    plan = Plan(counts, 64, groups)
    filled = defaultdict(list)
    for length, n in counts.items():
        for sequence, offset in zip(*plan.places(np.full(n, length), np.arange(n))):
            filled[int(sequence)].append((int(offset), length))
    for pieces in filled.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 64
    assert sorted(filled) == list(range(plan.sequences))


def test_few_sequences():
    rng = random.Random(1)
    counts = defaultdict(int)
    for _ in range(20_000):
        counts[min(2047, int(rng.lognormvariate(6, 1)) + 1)] += 1
    least = sum(k * n for k, n in counts.items()) / 2048
    assert Plan(counts, 2048, 256).sequences < 1.01 * least


def test_packed_documents(odd_documents, plain):
    rows = pack_documents(odd_documents, 64).collect()
    tokens = sum(len(plain(r["text"])) + 1 for r in odd_documents.collect())
    assert sum(r["length"] for r in rows) == tokens
    long = sorted((r["piece"], r["start"], r["length"]) for r in rows if r["doc_id"] == 4)
    assert all(n == 64 for _, _, n in long[1:])
    assert [s for _, s, _ in long] == np.cumsum([0] + [n for *_, n in long])[:-1].tolist()
    assert pack_documents(odd_documents.limit(0)).count() == 0


def test_mix_reaches_its_targets(documents):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randrange(1, 60), source) for i, source in
            enumerate(["a"] * 300 + ["b"] * 300 + ["c"] * 20 + [None] * 200)]
    docs = documents(*rows).withColumn("size", words())
    first, again = (mix(docs).collect() for _ in range(2))
    assert {(r["doc_id"], r["copies"]) for r in first} == {(r["doc_id"], r["copies"]) for r in again}
    size, taken, target = defaultdict(int), defaultdict(int), {}
    for r in first:
        size[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
        target[r["source"]] = r["target"]
        assert 0 <= r["copies"] <= 2
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    # The weights are 5, 2, 1 and 5 again for the null source, which stops like c.
    assert [target[s] == 2 * size[s] for s in ("a", "b", "c", None)] == [False, False, True, True]
    assert target["a"] == pytest.approx(2.5 * target["b"])
    assert all(abs(taken[s] - target[s]) <= 60 for s in size)


def test_shares_follow_the_odds(documents):
    """Of equally long documents in a source sampled to half, those with odds 4 come more often."""
    docs = documents(*((i, "one two", "a") for i in range(4000))).withColumn("size", words())
    rows = mix(docs, odds=F.when(F.col("doc_id") % 2 == 0, 4).otherwise(1), share=0.5).collect()
    taken = [sum(r["copies"] for r in rows if r["doc_id"] % 2 == odd) for odd in (0, 1)]
    assert sum(taken) == 2000
    # Odds c * 4 and c with a mean chance of one half give chances of 2/3 and 1/3.
    assert taken[0] / 2000 == pytest.approx(2 / 3, abs=0.04)


def test_documents_without_words_stop_at_twice_too(documents):
    docs = documents((1, "", "small"), (2, "a b", "small"), *((i, "w " * 50, "x") for i in range(3, 40)))
    rows = mix(docs.withColumn("size", words())).where("source = 'small'").collect()
    assert [r["copies"] for r in rows] == [2, 2]


def test_rows_told_apart_by_their_text(documents):
    docs = documents(*((None, f"text {i}", "a") for i in range(1000))).withColumn("size", words())
    rows = mix(docs, keys=("doc_id", "text"), share=0.5).collect()
    assert sum(r["copies"] for r in rows) == 500


def test_mix_of_odd_documents(odd_documents):
    sized = odd_documents.withColumn("size", words())
    assert mix(sized).count() == 6 and mix(sized.limit(0)).count() == 0
