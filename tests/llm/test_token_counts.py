"""Token counts of every prefix, against encoding each prefix on its own."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from drawer_analytics.llm.token_counts import (
    PrefixCounter,
    characters_within,
    default_model,
    prefix_counts,
    tokens_of,
)


@pytest.fixture(scope="module")
def plain():
    encoder = SentencePieceProcessor(model_file=default_model())
    return lambda text: len(encoder.encode(text or ""))


@pytest.fixture(scope="module")
def counters():
    """One that forgets every word and one that remembers them."""
    return PrefixCounter(default_model(), 0), PrefixCounter(default_model())


PARTS = [*"ab1é \n\t\0.日😀▁<>", "ing", "the ", "  ", "qu", "<0x0A>", "<s>", "ation", "...."]


@given(st.lists(st.none() | st.lists(st.sampled_from(PARTS), max_size=30).map("".join), max_size=4))
@settings(max_examples=150, deadline=None)
def test_each_count_is_that_of_the_prefix_alone(plain, counters, texts):
    want = [[plain(t[:k]) for k in range(1, len(t) + 1)] if t else [] for t in texts]
    for counter in counters:
        assert [c.tolist() for c in counter.counts(texts)] == want


def test_lookups_of_odd_documents(odd_documents, plain):
    counts = prefix_counts(odd_documents).withColumns({
        "n": tokens_of("counts", F.size("counts")), "of_5": tokens_of("counts", 5),
        "within_3": characters_within("counts", 3), "within_none": characters_within("counts", 0),
        "within_all": characters_within("counts", 1_000_000)})
    texts = sorted((r["doc_id"] or 0, r["text"] or "") for r in odd_documents.collect())
    rows = sorted(counts.drop("counts").collect(), key=lambda r: r["doc_id"] or 0)
    assert len(rows) == len(texts)
    for row, (_, text) in zip(rows, texts):
        fit = [k for k in range(min(len(text), 40) + 1) if plain(text[:k]) <= 3]
        assert (row["n_bytes"], row["n"], row["of_5"], row["within_3"], row["within_none"],
                row["within_all"]) == (len(text.encode()), plain(text), plain(text[:5]), max(fit), 0,
                                       len(text))
    assert prefix_counts(odd_documents.limit(0)).count() == 0


def test_other_vocabularies_are_refused(tmp_path):
    from sentencepiece import sentencepiece_model_pb2

    spec = sentencepiece_model_pb2.ModelProto()
    spec.trainer_spec.model_type = spec.trainer_spec.UNIGRAM
    path = tmp_path / "other.model"
    path.write_bytes(spec.SerializeToString())
    with pytest.raises(ValueError, match="byte pairs"):
        PrefixCounter(str(path))
