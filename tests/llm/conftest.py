"""Small document tables; all texts are made up for the tests."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from (id, text) or (id, text, source) rows."""
    def build(*rows):
        return spark.createDataFrame(
            [(r[0], r[1], "en", r[2] if len(r) > 2 else "s", len(r[1] or "")) for r in rows], SCHEMA)
    return build


@pytest.fixture(scope="session")
def odd_documents(documents):
    """A null text, an empty one, a null id, a repeated row and a very long text."""
    return documents((1, None), (2, ""), (None, "no id but words"), (3, "same row"),
                     (3, "same row"), (4, "long " * 50_000, None))
