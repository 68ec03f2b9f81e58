"""Small corpora that the tests build, and a folder for intermediate tables."""

from __future__ import annotations

import pytest

from marqlake import session

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def corpus(spark):
    """Make documents of texts; ids count from 0 unless rows give them."""

    def build(texts):
        rows = [row if isinstance(row, tuple) else (k, row) for k, row in enumerate(texts)]
        return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], SCHEMA)

    return build


@pytest.fixture
def folder(spark):
    return session.run_dir(spark, "test-corpus")
