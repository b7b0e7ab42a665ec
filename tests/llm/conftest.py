"""Helpers for small corpora made up by the tests."""

from __future__ import annotations

import pytest

DOC_COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def make_docs(spark):
    """Build a documents table from texts (ids count up from 0) or (id, text) pairs."""
    def make(texts, source="web"):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        return spark.createDataFrame(
            [(i, t, "en", source, len(t or "")) for i, t in rows], DOC_COLUMNS)
    return make
