"""Small document tables for the text operators."""

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def docs_of(spark):
    """Builds a documents table from texts; ids count from 1."""
    def build(texts, source="web", lang="en"):
        return spark.createDataFrame([(i, t, lang, source, len(t or "")) for i, t in enumerate(texts, 1)], DOCS)

    return build


@pytest.fixture
def odd_docs(spark):
    """Nulls in every column, an empty and a very long text, a repeated row, and extra columns with clashing names."""
    long_text = "the quick brown fox of the north and a slow river in spring " * 4000
    rows = [(1, None, None, None, None), (2, "", "en", "web", 0), (3, long_text, "en", "web", len(long_text)),
            (None, "some words without an id that are here for a test of nulls", "xx", None, 5),
            (4, "one text twice over", "en", "web", 19), (4, "one text twice over", "en", "web", 19)]
    extra = ", digest string, node long, kept boolean, size long, row string, pattern string, words string"
    return spark.createDataFrame([(*row, "x", 1, False, 7, "r", "p", "w") for row in rows], DOCS + extra)
