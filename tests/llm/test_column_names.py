"""Operators that return whole rows accept columns of any name."""

import os

import pytest

from playstats.llm import bpe, exact_dedup, mixing, page_text, quality_rules

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE)
COLUMNS = ["doc_id", "text", "source", "crawl-date", "meta.url", "a`b", "row", "lang"]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents that pass every rule."""
    texts = [" ".join(f"{stem}{k}" for stem in ("rain", "river", "stone", "cloud") for k in range(start, start + 40)) + "." for start in (0, 0, 100)]
    rows = [(k, text, "web", "2024-01-01", "http://a.org", k, "clash", "en") for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, `crawl-date` string, `meta.url` string, `a``b` int, row string, lang string")


@pytest.mark.parametrize(("operator", "new"), [
    (quality_rules.keep_good, []), (exact_dedup.drop_duplicates, []), (mixing.mixed_documents, []),
    (lambda docs: bpe.encode(docs, TOKENIZER), ["token_ids"]),
])
def test_columns_stay_as_they_are(docs, operator, new):
    result = operator(docs)
    assert result.columns == COLUMNS + new
    known = {tuple(row) for row in docs.collect()}
    rows = result.collect()
    assert rows and {tuple(row)[: len(COLUMNS)] for row in rows} <= known


def test_pages_keep_their_columns(spark):
    pages = spark.createDataFrame([("http://a.org", "<p>text", 1)], "url string, html string, `crawl-date` int")
    assert page_text.main_text(pages).collect() == [("http://a.org", 1, "text")]
