"""The corpus pipeline on a few made-up documents."""

from collections import Counter

import corpus_pipeline


def test_stages_in_order(spark):
    def text(start, n=80):
        return " ".join(f"word{k}" for k in range(start, start + n))

    rows = [
        (1, text(0), "web"), (2, text(0).replace(" ", "  "), "web"), (3, text(0, 84), "web"), (4, text(500), "books"),
        (5, text(900), None), (6, "too short", "web"), (7, None, "web"), (8, "", None), (9, "again " * 200, "web"),
    ]
    docs = spark.createDataFrame([(*row, "en", "2024") for row in rows], "doc_id long, text string, source string, lang string, `crawl-date` string")
    before, kept = docs, {}
    for name, stage in corpus_pipeline.STAGES:
        after = spark.createDataFrame(stage(spark, before, "").collect(), stage(spark, before.limit(0), "").schema)
        assert after.columns == docs.columns + (["token_ids"] if name == "token ids" else [])
        kept[name] = Counter(row.doc_id for row in after.collect())
        before = after
    assert set(kept["quality rules"]) == {1, 2, 3, 4, 5}
    assert set(kept["exact copies"]) == {1, 3, 4, 5}
    assert set(kept["near copies"]) == {1, 4, 5}
    assert set(kept["source mix"]) <= {1, 4, 5} and max(kept["source mix"].values()) <= 2
    assert kept["token ids"] == kept["source mix"]
