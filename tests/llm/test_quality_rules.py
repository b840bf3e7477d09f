import re
from collections import Counter

import pytest

from playstats.llm import quality_rules

SPACES = " \t\n\x0b\x0c\r"

# Made up for the test.
TEXTS = {
    1: "one two three four one two three",
    2: "a a a a a",
    3: None,
    4: "",
    5: " \t\n ",
    6: "line one\nline one\n\n \nother\x0bline\r\nline one",
    7: "café \U0001f600 naïve #tag *bold* $5 50% a|b <x> & joined",
    8: "word " * 3000,
    9: " ".join(str(n) for n in range(2000)),
    10: "two words",
}


def measured(text):
    text = text or ""
    words = re.findall(f"[^{SPACES}]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    covered = {i + k for i, window in enumerate(windows) if counts[window] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines),
        len(lines) - len(set(lines)), len(covered),
    )


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, "row") for k, text in TEXTS.items()] + [(1, TEXTS[1], "again"), (None, "no id", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, failures string")


def test_measurements_match_a_plain_count(docs):
    got = Counter((r.doc_id, *(r[m] for m in quality_rules.MEASUREMENTS)) for r in quality_rules.measure(docs).collect())
    assert got == Counter((r.doc_id, *measured(r.text)) for r in docs.collect())


def test_failure_bits_and_policies(docs):
    rows = {r.doc_id: r for r in quality_rules.ledger(docs).collect()}
    assert rows[3].failures == rows[4].failures == rows[10].failures == 1
    assert rows[8].failures == quality_rules.policy_mask(("repeated_words",))
    assert rows[9].failures == 0


def test_keep_good_returns_rows_unchanged(docs):
    kept = quality_rules.keep_good(docs)
    assert kept.schema.names == docs.schema.names
    assert [tuple(r) for r in kept.collect()] == [(9, TEXTS[9], "row")]


def test_ablation_counts_match_the_ledger(docs):
    ledger = quality_rules.ledger(docs)
    failures = [r.failures for r in ledger.collect()]
    for row in quality_rules.ablation(ledger).collect():
        bit = quality_rules.policy_mask((row.rule,))
        assert row.n_failed == sum(f & bit != 0 for f in failures)
        assert row.n_only_this == sum(f == bit for f in failures)


def test_empty_table(docs):
    assert quality_rules.ledger(docs.limit(0)).count() == 0
    assert quality_rules.keep_good(docs.limit(0)).count() == 0
