import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from playstats.llm import exact_dedup, mixing

SCHEMA = "doc_id long, text string, source string, mix_size string"


def documents(spark, rows):
    return spark.createDataFrame([(k, text, source, "clash") for k, text, source in rows], SCHEMA)


def sentence(start, n=60):
    return " ".join(f"word{i}" for i in range(start, start + n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up rows: copies, near copies, blanks, a repeated row, a null id and a long text."""
    rows = [
        (5, "a  b", "x"), (3, "a\tb", "x"), (9, "a b ", None), (4, None, "y"), (2, "", "y"), (8, " \n", "y"),
        (None, "only without id", "x"), (None, "a b", "z"), (7, "same row", "x"), (7, "same row", "x"),
        (20, sentence(0), "y"), (21, sentence(0) + " end", "y"), (22, "start " + sentence(0), "x"),
        (30, sentence(500, 20_000), "x"), (31, sentence(500, 19_990), "x"), (40, sentence(30), "x"),
    ]
    rows += [(100 + k, "very common text", "x") for k in range(300)]
    return documents(spark, rows)


def test_exact_groups(docs):
    expected, ids = Counter(), defaultdict(list)
    for row in docs.collect():
        ids[re.sub(r"[\x20\x09-\x0D]+", " ", row.text or "")].append(row.doc_id)
    for text, members in ids.items():
        lowest = min((i for i in members if i is not None), default=None)
        expected.update((i, lowest, len(members), hashlib.sha256(text.encode()).hexdigest()) for i in members)
    got = exact_dedup.duplicate_groups(docs).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == expected
    assert sum(r.kept for r in got) == len(ids)
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(ids)


def near_groups(rows, words, percent):
    """Every pair compared."""
    sets = []
    for _, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    lowest = {g: min((rows[k][0] for k in range(len(rows)) if group[k] == g and rows[k][0] is not None), default=None)
              for g in set(group)}
    return Counter((rows[k][0], len(sets[k]), lowest[group[k]]) for k in range(len(rows)))


def test_water_fill_clamps_and_reshares(spark):
    sources = spark.createDataFrame([("a", 10, 3.0), ("b", 100, 1.0), ("c", 100, 2.0)], "source string, source_size long, weight double")
    got = {r.source: r.target for r in mixing.water_fill(sources, epochs=1.5, max_epochs=2.0).collect()}
    # a stops at 20; the other 295 words are shared 1 to 2, which keeps c just below its limit of 200.
    assert got["a"] == 20 and got["b"] == pytest.approx(295 / 3) and got["c"] == pytest.approx(590 / 3)


def test_mix_takes_about_the_target_and_is_repeatable(docs):
    rows = mixing.mix(docs).collect()
    assert len(rows) == docs.count() and rows[0].mix_copies in (0, 1, 2)
    taken, largest, target = Counter(), Counter(), {}
    for r in rows:
        taken[r.source] += r.mix_size * r.mix_copies
        largest[r.source] = max(largest[r.source], r.mix_size)
        target[r.source] = r.mix_target
    assert all(abs(taken[s] - target[s]) <= largest[s] for s in target)
    assert Counter(rows) == Counter(mixing.mix(docs).collect())
    assert mixing.mixed_documents(docs).count() == sum(r.mix_copies for r in rows)
