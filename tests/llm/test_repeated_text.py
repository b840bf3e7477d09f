import random
from collections import Counter

import pytest

from playstats.llm import repeated_text
from playstats.llm.suffix_sort import deep_shallow_sort


def test_sorted_order_and_shared_prefixes():
    rng = random.Random(3)
    strings = {bytes(rng.choice(b"ab") for _ in range(rng.choice((3, 70)))).ljust(70, b"a") for _ in range(2000)}
    strings = list(strings | {b"a" * k + b"b" * (70 - k) for k in range(70)})
    order, shared = deep_shallow_sort(strings)
    assert [strings[k] for k in order] == sorted(strings)
    for a, b, n in zip(order, order[1:], shared[1:], strict=False):
        assert strings[a][:n] == strings[b][:n] and strings[a][n] != strings[b][n]
    assert deep_shallow_sort([]) == ([], [])


def cut_by_comparing_all_windows(texts):
    length = repeated_text.LENGTH
    texts = [(text or "").encode() for text in texts]
    windows = Counter(text[k : k + length] for text in texts for k in range(len(text) - length + 1))
    kept = []
    for text in texts:
        gone = bytearray(len(text))
        for k in range(len(text) - length + 1):
            if windows[text[k : k + length]] > 1:
                gone[k : k + length] = b"\1" * length
        kept.append(bytes(byte for byte, out in zip(text, gone, strict=True) if not out))
    return kept


@pytest.mark.parametrize("block", [20, repeated_text._BLOCK])
def test_cut_matches_comparing_all_windows(spark, monkeypatch, block):
    """Also with so few windows a task that runs of equal ones are split."""
    monkeypatch.setattr(repeated_text, "_BLOCK", block)
    rng = random.Random(5)

    def noise(n):
        return "".join(rng.choice("abcdefgh é") for _ in range(n))

    shared, other = noise(400), noise(230)
    texts = [
        noise(50) + shared + noise(90), noise(300) + shared[:199] + noise(60), noise(10) + shared[:200], shared[150:] + other,
        other + noise(30) + other, other[:150] + noise(500) + other[80:], "ab" * 400, "x" * 201, "x" * 199, None, "", noise(40_000),
    ]
    rows = [(k, text, "clash") for k, text in enumerate(texts)] + [(0, texts[0], "again"), (None, noise(300), None)]
    rows += [(1000 + k, noise(20) + shared + noise(20), "many") for k in range(150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, anchor string")
    got = Counter((r.doc_id, bytes(r.kept)) for r in repeated_text.cut_repeated_text(docs).collect())
    assert got == Counter(zip([k for k, _, _ in rows], cut_by_comparing_all_windows([t for _, t, _ in rows]), strict=True))


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_text.cut_repeated_text(empty).count() == 0


@pytest.mark.parametrize("step", [1, 2])
def test_anchors_do_not_depend_on_what_surrounds_a_window(step):
    rng = random.Random(step)
    window = bytes(rng.randrange(97, 123) for _ in range(repeated_text.LENGTH))
    places = set()
    for _ in range(5):
        before = bytes(rng.randrange(97, 123) for _ in range(rng.randrange(300)))
        *_, place, first, last = repeated_text._find_anchors([before + window + before])
        start = len(before)
        places |= {int(p) - start for p, a, b in zip(place, first, last, strict=True) if a <= start <= b}
    assert len(places) == 1
