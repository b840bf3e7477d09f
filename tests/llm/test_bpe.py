import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from playstats.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE)

# Made up for the test.
TEXTS = [
    "The quick brown fox, the lazy dog!", "don't I'LL we've 12345 3.14", "<|endoftext|>in <|startoftext|> text",
    "ΟΔΟΣ Σ", "Café café ÅNGSTRÖM", "日本語 한국어 \U0001f600\U0001f600", "a\x1cb \x1f c\xa0d", None, "", " \n",
    "x" * 3000 + "abcab" * 2000, "\x00\x01", "<|ENDOFTEXT|>", "new \U000323b0letters \u1c89 <|endoftext|>\u1c89",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def test_ids_and_decoded_text_match_the_library(spark, library):
    docs = spark.createDataFrame([(k, text, [k]) for k, text in enumerate(TEXTS * 2)], "doc_id int, text string, token_ids array<int>")
    rows = bpe.encode(docs, PATH).collect()
    assert len(rows) == len(docs.collect())
    with open(PATH, encoding="utf-8") as file:
        encoder = bpe.Encoder(bpe.Vocabulary(file.read()), bpe.Lexicon(bpe.compile_lexicon({})))
    for row in rows:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.token_ids == ids
        assert encoder.decode(np.array(ids, "<u4").tobytes()) == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize(("n", "expected"), [(100, {"a", "b", "c", "d"}), (3, {"a", "b"}), (1, {"a"}), (0, set())])
def test_lexicon_words_are_those_above_one_count(spark, n, expected):
    docs = spark.createDataFrame([(text,) for text in ("a a a b b c", "C a d d b rare", None)], "text string")
    assert set(bpe.frequent_words(docs.repartition(3), n)) == expected


def test_lexicon_returns_what_was_compiled():
    words = ["a", "an", "and", "band", "hand", "hands", "sand", "thé", "x" * 90]
    entries = {word: word.encode()[::-1] for word in words}
    lexicon = bpe.Lexicon(bpe.compile_lexicon(entries))
    assert all(lexicon.get(word.encode()) == ids for word, ids in entries.items())
    assert all(lexicon.get(word) is None for word in (b"", b"b", b"ha", b"handsy", b"zzz"))


def test_empty_table(spark):
    assert bpe.encoding_digests(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0
