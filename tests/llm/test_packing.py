import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from playstats.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)

# Made up for the test: odd spacing, special tokens, signs of many scripts, blanks and a long text.
TEXTS = [
    "The quick  brown fox,\n\n the lazy dog! ", " don't I'LL we've 12345 3.14", "a <|endoftext|> b<|endoftext|>c <|endoftext|>",
    "Café 日本語 한국어 \U0001f600\U0001f600", "a\x1c b \x1f c\xa0 d　e", None, "", " ", " \n x", "word " * 3000, "x" * 5000, " " * 1_500_000, "same", "same",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, "clash", k) for k, text in enumerate(TEXTS)] + [(None, "no id", "clash", 0), (3, "id again", None, 0)]
    return spark.createDataFrame(rows, "doc_id int, text string, `meta.ids` string, `start-at` int").repartition(5)


@pytest.mark.parametrize("length", [7, 1024])
def test_sequences_hold_every_document_as_the_library_encodes_it(docs, length):
    library = Tokenizer.from_file(PATH)
    rows = packing.pack(docs, PATH, length).collect()
    stream = b"".join(row.ids for row in sorted(packing.sequences(packing.pack(docs, PATH, length)).collect()))
    assert sum(row.length for row in rows) == len(stream) // 4

    at, whole = 0, {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert (row.sequence_id, row.offset) == divmod(at, length)  # no gap, no overlap
        assert 4 * row.length == len(row.ids) and row.length <= length
        at += row.length
        begins = at - row.length - row.start
        whole.setdefault((begins, row.doc_id, row.doc_tokens), []).append(row.ids)
    found = sorted((str(doc_id), np.frombuffer(b"".join(ids), "<u4").tolist()) for (_, doc_id, n), ids in whole.items())
    assert all(len(b"".join(ids)) == 4 * n for (_, _, n), ids in whole.items())
    assert found == sorted(
        (str(row.doc_id), [*library.encode(row.text or "", add_special_tokens=False).ids, packing.END_ID]) for row in docs.collect()
    )


def test_every_character_is_split_as_by_the_library():
    with open(PATH, encoding="utf-8") as file:
        encoder = packing.StreamEncoder(file.read())
    texts = [f" a{c}a1{c}1.{c}. {c} " for c in map(chr, range(0x3000)) if not c.isalpha() or ord(c) % 7 == 0]
    ids = [encoder.encode(text).tolist() for text in texts]
    assert ids == [found.ids for found in Tokenizer.from_file(PATH).encode_batch(texts, add_special_tokens=False)]


def test_empty_table(docs):
    assert packing.pack(docs.limit(0), PATH).count() == 0


def test_registered_query_covers_every_document(spark, odd_dir):
    pieces = packing.document_packing(spark, odd_dir)
    assert pieces.columns == ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    rows = pieces.collect()
    n_docs = spark.read.parquet(f"{odd_dir}/documents.parquet").count()
    assert sum(row.start == 0 for row in rows) == n_docs
    assert len({row.sequence_id for row in rows}) == -(-sum(row.length for row in rows) // 1024)
