"""Packing token streams into sequences of one length: concatenate and cut.

All documents form one long stream of tokens, each closed by an end mark, which
is cut every ``length`` tokens. No token is lost, and only the very last
sequence can need padding. Where a document lies in the stream follows from two
passes of prefix sums:

1. Every task encodes its documents, stores the ids and notes how many tokens
   of the same task came before each document.
2. The tasks' totals, one row each, are added up in order. A document's place is
   its task's sum plus its own, so each document is cut on its own: where a cut
   falls inside it, it has a piece on each side.

Tokens move only from the stored table to the tasks that cut them; nothing is
sorted or shuffled. The stream follows the order in which the documents are read.

Defined results: null and empty texts are an end mark alone; repeated rows are
packed each; an empty table gives no rows; further columns are ignored.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from playstats.llm.bpe import byte_letters
from playstats.llm.chunks import text_chunks
from playstats.llm.storage import stored

TOKENIZER_FILE = "byte_bpe_50k.json"
LENGTH = 1024
END_ID = 0
_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"  # how byte-level tokenizers split text


class StreamEncoder:
    """Encodes texts with a byte-level tokenizer, given its file's content.

    Its merges must be in the order of the ids they give, as training leaves them.
    """

    def __init__(self, tokenizer: str):
        self._file = tokenizer
        spec = json.loads(tokenizer)
        special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        bytes_of = {ord(letter): byte for byte, letter in enumerate(byte_letters())}
        ranks = {token.translate(bytes_of).encode("latin-1"): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self._fast = tiktoken.Encoding("packing", pat_str=_PIECES, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text."""
        try:
            return self._fast.encode_to_numpy(text or "", allowed_special="all")
        except ValueError:  # a million white spaces on end are too many for its pattern
            slow = Tokenizer.from_str(self._file)
            slow.no_truncation()
            return np.array(slow.encode(text, add_special_tokens=False).ids)


def _encode(batches: Iterable[pa.RecordBatch], tokenizer: Broadcast, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder, end, before = StreamEncoder(tokenizer.value), np.array([end_id], "<u4").tobytes(), 0
    task = TaskContext.get().partitionId()
    for batch in batches:
        for chunk in text_chunks(batch):
            texts = chunk.column("text").to_pylist()
            ids = [encoder.encode(text).astype("<u4").tobytes() + end for text in texts]
            places = before + np.cumsum([0, *(len(found) // 4 for found in ids)])
            before = int(places[-1])
            yield pa.RecordBatch.from_arrays(
                [chunk.column("doc_id"), pa.array([task] * len(ids), pa.int32()), pa.array(places[:-1]), pa.array(ids, pa.binary())],
                ["doc_id", "task", "before", "ids"],
            )


def _cut(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
    for batch in batches:
        row, pieces = [], []
        for k, (place, ids) in enumerate(zip(batch.column("place").to_pylist(), batch.column("ids").to_pylist(), strict=True)):
            n, start = len(ids) // 4, 0
            while start < n:
                sequence, offset = divmod(place + start, length)
                stop = min(n, start + length - offset)
                row.append(k)
                pieces.append((start, stop - start, n, sequence, offset, ids[4 * start : 4 * stop]))
                start = stop
        columns = list(zip(*pieces, strict=True)) or [()] * 6
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").take(pa.array(row, pa.int64())),
                *(pa.array(column, pa.int64()) for column in columns[:-1]), pa.array(columns[-1], pa.binary()),
            ],
            names,
        )


def pack(docs: DataFrame, tokenizer: str, length: int = LENGTH, end_id: int = END_ID) -> DataFrame:
    """The pieces of every document in the packed sequences.

    ``start`` and ``length`` tell which of the document's ``doc_tokens`` a piece
    holds, ``sequence_id`` and ``offset`` where it lies, and ``ids`` are its token
    ids as little-endian unsigned 32-bit integers. ``tokenizer`` is the path of a
    byte-level tokenizer's file.
    """
    spark = docs.sparkSession
    with open(tokenizer, encoding="utf-8") as file:
        content = spark.sparkContext.broadcast(file.read())
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    encoded = stored(
        texts.mapInArrow(partial(_encode, tokenizer=content, end_id=end_id), "doc_id long, task int, before long, ids binary")
    )
    totals = encoded.groupBy("task").agg(F.max(F.col("before") + (F.octet_length("ids") / 4).cast("long")).alias("total"))
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("task", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("first"))
    placed = encoded.join(F.broadcast(starts), "task").select("doc_id", (F.col("first") + F.col("before")).alias("place"), "ids")
    return placed.mapInArrow(
        partial(_cut, length=length),
        "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary",
    )


def sequences(pieces: DataFrame) -> DataFrame:
    """``sequence_id`` and ``ids`` of every packed sequence, put together from the pieces of ``pack``."""
    in_order = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(in_order, F.lit(b""), lambda done, piece: F.concat(done, piece["ids"]))
    return pieces.groupBy("sequence_id").agg(joined.alias("ids"))


def document_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into sequences of 1024 tokens, with a checksum of each piece's ids."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    pieces = pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
