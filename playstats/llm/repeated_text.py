"""Removing long passages that repeat, within one text or across texts.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts anywhere
else in the texts, read as UTF-8. Sorting every suffix would move each byte two
hundred times, so only suffixes at anchors are sorted:

1. An anchor is the 32-byte string with the smallest hash inside a window of
   ``LENGTH`` bytes. It depends on the window alone, so equal windows have equal
   anchors at equal places. About one byte in 85 is an anchor.
2. The surroundings of an anchor are the text of all windows that have it. Where
   equal surroundings occur twice, all their windows are repeated. They are
   counted by hash, so thousands of copies of a passage never meet in one task.
3. One text of each different surroundings is cut into pieces of ``_PIECE``
   windows, laid out from the anchor. Equal windows lie in pieces with the same
   core, the text that all windows of a piece share. Most cores occur once, and
   their pieces are done. Pieces that occur twice are repeated as a whole.
4. Other pieces with a common core sit at the edges of repeated passages. Their
   windows are suffixes of the texts, to be put in order: sampled splitters deal
   them to tasks by range, each task orders its range by deep-shallow sorting,
   and neighbours that share ``LENGTH`` bytes are repeated. Splitters fall inside
   long runs of equal windows too, so the first and last window of every task are
   compared with those of the others.
5. The repeated windows are cut from each text.

Matches never cross texts and are judged on the input, not on what is left.
Defined results: null is the empty text; texts shorter than ``LENGTH`` bytes
lose nothing; repeated rows repeat each other; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playstats.llm.storage import free_shuffle_files, stored
from playstats.llm.suffix_sort import deep_shallow_sort
from playstats.session import default_parallelism

LENGTH = 200
_PIECE = 8  # windows
_ANCHOR = 32
_REACH = LENGTH - _ANCHOR  # how far before its anchor a window can start
_CHUNK_BYTES = 1 << 20
_BLOCK = 50_000


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _anchor_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the 32 bytes at each place, by doubling the length from one byte up."""
    x = data.astype(np.uint64)
    for step in (1, 2, 4):
        x = x[:-step] | x[step:] << np.uint64(8 * step)
    for step in (8, 16):
        x = _mixed(x[:-step] * np.uint64(0x9E3779B97F4A7C15) + x[step:])
    return x


def _find_anchors(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Text number, hash, place, first and last window start, and hash of the surroundings of each anchor."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(text) for text in texts])
    hashes = _anchor_hashes(data)
    lowest = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while 2 * width <= _REACH + 1:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    rest = _REACH + 1 - width
    lowest = np.minimum(lowest[: len(lowest) - rest], lowest[rest:])
    anchors = (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)
    starts = np.arange(len(anchors))
    owner = np.searchsorted(ends, starts, side="right")
    whole = starts + LENGTH <= ends[owner]
    starts, anchors, owner = starts[whole], anchors[whole], owner[whole]
    new = np.flatnonzero(np.diff(anchors, prepend=-1) | np.diff(owner, prepend=-1))
    last = np.append(new[1:], len(starts)) - 1
    begin = (ends - [len(text) for text in texts])[owner[new]]
    # Hashes of 32 bytes side by side, the last one flush with the end, cover the surroundings.
    around = (starts[last] - starts[new]).astype(np.uint64)
    for step in range(0, LENGTH + _REACH, _ANCHOR):
        places = np.minimum(starts[new] + step, starts[last] + LENGTH - _ANCHOR)
        around = _mixed(around * np.uint64(0x9E3779B97F4A7C15) + hashes[places])
    return (
        owner[new], hashes[anchors[new]].astype(np.int64), around.astype(np.int64),
        anchors[new] - begin, starts[new] - begin, starts[last] - begin,
    )


def _anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["anchor", "around_key", "doc_id", "text_key", "place", "first", "last"]
    for batch in batches:
        chunk, rows, size = [], [], 0
        texts = batch.column("text").to_pylist()
        for row, text in enumerate(texts):
            data = text.encode("utf-8", "surrogatepass")
            if len(data) >= LENGTH:
                chunk.append(data)
                rows.append(row)
                size += len(data)
            if chunk and (size >= _CHUNK_BYTES or row == len(texts) - 1):
                owner, hashes, around, place, first, last = _find_anchors(chunk)
                taken = pa.array(np.array(rows)[owner])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(hashes), pa.array(around), batch.column("doc_id").take(taken), batch.column("text_key").take(taken),
                        *(pa.array(x.astype(np.int32)) for x in (place, first, last)),
                    ],
                    names,
                )
                chunk, rows, size = [], [], 0


def _surroundings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of all windows around each anchor."""
    names = ["doc_id", "text_key", "place", "first", "last", "around"]
    for batch in batches:
        columns = (batch.column(name).to_pylist() for name in ("doc_id", "text_key", "text", "anchors"))
        rows = []
        for doc_id, text_key, text, anchors in zip(*columns, strict=True):
            data = text.encode("utf-8", "surrogatepass")
            for a in anchors:
                first, last = a["first"], a["last"]
                rows.append((doc_id, text_key, a["place"], first, last, data[first : last + LENGTH]))
                if len(rows) == _BLOCK:
                    yield _batch(rows, names)
                    rows = []
        yield _batch(rows, names)


_TYPES = {"place": pa.int32(), "first": pa.int32(), "last": pa.int32(), "begin": pa.int32(), "end": pa.int32(), "around": pa.binary(), "edge": pa.binary()}


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, _TYPES.get(n, pa.int64())) for c, n in zip(columns, names, strict=True)], names)


def _equal_neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Byte ranges of one task's windows that occur twice in it, and its first and last window as ``edge``."""
    names = ["doc_id", "text_key", "begin", "end", "edge"]
    rows = [row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True)]
    # Numbers at the end tell equal windows apart.
    order, shared = deep_shallow_sort([row[3] + number.to_bytes(4, "big") for number, row in enumerate(rows)])
    repeated = [place for place, n in enumerate(shared) if n >= LENGTH or place + 1 < len(shared) and shared[place + 1] >= LENGTH]
    found = [(*rows[order[place]][:3], rows[order[place]][2] + LENGTH, None) for place in repeated]
    edges = {rows[number][3]: number for number in (order[:1] + order[-1:])}
    found += [(*rows[number][:3], rows[number][2] + LENGTH, window) for window, number in edges.items()]
    yield _batch(found, names)


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("begin", pa.int32()), ("end", pa.int32())])
    for batch in batches:
        spans, kept = [], []
        for text, ranges in zip(batch.column("text").to_pylist(), batch.column("ranges").to_pylist(), strict=True):
            data, merged = text.encode("utf-8", "surrogatepass"), []
            for begin, end in sorted((r["begin"], r["end"]) for r in ranges or ()):
                if merged and begin <= merged[-1]["end"]:
                    merged[-1]["end"] = max(merged[-1]["end"], end)
                else:
                    merged.append({"begin": begin, "end": end})
            spans.append(merged)
            edges = [0, *(edge for s in merged for edge in (s["begin"], s["end"])), len(data)]
            kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(spans, pa.list_(span)), pa.array(kept, pa.binary())], ["doc_id", "spans", "kept"]
        )


def _ranges(rows: DataFrame, begin: Column, end: Column) -> DataFrame:
    return rows.select("doc_id", "text_key", begin.cast("int").alias("begin"), end.cast("int").alias("end"))


def _repeats_between(compared: DataFrame) -> DataFrame:
    """Byte ranges that windows cover which occur in different surroundings, given one text of each."""
    spark, piece = compared.sparkSession, ["core_key", "piece_key", "piece_check"]
    block = F.explode(F.expr(f"sequence((place - last) div {_PIECE}, (place - first) div {_PIECE})"))
    text = F.expr(f"substring(around, start - first + 1, stop - start + {LENGTH})")
    core = F.expr(f"substring(around, core_at - first + 1, {LENGTH - _PIECE + 1})")
    pieces = (
        compared.withColumn("block", block)
        .withColumn("core_at", F.expr(f"int(place - {_PIECE} * block)"))
        .withColumn("start", F.greatest("first", F.col("core_at") - (_PIECE - 1)))
        .withColumn("stop", F.least("last", "core_at"))
        .select(
            "doc_id", "text_key", "place", "start", "stop",
            F.xxhash64(core, "block").alias("core_key"), F.xxhash64(text).alias("piece_key"), F.hash(text).alias("piece_check"),
        )
    )
    cores = pieces.groupBy("core_key").agg(F.count("*").alias("n"), (F.min("piece_key") != F.max("piece_key")).alias("mixed"))
    shared = stored(pieces.join(cores.where("n > 1").drop("n"), "core_key"))
    free_shuffle_files(spark)
    copied = shared.groupBy(*piece).agg(F.count("*").alias("n")).where("n > 1").select(*piece)
    whole = _ranges(shared.join(copied, piece, "left_semi"), F.col("start"), F.col("stop") + LENGTH)

    one = F.min(F.struct("doc_id", "text_key", "place", "start", "stop")).alias("one")
    different = shared.where("mixed").groupBy(*piece).agg(one).select("one.*")
    here = [compared[c].eqNullSafe(different[c]) for c in ("doc_id", "text_key", "place")]
    windows = stored(
        compared.join(different, here[0] & here[1] & here[2])
        .select(compared["doc_id"], compared["text_key"], "first", "around", F.explode(F.sequence("start", "stop")).alias("at"))
        .select("doc_id", "text_key", "at", F.expr(f"substring(around, at - first + 1, {LENGTH})").alias("window"))
    )
    free_shuffle_files(spark)
    tasks = max(default_parallelism(spark), windows.count() // _BLOCK + 1)
    ordered = stored(
        windows.repartitionByRange(tasks, "window", "doc_id", "at")
        .mapInArrow(_equal_neighbours, "doc_id long, text_key long, begin int, end int, edge binary")
    )
    free_shuffle_files(spark)
    edges = ordered.where("edge is not null")
    met = edges.join(edges.groupBy("edge").agg(F.count("*").alias("n")).where("n > 1"), "edge", "left_semi")
    return whole.unionByName(ordered.where("edge is null").drop("edge")).unionByName(met.drop("edge"))


def cut_repeated_text(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``spans`` (byte ranges that go) and ``kept`` (the bytes that stay)."""
    spark = docs.sparkSession
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")
    ).withColumn("text_key", F.xxhash64("text"))
    place, span = ["doc_id", "text_key", "place", "first", "last"], "place int, first int, last int"
    anchors = texts.mapInArrow(_anchors, f"anchor long, around_key long, doc_id long, text_key long, {span}")
    around = ["anchor", "around_key", (F.col("place") - F.col("first")).alias("before")]

    def with_texts(rows: DataFrame, how: str) -> DataFrame:
        same = texts["doc_id"].eqNullSafe(rows["doc_id"]) & (texts["text_key"] == rows["text_key"])
        return texts.join(rows, same, how).select(texts["doc_id"], texts["text_key"], "text", rows.columns[-1])

    # All of ``first`` come from one row. Unlike a struct's minimum, they need no sorting.
    surroundings = stored(anchors.groupBy(*around).agg(F.count("*").alias("n"), *[F.first(c).alias(c) for c in place]))
    copied = surroundings.where("n > 1").select("anchor", "around_key", "before")
    whole = stored(
        _ranges(
            anchors.select("*", around[-1]).join(copied, ["anchor", "around_key", "before"], "left_semi"),
            F.col("first"), F.col("last") + LENGTH,
        )
    )
    free_shuffle_files(spark)

    several = surroundings.groupBy("anchor").agg(F.count("*").alias("different")).where("different > 1")
    by_text = (
        surroundings.join(several, "anchor", "left_semi").groupBy("doc_id", "text_key")
        .agg(F.collect_set(F.struct("place", "first", "last")).alias("anchors"))
    )
    compared = stored(
        with_texts(by_text, "inner").mapInArrow(_surroundings, f"doc_id long, text_key long, {span}, around binary")
    )
    free_shuffle_files(spark)
    covered = stored(
        whole.unionByName(_repeats_between(compared))
        .groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("begin", "end")).alias("ranges"))
    )
    free_shuffle_files(spark)
    return with_texts(covered, "left").mapInArrow(_cut, "doc_id long, spans array<struct<begin: int, end: int>>, kept binary")


def document_repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a hash of what stays."""
    cut = cut_repeated_text(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    removed = F.expr("aggregate(spans, 0L, (total, s) -> total + s.end - s.begin)")
    return cut.select(
        "doc_id",
        (F.octet_length("kept") + removed).alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
