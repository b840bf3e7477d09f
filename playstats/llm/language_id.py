"""Language identification of whole texts.

A sparse multinomial logistic regression on TF-IDF weighted character n-grams
(one to three characters, hashed). It is trained with the follow-the-
regularised-leader rule, whose elastic-net penalties keep most weights at zero,
and its probabilities are then calibrated with one temperature on texts that
training did not see. The inverse document frequencies come from all labelled
rows; only the fit uses a bounded sample of them. Every text is then scored.

Defined results: ``und`` with score 0 for a null text or one without a letter,
or where there was no labelled row to learn from; repeated rows are scored
separately; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playstats.llm.storage import stored

ROWS_PER_LANGUAGE = 800
EPOCHS = 4
UNKNOWN = "und"

_BITS = 14
_LETTER = regex.compile(r"\p{L}")


class Model(NamedTuple):
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray  # one row per n-gram slot, one column per language
    temperature: float


def ngram_counts(text: str) -> np.ndarray:
    """How often n-grams of one to three characters fall in each hash slot."""
    codes = np.frombuffer(" ".join(("", *text.lower().split(), "")).encode("utf-32-le", "surrogatepass"), "<u4")
    codes = codes.astype(np.uint64)
    counts, grams = np.zeros(1 << _BITS, np.int64), np.zeros(len(codes), np.uint64)
    for n in range(min(3, len(codes))):
        grams = grams[: len(codes) - n] * np.uint64(1_000_003) + codes[n:] + np.uint64(n + 1)
        slots = (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _BITS)
        counts += np.bincount(slots.astype(np.int64), minlength=1 << _BITS)
    return counts


def _weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    x = np.log1p(counts) * idf
    return x / max(np.linalg.norm(x), 1e-12)


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(rows: list[tuple[str, np.ndarray]], idf: np.ndarray, rate: float = 1.0, l1: float = 0.02, l2: float = 0.02) -> Model:
    """Fit a model on ``(language, n-gram counts)`` rows; every fifth row only calibrates the temperature."""
    languages = sorted({language for language, _ in rows})
    labels = np.array([languages.index(language) for language, _ in rows])
    shape = (1 << _BITS, len(languages))
    z, squares = np.zeros(shape), np.zeros(shape)
    texts = [(slots, _weighted(counts, idf)[slots]) for _, counts in rows for slots in [np.flatnonzero(counts)]]

    def weights(slots: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[slots]) * l1 - z[slots]
        return np.where(np.abs(z[slots]) <= l1, 0.0, shrunk / ((1 + np.sqrt(squares[slots])) / rate + l2))

    order = np.random.default_rng(0)
    learned = [k for k in range(len(rows)) if k % 5 or len(rows) < 10]
    for _ in range(EPOCHS):
        for k in order.permutation(learned):
            slots, x = texts[k]
            w = weights(slots)
            error = _softmax(x @ w)
            error[labels[k]] -= 1
            gradient = x[:, None] * error
            after = squares[slots] + gradient**2
            z[slots] += gradient - (np.sqrt(after) - np.sqrt(squares[slots])) / rate * w
            squares[slots] = after
    final = weights(slice(None))
    held = [k for k in range(len(rows)) if k % 5 == 0]
    scores, truth = np.array([texts[k][1] @ final[texts[k][0]] for k in held]), labels[held]
    temperatures = np.geomspace(0.05, 5, 60)
    losses = [-np.log(_softmax(scores / t)[np.arange(len(held)), truth] + 1e-12).mean() for t in temperatures]
    return Model(languages, idf, final, float(temperatures[int(np.argmin(losses))]))


def _ngram_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [ngram_counts(text) for text in batch.column("text").to_pylist()]
        slots = [np.flatnonzero(c) for c in counts]
        yield pa.RecordBatch.from_pydict({
            "lang": batch.column("lang"),
            "slots": pa.array(slots, pa.list_(pa.int32())),
            "counts": pa.array([c[s] for c, s in zip(counts, slots, strict=True)], pa.list_(pa.int32())),
        })


def _texts_with_slots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many of a task's texts fall in each slot; the slot after the last one counts all texts."""
    seen = np.zeros((1 << _BITS) + 1, np.int64)
    for batch in batches:
        for text in batch.column("text").to_pylist():
            seen[:-1] += ngram_counts(text) > 0
            seen[-1] += 1
    slots = np.flatnonzero(seen)
    yield pa.RecordBatch.from_pydict({"slot": pa.array(slots, pa.int32()), "n": pa.array(seen[slots], pa.int64())})


def inverse_frequencies(texts: DataFrame) -> np.ndarray:
    """The inverse document frequency of every n-gram slot over all rows of ``texts``."""
    seen = np.zeros((1 << _BITS) + 1, np.int64)
    for slot, n in texts.select("text").mapInArrow(_texts_with_slots, "slot int, n long").groupBy("slot").agg(F.sum("n")).collect():
        seen[slot] = n
    return np.log((1 + seen[-1]) / (1 + seen[:-1])) + 1


def train(docs: DataFrame, usable: Column, per_language: int = ROWS_PER_LANGUAGE) -> Model | None:
    """Fit on at most ``per_language`` rows of each ``lang`` among the ``usable`` ones, chosen by a hash of ``doc_id``."""
    labelled = usable & F.col("lang").isNotNull() & F.col("text").isNotNull()
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = stored(
        docs.where(labelled).select("doc_id", "lang").withColumn("place", F.row_number().over(by_hash))
        .where(F.col("place") <= per_language).select("doc_id").distinct()
    )
    sample = docs.where(labelled).join(chosen, "doc_id").select("doc_id", "lang", "text")
    rows = []
    for row in sample.select("lang", "text").mapInArrow(_ngram_rows, "lang string, slots array<int>, counts array<int>").collect():
        counts = np.zeros(1 << _BITS, np.int32)
        counts[row.slots] = row.counts
        rows.append((row.lang, counts))
    if not rows:
        return None
    return fit(sorted(rows, key=lambda r: (r[0], r[1].tobytes())), inverse_frequencies(docs.where(labelled)))


def _predict(batches: Iterable[pa.RecordBatch], model: Broadcast) -> Iterator[pa.RecordBatch]:
    languages, idf, weights, temperature = model.value or ([], None, None, 1.0)
    for batch in batches:
        predicted, scores = [], []
        for text in batch.column("text").to_pylist():
            if languages and text and _LETTER.search(text):
                chances = _softmax(_weighted(ngram_counts(text), idf) @ weights / temperature)
                predicted.append(languages[int(chances.argmax())])
                scores.append(float(chances.max()))
            else:
                predicted.append(UNKNOWN)
                scores.append(0.0)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(predicted, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"]
        )


def identify(docs: DataFrame, model: Model | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every row; only ``text`` is looked at."""
    values = docs.sparkSession.sparkContext.broadcast(tuple(model) if model else None)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(partial(_predict, model=values), "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = train(docs, usable=F.col("doc_id").isNotNull() & ~held_out)
    return identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
