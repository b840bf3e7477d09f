"""Quality scores from histogram gradient-boosted trees over document statistics.

Each text is reduced to a few statistics (shares of signs, repetition, word
lengths). Their values are put in at most 64 bins, so a split is found from sums
per bin. The trees are flattened into arrays, and a whole batch of documents
walks down a tree at once. The model is fitted on a bounded sample of the
labelled rows; every text is then scored.

Defined results: a null text counts as empty, and empty texts are scored like
others; labelled documents that are missing from the table are ignored; without
any labelled row every score is 0.5; repeated rows are scored separately; an
empty table gives no rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playstats.llm.storage import stored

LABELLED_ROWS = 20_000
TREES = 60
DEPTH = 4
KEEP_SCORE = 0.3

_BINS = 64
_SIGN_GROUPS = ("#*$%&<>", "|", "!?", ".,;:", "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "\n", "_=/\\{}[]()@+~^")
_SIGNS = [np.frombuffer(group.encode(), np.uint8) for group in _SIGN_GROUPS]


def statistics(text: str | None) -> list[float]:
    """The statistics that a document is judged by."""
    text = text or ""
    words, data = text.split(), np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    n, size = max(len(words), 1), max(len(data), 1)
    found = np.bincount(data, minlength=256)
    share = found[found > 0] / size
    lines = [line for line in text.split("\n") if line.strip()]
    return [
        len(words), size / n, len(set(words)) / n, max(Counter(words).values(), default=0) / n,
        sum(map(str.__eq__, words, words[1:])) / n, len(set(zip(words, words[1:], strict=False))) / n,
        len(set(lines)) / max(len(lines), 1), len(lines) / n, float(-(share * np.log2(share)).sum()),
        found[128:].sum() / size, *(found[signs].sum() / size for signs in _SIGNS),
    ]


class Forest(NamedTuple):
    """Trees as arrays: node ``k`` of a tree has the children ``2 k + 1`` and ``2 k + 2``."""

    start: float
    feature: np.ndarray  # tree, inner node
    threshold: np.ndarray  # go right above it
    value: np.ndarray  # tree, leaf


def score(forest: Forest, x: np.ndarray) -> np.ndarray:
    """Probability of label 1 for each row of statistics."""
    total, rows = np.full(len(x), forest.start), np.arange(len(x))
    for feature, threshold, value in zip(forest.feature, forest.threshold, forest.value, strict=True):
        node = np.zeros(len(x), np.int64)
        for _ in range(DEPTH):
            node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
        total += value[node - len(feature)]
    return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, labels: np.ndarray, rate: float = 0.2, l2: float = 1.0, least: float = 2.0) -> Forest:
    """Boost ``TREES`` trees on the logistic loss, all nodes of a level at a time."""
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, _BINS + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T, strict=True)], axis=1)
    inner, mean = 2**DEPTH - 1, np.clip(labels.mean(), 0.01, 0.99)
    forest = Forest(
        float(np.log(mean / (1 - mean))), np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf), np.zeros((TREES, inner + 1))
    )
    total = np.full(len(x), forest.start)
    for tree in range(TREES):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = chance - labels, chance * (1 - chance)
        node = np.zeros(len(x), np.int64)
        for depth in range(DEPTH):
            first, width = 2**depth - 1, 2**depth
            gains = np.full((x.shape[1], width, _BINS), 0.0)
            for f in range(x.shape[1]):
                slot = (node - first) * _BINS + binned[:, f]
                g, h = (np.bincount(slot, w, width * _BINS).reshape(width, _BINS).cumsum(axis=1) for w in (slope, bend))
                rest_g, rest_h = g[:, -1:] - g, h[:, -1:] - h
                gain = g**2 / (h + l2) + rest_g**2 / (rest_h + l2) - g[:, -1:] ** 2 / (h[:, -1:] + l2)
                gains[f] = np.where((h >= least) & (rest_h >= least), gain, 0.0)
            for k in range(width):
                f, b = np.unravel_index(gains[:, k].argmax(), (x.shape[1], _BINS))
                if gains[f, k, b] > 0 and b < len(cuts[f]):
                    forest.feature[tree, first + k], forest.threshold[tree, first + k] = f, cuts[f][b]
            rows = np.arange(len(x))
            node = 2 * node + 1 + (x[rows, forest.feature[tree, node]] > forest.threshold[tree, node])
        leaf = node - inner
        g, h = (np.bincount(leaf, w, inner + 1) for w in (slope, bend))
        forest.value[tree] = -rate * g / (h + l2)
        total += forest.value[tree, leaf]
    return forest


def _statistics(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = [statistics(text) for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("quality"), pa.array(values, pa.list_(pa.float64()))], ["quality", "x"])


def train(docs: DataFrame, labels: DataFrame, usable: Column, most: int = LABELLED_ROWS) -> Forest | None:
    """Fit on at most ``most`` labelled documents among the ``usable`` ones, chosen by a hash of ``doc_id``."""
    chosen = stored(
        labels.where(usable & F.col("quality").isNotNull()).select("doc_id", F.col("quality").cast("int").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(most)
    )
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").select("quality", "text")
    found = sorted((row.quality, row.x) for row in rows.mapInArrow(_statistics, "quality int, x array<double>").collect())
    return fit(np.array([x for _, x in found]), np.array([q for q, _ in found])) if found else None


def _score(batches: Iterable[pa.RecordBatch], forest: Broadcast) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x = np.array([statistics(text) for text in batch.column("text").to_pylist()])
        scores = score(Forest(*forest.value), x) if forest.value and len(x) else np.full(len(x), 0.5)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])


def score_documents(docs: DataFrame, forest: Forest | None) -> DataFrame:
    """``doc_id`` and ``score`` for every row; only ``text`` is looked at."""
    values = docs.sparkSession.sparkContext.broadcast(tuple(forest) if forest else None)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(partial(_score, forest=values), "doc_id long, score double")


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labels."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    forest = train(docs, labels, usable=F.col("doc_id").isNotNull() & ~held_out)
    return score_documents(docs, forest).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted")
    )
