"""Centroid clustering of vectors, with distances bounded by Ptolemy's inequality.

For four points x, c, p, q of Euclidean space, d(x, p) d(c, q) and d(x, q) d(c, p)
differ by at most d(x, c) d(p, q). Pivots p and q stay fixed, so every vector's
distances to them are computed once and kept beside it. In each round they bound
its distance to every centroid from below; only centroids that the bound leaves
possible are measured.

All results are exact. Vectors become whole numbers in steps of 1/1024, distances
and sums are whole numbers too, and bounds are rounded down by more than their
possible error. A task adds up its own vectors by centroid, so a round moves one
row per task, centroid and component, however the vectors are spread.

Defined results: vectors of another length, with a null or a non-finite component
or without any are left out; components beyond 131,072 count as that value, which
keeps distances within 64 bits; repeated rows are clustered each; ties go to the
centroid with the smaller number; with fewer vectors than centroids, each starts
one; an empty table gives no rows; further columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstats.llm.storage import stored

LENGTH = 64
CENTROIDS = 8
ROUNDS = 10
SEED = 3
PIVOTS = 4
PIVOT_CANDIDATES = 64
_LARGEST = 1 << 27
_BLOCK = 4096
_SLACK = 1e-12  # far above the relative rounding error of the few operations behind a bound


def _squared(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.square(vectors - point).sum(axis=1)


def choose_pivots(vectors: np.ndarray, n: int = PIVOTS) -> np.ndarray:
    """Up to ``n`` different vectors far from each other: each next one is farthest from those before."""
    chosen = [0]
    nearest = _squared(vectors, vectors[0])
    while len(chosen) < n and nearest.any():
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, _squared(vectors, vectors[chosen[-1]]))
    return vectors[chosen]


def lower_bounds(to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """For each vector (its squared distances to the pivots) and centroid, no more than their squared distance."""
    x = np.sqrt(to_pivots.astype(np.float64))
    c = np.sqrt(np.array([_squared(centroids, pivot) for pivot in pivots], np.float64))
    bounds = np.zeros((len(x), len(centroids)))
    for p, q in combinations(range(len(pivots)), 2):
        one, other = x[:, p, None] * c[q], x[:, q, None] * c[p]
        apart = np.abs(one - other) - _SLACK * (one + other)
        np.maximum(bounds, apart / np.sqrt(float(np.square(pivots[p] - pivots[q]).sum())), out=bounds)
    return np.square(bounds) * (1 - _SLACK)


def nearest(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid and its squared distance."""
    bounds = lower_bounds(to_pivots, centroids, pivots)
    distances = np.full(bounds.shape, np.iinfo(np.int64).max)
    likely = bounds.argmin(axis=1)
    best = np.empty(len(vectors), np.int64)
    for k, centroid in enumerate(centroids):
        rows = np.flatnonzero(likely == k)
        best[rows] = distances[rows, k] = _squared(vectors[rows], centroid)
    for k, centroid in enumerate(centroids):
        rows = np.flatnonzero((bounds[:, k] <= best) & (likely != k))
        distances[rows, k] = _squared(vectors[rows], centroid)
        best[rows] = np.minimum(best[rows], distances[rows, k])
    return distances.argmin(axis=1), best


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, _BLOCK):
            block = batch.slice(start, _BLOCK)
            vectors = block.column("vector").flatten().to_numpy().astype(np.int64)
            yield block, vectors.reshape(block.num_rows, -1)


def _measure_pivots(batches: Iterable[pa.RecordBatch], pivots: np.ndarray) -> Iterator[pa.RecordBatch]:
    for block, vectors in _blocks(batches):
        distances = np.stack([_squared(vectors, pivot) for pivot in pivots], axis=1)
        offsets = pa.array(np.arange(0, distances.size + 1, len(pivots), dtype=np.int32))
        yield pa.RecordBatch.from_arrays(
            [*block.columns, pa.ListArray.from_arrays(offsets, pa.array(distances.ravel()))], [*block.schema.names, "to_pivots"]
        )


def _assign(batches: Iterable[pa.RecordBatch], centroids: np.ndarray, pivots: np.ndarray, sums: bool) -> Iterator[pa.RecordBatch]:
    """The nearest centroid of every vector, or the number and sums of each centroid's vectors."""
    totals = np.zeros((len(centroids), centroids.shape[1] + 1), object)  # Python's integers don't overflow
    for block, vectors in _blocks(batches):
        to_pivots = block.column("to_pivots").flatten().to_numpy().reshape(len(vectors), -1)
        cluster, distance = nearest(vectors, to_pivots, centroids, pivots)
        if not sums:
            columns = [block.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])
            continue
        for k in np.unique(cluster):
            own = vectors[cluster == k]
            totals[k] += np.array([len(own), *own.sum(axis=0).tolist()], object)
    if sums:
        clusters, places = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays(
            [pa.array(clusters, pa.int32()), pa.array(places, pa.int32()), pa.array([str(x) for x in totals[clusters, places]], pa.string())],
            ["cluster", "place", "total"],
        )


def _moved(vectors: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Every centroid at the mean of its vectors, rounded down; one without vectors stays."""
    sums = vectors.mapInArrow(partial(_assign, centroids=centroids, pivots=pivots, sums=True), "cluster int, place int, total string")
    totals: dict[int, dict[int, int]] = {}
    for row in sums.groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
        totals.setdefault(row.cluster, {})[row.place] = int(row.total)
    moved = centroids.copy()
    for cluster, total in totals.items():
        moved[cluster] = [total.get(place, 0) // total[0] for place in range(1, centroids.shape[1] + 1)]
    return moved


def cluster_vectors(
    embeddings: DataFrame, k: int = CENTROIDS, rounds: int = ROUNDS, length: int = LENGTH, seed: int = SEED
) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``cluster`` and squared ``distance`` of every vector, and the final centroids.

    ``embeddings`` has ``vec_id`` and ``embedding``. Centroids start at the ``k``
    vectors whose ids have the smallest hashes with ``seed``; distances and
    centroids are in steps of 1/1024.
    """
    whole = f"size(embedding) = {length} and forall(embedding, x -> x is not null and abs(double(x)) < double('infinity'))"
    steps = F.transform("embedding", lambda x: F.least(F.greatest(
        F.floor(x.cast("double") * 1024).cast("double"), F.lit(-float(_LARGEST))), F.lit(float(_LARGEST))).cast("int"))
    vectors = embeddings.where(whole).select(F.col("vec_id").cast("long").alias("vec_id"), steps.alias("vector"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    # A bounded number of rows: where centroids start, and the vectors to choose pivots from.
    first = vectors.orderBy(order, "vector").limit(max(k, PIVOT_CANDIDATES)).collect()
    if not first:
        return vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), np.zeros((0, length), np.int64)
    first = np.array([row.vector for row in first], np.int64)
    centroids, pivots = first[:k], choose_pivots(first)
    measured = stored(vectors.mapInArrow(partial(_measure_pivots, pivots=pivots), "vec_id long, vector array<int>, to_pivots array<long>"))
    for _ in range(rounds):
        centroids = _moved(measured, centroids, pivots)
    found = partial(_assign, centroids=centroids, pivots=pivots, sums=False)
    return stored(measured.mapInArrow(found, "vec_id long, cluster int, distance long")), centroids


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every embedding, with the inertia of its cluster and of all, and a hash of its centroid."""
    assigned, centroids = cluster_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    inertia = {row.cluster: row.inertia for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    rows = [
        (k, own, sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[k].tolist())).encode()).hexdigest())
        for k, own in inertia.items()
    ]
    clusters = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
