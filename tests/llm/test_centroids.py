import hashlib
import math

import numpy as np
import pytest

from playstats.llm import centroids


def plain_clusters(rows, k, rounds, length):
    """Every distance measured, in Python's integers."""
    limit = 1 << 27
    kept = [
        (vec_id, [max(-limit, min(limit, math.floor(1024 * x))) for x in vector])
        for vec_id, vector in rows
        if vector is not None and len(vector) == length and all(x is not None and math.isfinite(x) for x in vector)
    ]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"3:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    points = [list(vector) for _, vector in order[:k]]

    def assign():
        found = []
        for vec_id, vector in kept:
            d = [sum((a - b) ** 2 for a, b in zip(vector, point, strict=True)) for point in points]
            found.append((vec_id, d.index(min(d)), min(d), vector))
        return found

    for _ in range(rounds):
        assigned = assign()
        for c in range(len(points)):
            own = [vector for _, cluster, _, vector in assigned if cluster == c]
            if own:
                points[c] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    return sorted((str(vec_id), cluster, d) for vec_id, cluster, d, _ in assign()), points


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(300, 6)) + rng.integers(-2, 3, size=(300, 1))
    rows = [(k, vector.tolist()) for k, vector in enumerate(vectors)]
    rows += [(900 + k, [0.25] * 6) for k in range(40)] + [(7, rows[7][1]), (None, [1.0] * 6)]
    rows += [(500, None), (501, []), (502, [1.0] * 5), (503, [1.0] * 5 + [None]), (504, [1.0] * 5 + [math.nan]), (505, [1.0] * 5 + [-math.inf])]
    return rows + [(506, [1e300, -1e300, 0.0, 0.0, 0.0, 0.0]), (507, [200_000.0] * 6)]


def test_clusters_match_measuring_every_distance(spark, rows):
    table = spark.createDataFrame([(*row, 1) for row in rows], "vec_id long, embedding array<double>, `cluster` int").repartition(4)
    found, points = centroids.cluster_vectors(table, k=5, rounds=4, length=6)
    expected, expected_points = plain_clusters(rows, 5, 4, 6)
    assert points.tolist() == expected_points
    assert sorted((str(r.vec_id), r.cluster, r.distance) for r in found.collect()) == expected


@pytest.mark.parametrize("n", [0, 1, 3])
def test_fewer_vectors_than_centroids(spark, rows, n):
    table = spark.createDataFrame(rows[:n], "vec_id long, embedding array<double>")
    found, points = centroids.cluster_vectors(table, k=5, rounds=2, length=6)
    assert len(points) == n and sorted(r.distance for r in found.collect()) == [0] * n


def test_bounds_never_exceed_distances_and_leave_few_to_measure():
    rng = np.random.default_rng(1)
    groups = rng.integers(-3000, 3000, size=(8, 64))
    vectors = groups[rng.integers(0, 8, 2000)] + rng.integers(-200, 200, size=(2000, 64))
    pivots = centroids.choose_pivots(vectors[:64])
    to_pivots = np.stack([np.square(vectors - p).sum(axis=1) for p in pivots], axis=1)
    bounds = centroids.lower_bounds(to_pivots, groups, pivots)
    exact = np.stack([np.square(vectors - c).sum(axis=1) for c in groups], axis=1)
    assert (bounds <= exact).all()
    assert (bounds <= exact.min(axis=1, keepdims=True)).mean() < 0.5


def test_registered_query_matches_plain_clustering(spark, odd_dir):
    found = centroids.embedding_clusters(spark, odd_dir).collect()
    rows = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/embeddings.parquet").select("vec_id", "embedding").collect()]
    expected, points = plain_clusters(rows, 8, 10, 64)
    assert sorted((str(r.vec_id), r.cluster, r.distance) for r in found) == expected
    assert {r.inertia for r in found} == {sum(d for *_, d in expected)}
    for r in found:
        assert r.cluster_inertia == sum(d for _, cluster, d in expected if cluster == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, points[r.cluster])).encode()).hexdigest()
