"""Clusters of vectors against measuring every distance in plain Python."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from disputelens.llm.centroids import cluster_vectors, lower_bounds


def plain_clusters(vectors: dict[int, list[float]], clusters: int, rounds: int, scale: int = 64):
    points = {k: [math.floor(scale * x) for x in v] for k, v in vectors.items()}
    order = sorted(points, key=lambda k: hashlib.sha256(f"1:{k}".encode()).hexdigest())
    centroids = [points[k] for k in order[:clusters]]

    def assign():
        measured = {k: [sum((a - b) ** 2 for a, b in zip(p, c)) for c in centroids] for k, p in points.items()}
        return {k: (min(range(len(d)), key=lambda i: (d[i], i)), min(d)) for k, d in measured.items()}

    for _ in range(rounds):
        found = assign()
        for c in range(len(centroids)):
            own = [points[k] for k, (label, _) in found.items() if label == c]
            if own:
                centroids[c] = [sum(x) // len(own) for x in zip(*own)]
    return assign(), centroids


def test_clusters_match_plain_distances(spark):
    pick = random.Random(2)
    vectors = {i: [pick.gauss(i % 3, 0.5) for _ in range(6)] for i in range(300)}
    vectors |= {i: vectors[5] for i in range(300, 340)}  # copies and ties
    odd = [(900, None), (901, [1.0] * 5), (902, [1.0] * 5 + [None]), (903, [math.nan] * 6), (904, [math.inf] * 6), (905, [])]
    docs = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>").repartition(4)
    got = {r.vec_id: r for r in cluster_vectors(docs, width=6, clusters=8).collect()}
    expected, centroids = plain_clusters(vectors, 8, 3)
    assert {k: (r.cluster, r.distance) for k, r in got.items()} == expected
    total = sum(d for _, d in expected.values())
    for r in got.values():
        assert r.inertia == total
        assert r.cluster_inertia == sum(d for c, d in expected.values() if c == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def test_bounds_never_exceed_the_distance():
    random = np.random.default_rng(4)
    pivots = random.integers(-99, 99, (7, 5))
    pivots[3] = pivots[2]
    centroids, points = pivots + random.integers(-9, 9, (7, 5)), random.integers(-99, 99, (500, 5))
    centroids[0] = pivots[0]
    measured = [np.square(points[:, None] - x[None]).sum(axis=2) for x in (pivots, centroids)]
    bounds = lower_bounds(measured[0], centroids, pivots)
    assert (bounds <= measured[1]).all()
    assert np.allclose(bounds[:, 0], measured[1][:, 0])


def test_few_and_huge_vectors(spark):
    rows = [(1, [1e30, 0.0]), (2, [-1e30, 0.0]), (2, [-1e30, 0.0]), (None, [0.0, 0.0])]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = cluster_vectors(docs, width=2, clusters=16).collect()
    assert len(got) == 4 and {r.distance for r in got} == {0}
    assert cluster_vectors(docs.where("false"), width=2).collect() == []
