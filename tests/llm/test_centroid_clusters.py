"""Clusters of vectors against plain k-means in whole numbers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from ledgerlake.llm.centroid_clusters import choose_pivots, cluster_vectors, distances_to_pivots, nearest_centroids

KIND = "vec_id long, embedding array<float>, cluster string, id int"


def plain_clusters(rows: list, clusters: int, rounds: int, dimensions: int) -> list[tuple]:
    kept = [
        (i, [math.floor(256 * x) for x in v])
        for i, v in rows
        if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)
    ]
    first = sorted((hashlib.sha256(b"2:%d" % i).hexdigest(), v) for i, v in kept if i is not None)
    centroids = [v for _, v in first[:clusters]]

    def nearest(v: list[int]) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, v in kept:
            members[nearest(v)[1]].append(v)
        centroids = [[sum(p) // len(m) for p in zip(*m)] if m else c for m, c in zip(members, centroids)]
    found = [(i, *nearest(v)[::-1]) for i, v in kept]
    inertia = [sum(d for _, c, d in found if c == k) for k in range(len(centroids))]
    return sorted((i is None, i or 0, c, d, inertia[c], sum(inertia), centroids[c]) for i, c, d in found)


def clusters_of(spark, rows: list, **options) -> list[tuple]:
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], KIND)
    return sorted(
        (r.vec_id is None, r.vec_id or 0, r.cluster, r.distance, r.cluster_inertia, r.inertia, r.centroid)
        for r in cluster_vectors(table, **options).collect()
    )


def test_clusters_equal_plain_k_means(spark):
    draw = random.Random(4)
    rows = [(i, [draw.choice([-1.0, 0.0, 1.0]) + draw.random() / 4 for _ in range(5)]) for i in range(400)]
    rows += [(1000 + i, rows[7][1]) for i in range(60)] + rows[:5]  # ties and repeated rows
    rows += [
        (2000, None), (2001, []), (2002, [1.0] * 4), (2003, [1.0] * 6), (2004, [1.0, None, 1.0, 1.0, 1.0]),
        (2005, [math.nan] * 5), (2006, [1.0, 1.0, math.inf, 1.0, 1.0]), (None, [0.5] * 5),
    ]
    rows = [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v]) for i, v in rows]
    assert clusters_of(spark, rows, clusters=12, rounds=3, dimensions=5) == plain_clusters(rows, 12, 3, 5)


def test_fewer_vectors_than_clusters_and_none(spark):
    rows = [(1, [0.0, 1.0]), (2, [3.0, 4.0])]
    assert clusters_of(spark, rows, dimensions=2) == plain_clusters(rows, 40, 5, 2)
    assert clusters_of(spark, [], dimensions=2) == []


def test_pivots_rule_out_no_nearest_centroid():
    numbers = np.random.default_rng(2)
    for size in (3, 1000, 2**26):
        vectors, centroids = numbers.integers(-size, size, (500, 8)), numbers.integers(-size, size, (20, 8))
        centroids[11] = centroids[5]
        vectors[:20] = centroids
        pivots = choose_pivots(centroids, 4)
        nearest, distance = nearest_centroids(vectors, distances_to_pivots(vectors, pivots), centroids, pivots)
        exact = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
        assert (nearest == exact.argmin(axis=1)).all() and (distance == exact.min(axis=1)).all()
