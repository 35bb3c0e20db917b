"""Clusters of vectors against a plain search through all centroids, with odd rows."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from tickerframe.llm import clustering

SCHEMA = "vec_id long, embedding array<float>, cluster string, id int"


def clusters_by_definition(rows: list[tuple[int, list[float]]], clusters: int, rounds: int) -> dict[int, tuple]:
    vectors = [(i, [math.floor(64 * x) for x in v]) for i, v in rows]
    first = sorted(vectors, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]
    centroids = [v for _, v in first]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        held = [[v for _, v in vectors if nearest(v)[1] == k] for k in range(len(centroids))]
        centroids = [[sum(x) // len(h) for x in zip(*h)] if h else c for h, c in zip(held, centroids)]
    found = [(i, *nearest(v)) for i, v in vectors]
    inertia = {k: sum(d for _, d, own in found if own == k) for k in range(len(centroids))}
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, k, d, inertia[k], sum(inertia.values()), names[k]) for i, d, k in found)


def drawn(draw: random.Random, n: int, components: int) -> list[tuple[int, list[float]]]:
    centres = [[draw.gauss(0, 1) for _ in range(components)] for _ in range(7)]
    return [(i, [float(np.float32(x + draw.gauss(0, 0.3))) for x in draw.choice(centres)]) for i in range(n)]


def test_clusters_match_the_definition(spark):
    rows = drawn(random.Random(1), 400, 6)
    # Repeated rows, and components of few values so that many centroids are equally near.
    rows += rows[:40] + [(1000 + i, [float(i % 2)] * 3 + [0.5] * 3) for i in range(60)]
    odd = [None, [], [1.0] * 5, [1.0] * 7, [None] + [1.0] * 5, [math.nan] * 6, [math.inf] + [0.0] * 5, [1e30] * 6]
    table = [(i, v, "own", 7) for i, v in rows] + [(-i, v, "own", 7) for i, v in enumerate(odd)]
    found = clustering.cluster_vectors(spark.createDataFrame(table, SCHEMA).repartition(5), components=6)
    assert sorted(map(tuple, found.collect())) == clusters_by_definition(rows, 16, 3)


def test_few_vectors_and_none(spark):
    rows = drawn(random.Random(2), 5, 6)
    found = clustering.cluster_vectors(spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA), components=6)
    assert sorted(map(tuple, found.collect())) == clusters_by_definition(rows, 16, 3)
    assert clustering.cluster_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    assert clustering.cluster_vectors(spark.createDataFrame([(1, None, None, None)], SCHEMA)).count() == 0
    missing = spark.createDataFrame([(None, rows[0][1], None, None), (3, rows[1][1], None, None)], SCHEMA)
    assert {r.vec_id for r in clustering.cluster_vectors(missing, components=6).collect()} == {None, 3}


def test_search_rules_out_no_nearest_centroid():
    draw = np.random.default_rng(3)
    for size in (1, 3, 100, 10_000):
        centroids = draw.integers(-size, size + 1, (40, 8))
        rows = np.concatenate([draw.integers(-size, size + 1, (3000, 8)), centroids, centroids + 1])
        number, distance = clustering.Centroids(centroids).nearest(rows)
        every = ((rows[:, None] - centroids[None]) ** 2).sum(axis=2)
        assert (number == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
