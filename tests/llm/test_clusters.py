"""Clustering of vectors against a plain version in numpy."""

import hashlib
import math

import numpy as np

from roadpulse.llm.clusters import MOST_STEPS, cluster_vectors, whole_steps

SCHEMA = "vec_id long, embedding array<float>, v string"


def _plain(rows, k, rounds, steps):
    ids, grid = [i for i, _ in rows], np.array([[math.floor(steps * c) for c in x] for _, x in rows])
    order = sorted((hashlib.sha256(f"1:{i}".encode()).hexdigest(), tuple(v)) for i, v in zip(ids, grid.tolist()) if i is not None)
    centroids = np.array([v for _, v in order[:k]])
    for left in range(rounds, -1, -1):
        squared = ((grid[:, None] - centroids[None]) ** 2).sum(-1)
        near = squared.argmin(1)
        for c in set(near) if left else ():
            centroids[c] = grid[near == c].sum(0) // (near == c).sum()
    return sorted(zip(map(str, ids), near.tolist(), squared.min(1).tolist())), centroids.tolist()


def test_clusters_equal_a_plain_version(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(i % 3, 0.2, 4).astype("float32").tolist()) for i in range(200)]
    rows += [(7, rows[7][1]), (None, rows[9][1]), (500, [0.5] * 4), (501, [0.5] * 4)]
    bad = [(600, None), (601, [1.0] * 3), (602, [1.0, None, 1.0, 1.0]), (603, [1.0, float("nan"), 1.0, 1.0]), (604, [1.0, 1.0, float("-inf"), 1.0])]
    table = spark.createDataFrame([(i, x, "x") for i, x in rows + bad], SCHEMA)
    assigned, centroids = cluster_vectors(table, k=5, rounds=3, dimensions=4, steps=16)
    want, places = _plain(rows, 5, 3, 16)
    got = [tuple(r) for r in assigned.collect()]
    assert sorted((str(i), c, d) for i, c, d in got) == want
    assert {r.cluster: r.centroid for r in centroids.collect()} == dict(enumerate(places))
    assert sum(r.inertia for r in centroids.collect()) == sum(d for _, _, d in got)


def test_few_huge_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [1e30, -1e30], "x"), (2, [0.0, 0.0], "x")], SCHEMA)
    assert {tuple(r.v) for r in whole_steps(table, 2).collect()} == {(MOST_STEPS, -MOST_STEPS), (0, 0)}
    assigned, centroids = cluster_vectors(table, k=5, dimensions=2)
    assert centroids.count() == 2 and {r.distance for r in assigned.collect()} == {0}
    assigned, centroids = cluster_vectors(table.limit(0), dimensions=2)
    assert assigned.count() == centroids.count() == 0 and assigned.columns == ["vec_id", "cluster", "distance"]
