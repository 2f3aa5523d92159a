"""Clusters compared with a plain search over all centroids."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from featgrid.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain(rows, clusters, rounds, size=64):
    """The clustering with exact Python integers, by comparing every vector with every centroid."""
    kept = [(i, [math.floor(64 * float(np.float32(x))) for x in v]) for i, v in rows if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda row: (hashlib.sha256(f"1:{'' if row[0] is None else row[0]}".encode()).hexdigest(), row[1]))
    centres = [v for _, v in order[:clusters]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(centres)) for _, v in kept]

    for _ in range(rounds):
        found = assign()
        for n in range(len(centres)):
            own = [v for (_, v), (_, m) in zip(kept, found, strict=True) if m == n]
            centres[n] = [sum(x) // len(own) for x in zip(*own, strict=True)] if own else centres[n]
    found = assign()
    within = [sum(d for d, m in found if m == n) for n in range(len(centres))]
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return sorted(((i, n, d, within[n], sum(within), names[n]) for (i, _), (d, n) in zip(kept, found, strict=True)), key=repr)


@pytest.mark.parametrize("spread", [0.05, 3.0])
def test_clusters_equal_a_plain_search(spark, spread):
    draw = random.Random(7)
    middles = [[draw.gauss(0, 1) for _ in range(64)] for _ in range(5)]
    rows = [(2**60 + i, [x + draw.gauss(0, spread) for x in draw.choice(middles)]) for i in range(300)]
    rows += [rows[0]] * 20 + [(i, rows[1][1]) for i in range(30)]
    rows += [(None, rows[2][1]), (None, [0.0] * 64), (5, None), (6, [1.0]), (7, []), (8, [float("nan")] * 64), (9, [1.0] * 63 + [None]), (10, [float("-inf")] * 64)]
    vectors = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA).repartition(3)
    found = centroids.cluster_vectors(vectors)
    assert sorted(map(tuple, found.collect()), key=repr) == plain(rows, 16, 3)


def test_few_and_equal_vectors(spark):
    for rows in ([(1, [0.5] * 64)], [(i, [0.25] * 64) for i in range(40)], [(i, [float(i % 2)] * 64) for i in range(9)]):
        found = centroids.cluster_vectors(spark.createDataFrame([(*row, "x") for row in rows], SCHEMA))
        assert sorted(map(tuple, found.collect()), key=repr) == plain(rows, 16, 3)


def test_bounds_hold():
    draw = np.random.default_rng(3)
    points, vectors = draw.integers(-40, 40, (12, 64)), draw.integers(-40, 40, (50, 64))
    simplex = centroids.Simplex(points[:8])
    left, right = simplex.apexes(vectors), simplex.apexes(points)
    exact = centroids.squared_distances(vectors, points)
    lower = ((left[:, None] - right) ** 2).sum(axis=2)
    assert (lower <= exact + 1e-6).all() and (exact <= lower + 4 * left[:, -1:] * right[:, -1] + 1e-6).all()
    assert np.allclose(lower[:, :8], exact[:, :8])


def test_empty_table(spark):
    assert centroids.cluster_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
