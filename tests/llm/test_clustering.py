"""Clustering against a plain version in whole numbers, on vectors made up here."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from polarity.llm import clustering


def _plain_version(rows, k, rounds, dimensions, scale):
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows
            if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    digest = lambda row: hashlib.sha256(f"3:{row[0]}".encode()).hexdigest()
    centroids = [v for _, v in sorted((r for r in kept if r[0] is not None), key=digest)[:k]]
    far = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    assign = lambda v: min((far(v, c), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        members = [assign(v)[1] for _, v in kept]
        for n in set(members):
            own = [v for (_, v), m in zip(kept, members) if m == n]
            centroids[n] = [sum(column) // len(own) for column in zip(*own)]
    return sorted((str(i), *reversed(assign(v))) for i, v in kept), centroids


@pytest.mark.parametrize("size", [1.0, 1e6])
def test_equals_plain_version(spark, monkeypatch, size):
    monkeypatch.setattr(clustering, "BLOCK_ROWS", 16)
    pick = np.random.default_rng(5)
    middles = pick.normal(size=(7, 5)) * 3
    rows = [(n, ((middles[n % 7] + pick.normal(size=5)) * size).tolist()) for n in range(600)]
    rows += [(n, [size] * 5) for n in range(600, 900)]  # one vector many times
    rows += [(5, rows[5][1]), (None, [0.0] * 5), (1001, [1.0] * 4), (1002, None), (1003, [float("nan")] * 5), (1004, [None] * 5), (1005, [float("inf")] * 5), (1006, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found, centroids = clustering.cluster_vectors(vectors, 6, 4, 5, 100)
    expected, middles = _plain_version(rows, 6, 4, 5, 100)
    assert sorted((str(r["vec_id"]), r["cluster"], r["distance"]) for r in found.collect()) == expected
    assert centroids.tolist() == middles


def test_few_and_no_vectors(spark):
    vectors = spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 4.0])], "vec_id long, embedding array<float>")
    found, centroids = clustering.cluster_vectors(vectors, 8, 3, 2, 1)
    assert sorted(r["distance"] for r in found.collect()) == [0, 0] and len(centroids) == 2
    found, centroids = clustering.cluster_vectors(vectors.limit(0), 8, 3, 2, 1)
    assert found.collect() == [] and len(centroids) == 0


def test_keys_follow_a_hilbert_curve():
    for dimensions, bits in ((2, 4), (3, 2), (4, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(2 ** bits)] * dimensions), axis=-1).reshape(-1, dimensions)
        order = sorted(range(len(cells)), key=lambda n: clustering.hilbert_keys(cells, bits)[n].tobytes())
        assert (np.abs(np.diff(cells[order], axis=0)).sum(axis=1) == 1).all()  # each step goes to a neighbour


def test_no_nearest_centroid_is_ruled_out():
    pick = np.random.default_rng(6)
    for _ in range(50):
        vectors, centroids = pick.integers(-9, 9, (40, 3)).astype(float), pick.integers(-20, 20, (9, 3)).astype(float)
        nearest = clustering._distances(vectors, centroids).argmin(axis=1)
        possible = clustering.candidates(vectors.min(axis=0), vectors.max(axis=0), centroids)
        assert set(nearest) <= set(possible) and len(possible) <= 9
