"""Clustering and whitening of embeddings, against exact versions in plain Python."""

import hashlib
import math
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import Row

from toxiscope.llm.eigenvectors import refined_eigenvectors
from toxiscope.llm.vector_clusters import cluster_vectors, tightened_drifts
from toxiscope.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, cluster string, x int"


def some_vectors(spark, n=400, width=6, spread=0.4):
    """Vectors around a few centres with copies, repeated rows, and null, unfinished and non-finite ones."""
    rng = random.Random(n)
    centres = [[rng.uniform(-1, 1) for _ in range(width)] for _ in range(7)]
    rows = [Row(i, [c + rng.gauss(0, spread) for c in rng.choice(centres)], "?", 1) for i in range(n)]
    rows += [Row(n + i, rows[i % 3][1], None, None) for i in range(n // 3)] + [rows[5], rows[5]]
    bad = [None, [], [1.0], [None] * width, [math.nan] * width, [0.5] * (width - 1) + [math.inf], [0.1] * (width + 1)]
    return spark.createDataFrame(rows + [Row(5000 + i, v, None, None) for i, v in enumerate(bad)], SCHEMA)


def scaled(rows, width, scale):
    return [(r.vec_id, tuple(math.floor(scale * c) for c in r.embedding)) for r in rows
            if r.embedding is not None and len(r.embedding) == width and all(c is not None and math.isfinite(c) for c in r.embedding)]


def far(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b))


@pytest.mark.parametrize("k, rounds, scale", [(5, 6, 64), (12, 3, 64), (4, 4, 2), (1, 2, 64), (900, 1, 3)])
def test_clusters_equal_a_full_scan(spark, k, rounds, scale):
    table = some_vectors(spark)
    rows = scaled(table.collect(), 6, scale)
    centres = [x for _, x in sorted(rows, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))[:k]]

    def nearest():
        return [min(range(len(centres)), key=lambda j: (far(x, centres[j]), j)) for _, x in rows]

    for _ in range(rounds):
        found = nearest()
        for j in range(len(centres)):
            own = [x for (_, x), c in zip(rows, found) if c == j]
            centres[j] = tuple(sum(v) // len(own) for v in zip(*own)) if own else centres[j]
    want = sorted((i, c, far(x, centres[c])) for (i, x), c in zip(rows, nearest()))
    got = cluster_vectors(table, k, rounds, width=6, scale=scale)
    assert sorted(tuple(r) for r in got.vectors.collect()) == want
    assert got.centroids == [list(c) for c in centres] and sum(got.inertia) == sum(d for *_, d in want)


def test_drifts_bound_every_gain_and_are_less_than_the_full_drift():
    rng = np.random.default_rng(4)
    old = rng.normal(0, 10, (8, 3))
    new = old + rng.normal(0, 1, (8, 3))
    radius = rng.uniform(0, 8, 8)
    bound = tightened_drifts(old, new, radius)
    drift = np.linalg.norm(new - old, axis=1)
    for a in range(8):
        way = rng.normal(0, 1, (3000, 3))
        x = old[a] + way / np.linalg.norm(way, axis=1)[:, None] * radius[a] * rng.uniform(0, 1, (3000, 1)) ** 0.2
        gain = np.linalg.norm(x[:, None] - old, axis=2) - np.linalg.norm(x[:, None] - new, axis=2)
        assert (gain <= bound[a] + 1e-9).all()
    assert (bound <= drift + 1e-12).all() and (bound < 0.9 * drift).mean() > 0.3


@pytest.mark.parametrize("gap", [2.0 ** -4, 2.0 ** -22, 2.0 ** -34])
def test_eigenvectors_of_close_eigenvalues(gap):
    v = np.where(np.arange(16) % 3, 1.0, -1.0)
    mirror = np.eye(16) - np.outer(v, v) / 8
    values = np.concatenate([[4, 4 - gap, 4 - 2 * gap], 2.0 - np.arange(13) / 8])
    found, x = refined_eigenvectors(mirror @ np.diag(values) @ mirror)
    assert np.abs(found - values).max() < 1e-14
    assert np.abs(np.abs(x) - np.abs(mirror)).max() < max(1e-15, 1e-18 / gap)


def test_whitened_vectors_have_unit_covariance(spark):
    table = some_vectors(spark)
    rows = scaled(table.collect(), 6, 256)
    fitted = sorted({x for _, x in rows})
    n, sums = len(fitted), [sum(c) for c in zip(*fitted)]
    mean = [Fraction(s, n) for s in sums]
    covariance = np.array([[float(sum((x[i] - mean[i]) * (x[j] - mean[j]) for x in fitted) / n) for j in range(6)] for i in range(6)])
    values, directions = np.linalg.eigh(covariance)
    done = whiten(table)
    got = sorted((r.vec_id, int(r.deviation), r.whitened) for r in done.vectors.collect())
    assert [(i, d) for i, d, _ in got] == sorted((i, sum((n * c - s) ** 2 for c, s in zip(x, sums))) for i, x in rows)
    assert done.n == n and done.identity_error < 1e-12
    assert np.allclose(done.explained, values[::-1][:4] / values.sum(), rtol=1e-12)
    by_id = dict(rows)
    for i, _, w in got:
        want = (np.array(by_id[i]) - np.array(mean, float)) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
        assert np.allclose(np.abs(w), np.abs(want), atol=1e-9)


def test_vectors_that_span_little_or_nothing(spark):
    def table(vectors):
        return spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")

    flat = whiten(table([[1.0, 2.0, 0.0], [3.0, 6.0, 0.0], [5.0, 10.0, 0.0]]))
    assert len(flat.explained) == 1 and {len(r.whitened) for r in flat.vectors.collect()} == {1}
    same = whiten(table([[1.0, 2.0]] * 3))
    assert same.n == 1 and [(int(r.deviation), r.whitened) for r in same.vectors.collect()] == [(0, [])] * 3
    assert whiten(table([])).vectors.count() == 0 and cluster_vectors(table([])).vectors.count() == 0
    assert whiten(table([None, []])).vectors.count() <= 1
