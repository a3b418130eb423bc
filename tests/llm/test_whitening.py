"""Eigenvectors with clustered values, and whitened vectors against numpy.  The vectors of the odd rows are made up."""

from __future__ import annotations

import os

import numpy as np
import pytest

from rookery.llm.whitening import eigenvectors, whitened_vectors


@pytest.mark.parametrize("values", [
    np.linspace(1, 9, 40), np.array([5, 5 - 1e-7, 5 - 2e-7, 3, 3, 3, 1, 0.5, 1e-3, 0]),
    np.concatenate([np.ones(30), np.linspace(2, 2 + 1e-6, 20), [10]]), np.zeros(3), np.array([2e9])])
def test_eigenvectors(values):
    q = np.linalg.qr(np.random.default_rng(5).normal(size=(len(values),) * 2))[0]
    a = (q * values) @ q.T
    found, x = eigenvectors(a)
    size = max(np.abs(values).max(), 1)
    assert np.allclose(found, np.sort(values)[::-1], rtol=0, atol=1e-13 * size)
    assert np.abs(x.T @ x - np.eye(len(a))).max() < 1e-14
    assert np.abs(a @ x - x * found).max() < 1e-13 * size


def numpy_result(vectors):
    """Exact deviations, and the four leading whitened components up to their signs."""
    x = np.floor(256 * np.asarray(vectors, dtype=np.float64)).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    covariance = np.cov(fit.T.astype(float), bias=True)
    e, v = np.linalg.eigh(covariance)
    e, v = e[::-1], v[:, ::-1]
    return n, ((n * x - sums) ** 2).sum(axis=1), np.abs((x - sums / n) @ v[:, :4] / np.sqrt(e[:4])), e[:4] / np.trace(covariance)


def compare(df, vectors, scratch):
    clean = {i: v for i, v in vectors.items() if v is not None}
    n, deviation, whitened, explained = numpy_result(list(clean.values()))
    place = {i: k for k, i in enumerate(clean)}
    rows = whitened_vectors(df, f"{scratch}/fit").collect()
    assert {(r.vec_id, r.component) for r in rows} == {(i, c) for i in clean for c in (1, 2, 3, 4)}
    for r in rows:
        at, c = place[r.vec_id], r.component - 1
        assert r.n == n and r.deviation == deviation[at] and r.identity_error < 1e-10
        assert abs(abs(r.whitened) - whitened[at, c]) < 1e-9 and abs(r.explained - explained[c]) < 1e-12
    return rows


def test_real_vectors(spark, data_root, scratch):
    df = spark.read.parquet(os.path.join(data_root, "sf0.01", "embeddings.parquet"))
    compare(df, {r.vec_id: r.embedding for r in df.collect()}, scratch)


def test_odd_rows(spark, scratch):
    rng = np.random.default_rng(8)
    v = np.vstack([np.tile(rng.normal(size=6), (200, 1)), rng.normal(size=(300, 6)) * [3, 2, 1, 1, .5, .1]]).astype(np.float32)
    rows = [(i, x.tolist(), 1) for i, x in enumerate(v)]
    odd = [None, [], [None] * 6, [float("nan")] * 6, [1.0] * 5 + [float("-inf")], [1.0, 2.0], [1e30] * 6]
    df = spark.createDataFrame(rows + [(1000 + i, x, 1) for i, x in enumerate(odd)] + rows[:3], "vec_id long, embedding array<float>, n int")
    got = compare(df, {i: x for i, x, _ in rows}, scratch)
    assert len(got) == 4 * 503  # repeated rows are kept
    assert whitened_vectors(df.limit(0), f"{scratch}/none").count() == 0
    same = whitened_vectors(df.where("vec_id < 200"), f"{scratch}/same").collect()
    assert len(same) == 4 * 203 and all(r.n == 1 and r.deviation == r.whitened == r.explained == 0 for r in same)
    large = spark.createDataFrame([(1, [1e15, 0.0]), (2, [-1e15, 1.0])], "vec_id long, embedding array<double>")
    assert all(r.deviation is None for r in whitened_vectors(large, f"{scratch}/large").collect())
