"""Whitening against numpy's own decompositions, on ordinary and on awkward sets of vectors."""

from __future__ import annotations

import numpy as np
import pytest

from chirpflow.llm.whitening import bidiagonal, fit_whitening, squared_singular_values, twisted_vector, whiten

COLUMNS = "vec_id long, embedding array<float>, label int"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors)], COLUMNS)


@pytest.mark.parametrize("values", [
    np.geomspace(1, 1e-12, 20), np.r_[5.0, 5.0, 5.0, np.linspace(4, 1, 9)], np.ones(8), np.r_[3.0, np.zeros(6)],
    np.zeros(4), np.ones(1), np.geomspace(1e-130, 1e-140, 6)], ids=str)
def test_singular_values_and_vectors(values):
    random = np.random.default_rng(len(values))
    n = len(values)
    u, v = (np.linalg.qr(random.normal(size=(n, n)))[0] for _ in range(2))
    r = np.linalg.qr(u * values @ v.T, mode="r")
    diagonal, above, reflections = bidiagonal(r)
    b = np.diag(diagonal) + np.diag(above, 1)
    size = max(values.max(), 1e-300)
    assert np.allclose(reflections @ reflections.T, np.eye(n), atol=1e-13)
    assert np.abs(reflections @ b.T @ b @ reflections.T - r.T @ r).max() <= 1e-13 * size ** 2 + 1e-320
    squares = squared_singular_values(diagonal, above)
    assert len(squares) == n and np.abs(np.sqrt(np.maximum(squares, 0)) - np.sort(values)[::-1]).max() < 1e-13 * size
    found = []
    for value in squares[:4]:
        if value > 1e-20 * squares[0]:
            z = twisted_vector(diagonal, above, value, found)
            assert np.linalg.norm(b.T @ (b @ z) - value * z) <= 1e-13 * size ** 2 + 1e-300
            found.append(z)
    assert np.allclose(np.array(found).reshape(-1, n) @ np.array(found).reshape(-1, n).T, np.eye(len(found)), atol=1e-13)


def test_small_values_keep_their_relative_accuracy():
    # A bidiagonal matrix gives even its smallest singular value to full accuracy.
    diagonal, above = np.array([1.0, 1e-5, 1e-10, 1e-15]), np.array([1.0, 1e-6, 1e-11])
    squares = squared_singular_values(diagonal, above)
    assert np.prod(squares ** 0.5) == pytest.approx(np.prod(diagonal), rel=1e-13)


def test_like_numpy(spark):
    random = np.random.default_rng(1)
    base = (random.normal(size=(400, 12)) @ random.normal(size=(12, 12)) / 8).astype(np.float32).astype(float).tolist()
    odd = [None, [], [1.0, None, *[0.0] * 10], [float("nan")] * 12, [float("-inf")] + [0.0] * 11, [1.0] * 5]
    vectors = table(spark, base + base[:150] + [base[0]] * 200 + odd)
    x = np.floor(256 * np.array(base, np.float32).astype(float)).astype(int)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    model = fit_whitening(vectors)
    assert model.n == n and model.sums.tolist() == sums.tolist() and model.identity_error < 1e-9
    assert np.allclose(model.values, values[::-1][:4]) and np.allclose(model.explained, values[::-1][:4] / values.sum())
    rows = {r.vec_id: r for r in whiten(vectors, model).collect()}
    assert sorted(rows) == list(range(750))
    signs = np.sign((model.directions * directions.T[::-1][:4]).sum(axis=1))
    for i, row in ((i, rows[i]) for i in range(400)):
        assert row.deviation == int(((n * x[i] - sums) ** 2).sum())
        expected = (x[i] - sums / n) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4]) * signs
        assert np.allclose(row.whitened, expected, atol=1e-9)


def test_too_little_variance(spark):
    same = table(spark, [[0.5, 0.25]] * 3)
    model = fit_whitening(same)
    assert model.n == 1 and len(model.values) == 0
    assert [(r.deviation, r.whitened) for r in whiten(same, model).collect()] == [(0, [])] * 3
    line = fit_whitening(table(spark, [[float(i), 2.0 * i, 0.0] for i in range(9)]))
    assert len(line.values) == 1 and line.explained[0] == pytest.approx(1) and line.identity_error < 1e-12
    nothing = table(spark, [None])
    assert fit_whitening(nothing) is None and whiten(nothing, None).count() == 0
