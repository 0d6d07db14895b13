"""Whitening against numpy's double-precision solver, on small made-up vectors."""

import numpy as np
import pytest

from tidemart.llm.whitening import on_grid, refined_eigenvectors, whiten


@pytest.mark.parametrize("values", [
    [9.0, 5.0, 2.0, 1.0, 0.5, 0.1], [4.0, 4.0, 4.0, 1.0, 1.0, 0.0], [3.0, 3.0 - 1e-9, 3.0 - 2e-9, 1e-6, 1.1e-6, 1e-12], [0.0] * 6])
def test_refined_eigenvectors(values):
    turn = np.linalg.qr(np.random.default_rng(2).normal(size=(6, 6)))[0]
    matrix = turn @ np.diag(values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = refined_eigenvectors(matrix)
    assert np.abs(found - sorted(values, reverse=True)).max() < 1e-14 * max(1, *values)
    assert np.abs(vectors.T @ vectors - np.eye(6)).max() < 1e-14
    assert np.abs(matrix @ vectors - vectors * found).max() < 2e-14


def test_refinement_of_a_large_matrix():
    data = np.random.default_rng(3).normal(size=(400, 64)) * np.linspace(1, 3, 64)
    matrix = data.T @ data / 400
    found, vectors = refined_eigenvectors(matrix)
    assert np.abs(vectors.T @ vectors - np.eye(64)).max() < 1e-14
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-13


def test_whitening_equals_numpy(spark):
    rng = np.random.default_rng(4)
    data = (rng.normal(size=(500, 10)) @ rng.normal(size=(10, 10))).astype(np.float32)
    rows = [(i, [float(c) for c in v]) for i, v in enumerate(data)]
    rows += [(900, None), (901, [1.0, None] + [0.0] * 8), (902, [float("nan")] * 10), (903, [float("inf")] * 10), (7, rows[7][1])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(5)
    found = {(r.vec_id, r.component): r for r in whiten(on_grid(table, "vec_id", "embedding")).collect()}

    x = np.floor(1024 * np.vstack([data, data[7]]).astype(np.float64)).astype(np.int64) + 100_000
    n, s = len(x), x.sum(axis=0)
    centred = x - s / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    white = centred @ vectors / np.sqrt(values)
    assert set(found) == {(i, c) for i in range(500) for c in range(1, 9)}
    for c in range(1, 9):
        sign = np.sign(white[0, c - 1] * found[0, c].whitened)
        for i in range(500):
            r = found[i, c]
            assert r.whitened == pytest.approx(sign * white[i, c - 1], abs=1e-9)
            assert (r.n, r.deviation) == (n, sum(int(v) ** 2 for v in n * x[i] - s))
            assert r.explained == pytest.approx(values[c - 1] / values.sum(), rel=1e-9) and r.identity_error < 1e-9


def test_odd_vectors(spark):
    assert whiten(spark.createDataFrame([], "vec_id long, x array<long>")).collect() == []
    rows = [(1, [5, 5]), (2, [5, 7]), (3, [1, 2, 3]), (4, []), (None, [5, 9])]
    found = {(r.vec_id, r.component): r for r in whiten(spark.createDataFrame(rows, "vec_id long, x array<long>")).collect()}
    assert set(found) == {(1, 1), (1, 2), (2, 1), (2, 2), (None, 1), (None, 2), (3, 1), (3, 2), (3, 3)}
    assert found[2, 1].whitened == pytest.approx(0) and found[2, 2].whitened is None
    assert found[3, 1].whitened is None and found[3, 1].explained is None and found[3, 1].n == 1
