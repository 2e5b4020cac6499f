"""Whitened vectors against NumPy's eigenvectors, over made-up rows."""

from __future__ import annotations

import numpy as np
import pytest

from clickpulse.llm import bidiagonal, whitening


def test_directions_of_matrices_with_ties_and_lost_ranks():
    draw = np.random.default_rng(1)
    for _ in range(200):
        size = int(draw.integers(1, 30))
        values = draw.choice([3, 3, 2, 1, 1e-3, 0], size) * (1 + draw.choice([0, 1e-15, 1e-10, 1e-5]) * draw.standard_normal(size))
        turned = lambda: np.linalg.qr(draw.standard_normal((size, size)))[0]
        matrix = np.linalg.qr((turned() * values) @ turned(), mode="r")
        squares, vectors = bidiagonal.leading_directions(matrix, 8)
        true, count = np.sort(values ** 2)[::-1][:8], min(size, 8)
        top = max(true[0], 1e-30)
        assert np.abs(squares - true).max() <= 1e-12 * top
        if true[0]:
            assert np.abs(vectors.T @ vectors - np.eye(count)).max() < 1e-10
            assert np.abs(matrix.T @ (matrix @ vectors) - vectors * squares).max() <= 1e-11 * top


def test_whitened_vectors_equal_those_of_eigenvectors(spark):
    draw = np.random.default_rng(3)
    vectors = (draw.standard_normal((700, 12)) @ np.diag(np.linspace(1, 2, 12)) + 40).astype(np.float32)
    rows = [(i, v.tolist(), 1.0) for i, v in enumerate(vectors)]
    odd = [(1000, None, 1.0), (1001, [], 1.0), (1002, [float("nan")] + [1.0] * 11, 1.0), (1003, [None] + [1.0] * 11, 1.0), (1004, [1.0] * 5, 1.0), (1005, [float("inf")] * 12, 1.0)]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>, whitened double").repartition(5)
    found = whitening.whiten(table).collect()
    x = np.floor(1024 * vectors.astype(float)).astype(np.int64) + 100_000
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    expected = (centred @ directions / np.sqrt(values))[:, ::-1]
    shares = (values / values.sum())[::-1]
    assert len(found) == 700 * 8 and {r["n"] for r in found} == {700}
    got = np.zeros((700, 8))
    for r in found:
        got[r["vec_id"], r["component"] - 1] = r["whitened"]
        assert r["explained"] == pytest.approx(shares[r["component"] - 1]) and r["identity_error"] < 1e-9
        assert r["deviation"] == sum((700 * int(a) - int(s)) ** 2 for a, s in zip(x[r["vec_id"]], x.sum(axis=0)))
    assert np.abs(np.abs(got) - np.abs(expected[:, :8])).max() < 1e-8


def test_vectors_without_variance_give_no_row(spark):
    schema = "vec_id long, embedding array<double>"
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0])], schema)).count() == 0
    line = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [2.0, 4.0]), (None, [3.0, 6.0])], schema)).collect()
    assert [r["component"] for r in line] == [1, 1, 1] and line[0]["explained"] == pytest.approx(1)
