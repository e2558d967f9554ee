"""Eigenvectors agree with numpy's, and whitened vectors are uncorrelated with variance one."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratelens.llm.eigen import count_below, leading_eigenvectors, tridiagonal
from ratelens.llm.whitening import fit_whitening, identity_error, whiten


def matrix_with(values: list[float], seed: int = 0) -> np.ndarray:
    turn, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))
    return (turn * values) @ turn.T


@pytest.mark.parametrize(
    "values",
    [
        list(np.linspace(1, 2, 40)),
        [5, 5, 5, 2, 2, 1, 0, 0],
        [1e9, 3, 2, 1e-3],
        [1, 1, 1, 1, 1, 1],
        [4.0, 1.0],
        [3.0],
        [1e-200, 2e-200, 3e-200],
        [0.0, 0.0, 0.0],
        list(1 + 1e-9 * np.arange(12)),
    ],
)
def test_eigenvectors_of_known_matrices(values):
    matrix = matrix_with(values)
    found, vectors = leading_eigenvectors(matrix, 6)
    wanted = np.sort(values)[::-1][:6]
    scale = max(map(abs, values)) or 1
    assert np.allclose(found / scale, wanted / scale, rtol=0, atol=1e-13)
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)
    assert np.allclose(matrix / scale @ vectors, vectors * (found / scale), atol=1e-12)


def test_sturm_counts():
    diagonal, off, _ = tridiagonal(matrix_with([1, 2, 3, 4, 5]))
    assert count_below(diagonal, off, np.array([0.5, 1.5, 3.5, 9])).tolist() == [0, 1, 3, 5]


def table(spark, vectors: list[list[float] | None]):
    rows = [(k, None if v is None else [None if x is None else float(x) for x in v], "own") for k, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, row string")


def test_whitening_equals_numpy(spark):
    draw = np.random.default_rng(4)
    given = draw.standard_normal((500, 9)) @ draw.standard_normal((9, 9)) + 1e6
    odd = [None, [None] * 9, [float("nan")] * 9, [float("inf")] + [0.0] * 8, [1.0, 2.0], []]
    vectors = table(spark, [*given.tolist(), given[0].tolist(), *odd]).repartition(7)
    fitted = fit_whitening(vectors, 5)
    found = whiten(vectors, fitted)
    used = np.vstack([given, given[:1]])
    values, directions = np.linalg.eigh(np.cov(used.T, bias=True))
    order = np.argsort(values)[::-1][:5]
    wanted = (used - used.mean(axis=0)) @ directions[:, order] / np.sqrt(values[order])
    rows = sorted(found.collect(), key=lambda row: row["vec_id"])
    result = np.array([row["embedding"] for row in rows])
    signs = np.sign((result * wanted).sum(axis=0))
    assert [row["vec_id"] for row in rows] == list(range(501)) and rows[0]["row"] == "own"
    assert np.allclose(result * signs, wanted, atol=1e-6)
    assert np.allclose(fitted.explained, values[order] / values.sum(), rtol=1e-8)
    assert fitted.count == 501 and identity_error(found, fitted) < 1e-8


def test_input_without_spread(spark):
    for vectors in ([], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 5, [[]]):
        given = table(spark, vectors)
        fitted = fit_whitening(given)
        found = whiten(given, fitted)
        assert all(row["embedding"] == [] for row in found.collect())
        assert identity_error(found, fitted) == 0
    # One direction has no spread and gives no component.
    flat = table(spark, [[k, 7.0, k * k] for k in range(10)])
    fitted = fit_whitening(flat)
    assert len(fitted.explained) == 2 and abs(fitted.explained.sum() - 1) < 1e-12
    assert whiten(flat.filter(F.lit(False)), fitted).count() == 0
