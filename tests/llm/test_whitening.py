"""Whitening against an eigendecomposition, with odd vectors and repeated variances."""

from __future__ import annotations

import numpy as np
import pytest

from meteoflow.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n long, width string"


def _table(spark, vectors):
    return spark.createDataFrame([(i, v, 7, "x") for i, v in enumerate(vectors)], SCHEMA)


def test_components_equal_those_of_the_covariance(spark):
    rng = np.random.default_rng(0)
    good = (rng.standard_normal((300, 9)) @ np.diag([3, 2, 2, 1, 1, 0.5, 0.5, 0.2, 0]) @ rng.standard_normal((9, 9))).astype(np.float32)
    odd = [None, [], [1.0] * 4, [None, *[1.0] * 8], [float("nan"), *[1.0] * 8], [float("inf"), *[1.0] * 8], [3e38] * 9]
    rows, model, error = whitening.whiten_vectors(_table(spark, good.tolist() + odd + good[:2].tolist()), components=5)
    x = np.floor(64 * np.r_[good, good[:2]].astype(float)).astype(np.int64) + 1_000_000
    apart = len(x) * x - x.sum(axis=0)
    values, vectors = np.linalg.eigh((apart / len(x)).T @ (apart / len(x)) / len(x))
    wanted = apart / len(x) @ vectors[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    found = sorted(rows.collect())
    assert [r.vec_id for r in found] == [*range(300), 307, 308]
    assert [r.deviation for r in found] == (apart**2).sum(axis=1).tolist()
    white = np.array([r.whitened for r in found])
    assert np.allclose(white * np.sign((white * wanted).sum(axis=0)), wanted, atol=1e-9)
    assert np.allclose(model.variances, values[::-1][:5]) and np.isclose(model.all_variance, values.sum())
    assert error < 1e-9


@pytest.mark.parametrize("vectors, components", [([], 0), ([None], 0), ([[1.0, 2.0]] * 3, 0), ([[1.0, 0.0], [0.0, 1.0]], 1), ((np.r_[np.eye(3), -np.eye(3)]).tolist(), 3)])
def test_few_equal_and_evenly_spread_vectors(spark, vectors, components):
    rows, model, error = whitening.whiten_vectors(_table(spark, vectors))
    assert len(model.variances) == components and error < 1e-9
    assert [len(r.whitened) for r in rows.collect()] == [components] * len([v for v in vectors if v])


def test_deviations_beyond_a_long_are_null():
    model = whitening.Whitening(10**6, np.array([0, 0]), np.zeros((2, 0)), np.zeros(0), 0.0)
    assert model.deviations(np.array([[1, 2], [10**6, 0]])).to_pylist() == [5 * 10**12, None]


def test_few_steps_find_the_leading_component():
    rng = np.random.default_rng(3)
    x = rng.standard_normal((500, 40)) * np.r_[30.0, np.ones(39)]
    directions, b = whitening.bidiagonalise(lambda t, w: np.r_[(x @ t) @ (x @ t), (x @ w).T @ (x @ t), x.T @ (x @ t)], 40, 8)
    assert np.isclose(np.linalg.svd(b)[1][0], np.linalg.svd(x)[1][0])
    assert np.allclose(directions.T @ directions, np.eye(8), atol=1e-12)
