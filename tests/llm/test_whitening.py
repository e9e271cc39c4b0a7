"""Whitening against numpy's own eigenvalues, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from flakeline.llm import whitening as W

SCHEMA = "vec_id long, v array<double>, component string, pos int"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "clash", 0) for i, v in enumerate(vectors)], SCHEMA)


def random_vectors(n, width, rank, offset=0.0, seed=1):
    rng = np.random.default_rng(seed)
    return rng.normal(size=(n, rank)) * np.geomspace(1, 1e-3, rank) @ rng.normal(size=(rank, width)) + offset


@pytest.mark.parametrize("width,rank,offset", [(7, 7, 0.0), (12, 5, 1e6), (1, 1, 3.0)])
def test_components_are_eigenvectors(spark, width, rank, offset):
    vectors = random_vectors(300, width, rank, offset)
    model, used = W.fit(table(spark, vectors.tolist()).select("v"))
    centred = vectors - vectors.mean(axis=0)
    covariance = centred.T @ centred / len(vectors)
    values = np.linalg.eigvalsh(covariance)[::-1][:rank]
    tolerance = 1e-9 if offset < 1e3 else 1e-5
    assert model.components.shape == (width, rank)
    np.testing.assert_allclose(model.eigenvalues, values, rtol=tolerance, atol=1e-14)
    np.testing.assert_allclose(covariance @ model.components, model.components * values, atol=1e-8 * values[0])
    np.testing.assert_allclose(model.explained, values / values.sum(), rtol=tolerance, atol=1e-14)
    assert model.identity_error(used) < 1e-8
    white = W.whiten(table(spark, vectors.tolist()), "v", model).select("row.vec_id", "component", "whitened").collect()
    got = np.zeros((len(vectors), rank))
    for r in white:
        got[r.vec_id, r.component - 1] = r.whitened
    np.testing.assert_allclose(got.T @ got / len(got), np.eye(rank), atol=1e-6)


def test_factor_is_exact_for_close_and_tiny_eigenvalues():
    rng = np.random.default_rng(5)
    turn = np.linalg.qr(rng.normal(size=(9, 9)))[0]
    values = np.array([5, 5, 5 - 1e-9, 1, 1e-3, 1e-6, 1e-8, 0, 0])
    matrix = turn * values @ turn.T
    factor = W.pivoted_cholesky(matrix)
    np.testing.assert_allclose(factor @ factor.T, matrix, atol=1e-14)
    columns = W.orthogonal_columns(factor)
    np.testing.assert_allclose((columns ** 2).sum(axis=0)[:7], values[:7], rtol=1e-6)


def test_unusable_vectors_are_left_out(spark):
    good = random_vectors(40, 3, 3).tolist()
    bad = [None, [], [1.0, None, 2.0], [float("nan"), 1.0, 2.0], [1.0, float("-inf"), 2.0], [1.0, 2.0], [1.0] * 4]
    rows = table(spark, good + good[:1] + bad)
    model, _ = W.fit(rows.select("v"), most=2)
    assert model.rows == 41
    white = W.whiten(rows, "v", model).select("row.*", F.col("component").alias("number")).collect()
    assert sorted((r.vec_id, r.number) for r in white) == [(i, k) for i in range(41) for k in (1, 2)]


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[4.0, 4.0]] * 5])
def test_no_variance_gives_no_components(spark, vectors):
    rows = table(spark, vectors)
    model, used = W.fit(rows.select("v"))
    assert model.identity_error(used) == 0 and W.whiten(rows, "v", model).count() == 0
