"""Whitening against numpy's eigenvectors, and the solver on matrices that are hard for it."""

from __future__ import annotations

import numpy as np
import pytest

from voltstack.llm.jobs import whitened_embeddings
from voltstack.llm.singular import bidiagonal, leading_directions, squared_singular_values
from voltstack.llm.whitening import fit_whitening

SCHEMA = "vec_id long, embedding array<float>, label int, x string"


def _matrices():
    rng = np.random.default_rng(0)
    left, right = (np.linalg.qr(rng.normal(size=(40, 40)))[0] for _ in range(2))
    return {"random": rng.normal(size=(40, 40)), "one": np.array([[3.0]]), "equal": np.eye(40), "tied": left @ np.diag([5.0] * 3 + [4.0] * 3 + [1.0] * 34) @ right,
            "close": left @ np.diag([5, 5 - 1e-7, 5 - 2e-7, 3, 2] + [0.1] * 35) @ right, "graded": left @ np.diag(2.0 ** -np.arange(40)) @ right,
            "flat": left @ np.diag([5.0, 4.0, 3.0] + [0.0] * 37) @ right, "zero": np.zeros((4, 4))}


@pytest.mark.parametrize("name", list(_matrices()))
def test_directions_equal_those_of_a_full_decomposition(name):
    matrix = _matrices()[name]
    squares = np.linalg.svd(matrix)[1] ** 2
    values, vectors = leading_directions(matrix, 6)
    assert len(values) == min(6, int((squares > 1e-20).sum()))
    assert np.allclose(values, squares[:len(values)], rtol=1e-12, atol=0)
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-10)
    assert np.allclose(matrix.T @ (matrix @ vectors.T), vectors.T * values, atol=1e-12 * max(squares[0], 1))
    diagonal, above, _ = bidiagonal(matrix)
    assert np.allclose(squared_singular_values(diagonal, above), squares, rtol=1e-10, atol=1e-14)


def _expected(rows):
    usable = [(i, e) for i, e, *_ in rows if e is not None and len(e) == 6 and all(c is not None and np.isfinite(c) for c in e)]
    x = np.floor(256 * np.array([np.array(e, np.float32) for _, e in usable], float)).astype(np.int64)
    fit = np.unique(x, axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T.astype(float), bias=True))
    projected = (x - fit.mean(0)) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    return [i for i, _ in usable], ((len(fit) * x - fit.sum(0)) ** 2).sum(1), projected, values[::-1] / values.sum(), len(fit)


def test_job_whitens_every_usable_row(spark, tmp_path):
    rng = np.random.default_rng(1)
    rows = [(i, e.tolist(), 1, "a") for i, e in enumerate(rng.normal(size=(300, 6)) * [1, 2, 3, 4, 5, 6] + 7)]
    rows += [(1000 + i, rows[0][1], 1, None) for i in range(200)] + [(2, [0.5, None, 1.0, 1.0, 1.0, 1.0], 1, ""), (3, None, 1, ""), (4, [float("nan")] * 6, 1, ""),
                                                                    (5, [float("inf")] * 6, 1, ""), (6, [1.0], 1, ""), (7, [], 1, ""), (None, [-1e-9] * 6, 1, "")]
    spark.createDataFrame(rows, SCHEMA).repartition(7).write.parquet(f"{tmp_path}/embeddings.parquet")
    ids, deviations, projected, shares, n = _expected(rows)
    found = whitened_embeddings(spark, str(tmp_path)).collect()
    assert len(found) == 4 * len(ids) and {r.n for r in found} == {n} == {301} and max(r.identity_error for r in found) < 1e-10
    by_place = {(r.vec_id, r.component): r for r in found}
    for component in range(4):
        own = [by_place[i, component + 1] for i in ids]
        whitened = np.array([r.whitened for r in own])
        assert np.allclose(whitened * np.sign(whitened @ projected[:, component]), projected[:, component], atol=1e-9)
        assert [r.deviation for r in own] == deviations.tolist() and abs(own[0].explained - shares[component]) < 1e-12


def test_vectors_that_spread_little_or_not_at_all(spark):
    line = spark.createDataFrame([(i, [float(i), 2.0 * i, 5.0]) for i in range(9)], "vec_id long, embedding array<float>")
    assert len(fit_whitening(line, 4).variances) == 1
    same = line.selectExpr("vec_id", "array(1f, 2f) AS embedding")
    found = fit_whitening(same, 4)
    assert found.count == 1 and {(r.deviation, *r.whitened) for r in found.apply(same).collect()} == {(0,)}
    none = fit_whitening(line.limit(0), 4)
    assert none.count == 0 and none.apply(line.limit(0)).collect() == []
    huge = spark.createDataFrame([(i, [1e30 * i, 1.0]) for i in range(3)], "vec_id long, embedding array<double>")
    assert None in {r.deviation for r in fit_whitening(huge, 2).apply(huge).collect()}
