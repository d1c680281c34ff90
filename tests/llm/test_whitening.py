"""Whitening against numpy's eigenvectors of the full covariance matrix."""

import numpy as np
import pytest

from shoplake.llm import whitening

VECTORS = "vec_id long, embedding array<float>, component string"


def frame(spark, vectors):
    rows = [(k, None if v is None else [None if c is None else float(c) for c in v], "clash") for k, v in enumerate(vectors)]
    return spark.createDataFrame(rows, VECTORS)


@pytest.mark.parametrize("size", [6, 90])
def test_equals_dense_eigenvectors(spark, size):
    rng = np.random.default_rng(5)
    vectors = (rng.standard_normal((400, size)) * np.linspace(2, 0.4, size)).astype(np.float32)
    odd = [None, [], [1.0] * (size - 1), [None] + [0.0] * (size - 1), [float("nan")] * size, [float("inf")] * size]
    rows = whitening.whiten(frame(spark, [*vectors, *odd]), 8).toPandas()
    x = np.floor(64 * vectors.astype(float)).astype(int) + 1_000_000
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    k = min(8, size)
    expected = (x - x.mean(axis=0)) @ (axes[:, ::-1][:, :k] / np.sqrt(values[::-1][:k]))
    got = rows.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert got.shape == expected.shape and list(rows["n"].unique()) == [400]
    assert np.abs(np.abs(got) - np.abs(expected)).max() < 1e-9
    assert np.allclose(np.abs((got * expected).mean(axis=0)), 1)  # one sign for all rows
    explained = rows.drop_duplicates("component").set_index("component")["explained"].sort_index()
    assert np.allclose(explained, values[::-1][:k] / values.sum(), rtol=1e-10)
    assert rows["identity_error"].max() < 1e-9
    deviation = [sum((400 * int(c) - int(s)) ** 2 for c, s in zip(row, x.sum(axis=0))) for row in x]
    assert rows.drop_duplicates("vec_id").sort_values("vec_id")["deviation"].map(int).tolist() == deviation


def test_no_variance_gives_no_component(spark):
    assert whitening.whiten(frame(spark, [])).count() == 0
    assert whitening.whiten(frame(spark, [[1, 2]] * 5)).count() == 0
    line = whitening.whiten(frame(spark, [[1, 2], [2, 4], [2, 4]])).collect()
    assert [r.component for r in line] == [1, 1, 1] and abs(line[0].explained - 1) < 1e-9


def test_residuals_reach_double_precision():
    rng = np.random.default_rng(2)
    a = rng.standard_normal((1000, 200)) * np.linspace(1, 0.5, 200)
    a = a.T @ a
    values, vectors = whitening.largest_eigenpairs(lambda v: a @ v, 200, 12)
    assert np.allclose(values, np.linalg.eigvalsh(a)[::-1][:12], rtol=1e-13)
    assert np.linalg.norm(a @ vectors - vectors * values, axis=0).max() < 1e-12 * values[0]
