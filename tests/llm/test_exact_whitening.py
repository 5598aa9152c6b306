"""Whitening against a plain computation with doubles, and exact steps against small cases."""

from decimal import Decimal

import numpy as np
import pytest

from marquee.llm import exact_whitening as whitening

SCHEMA = "vec_id long, embedding array<double>, vector string, n int"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "x", 1) for i, v in enumerate(vectors)], SCHEMA).repartition(3)


def test_matches_plain_eigenvectors(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 6)) * [5, 4, 3, 2, 1, 0.5]
    rows = [*x.tolist(), *x[:200].tolist(), x[0].tolist(), None, [], [1.0, None, 1.0, 1.0, 1.0, 1.0],
            [float("inf")] * 6, [1.0]]
    found = whitening.whiten(table(spark, rows)).toPandas()
    assert len(found) == 4 * 501 and (found.n == 300).all() and found.identity_error.max() < 1e-12
    whole = np.floor(256 * x)
    values, vectors = np.linalg.eigh(np.cov(whole.T, bias=True))
    expected = (whole - whole.mean(0)) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = found.pivot(index="vec_id", columns="component", values="whitened").loc[:299].to_numpy()
    signs = np.sign((got * expected).sum(0))
    assert np.allclose(got, expected * signs, atol=1e-9)
    explained = found[found.vec_id == 0].sort_values("component").explained
    assert np.allclose(explained, values[::-1][:4] / values.sum(), rtol=1e-9)
    deviation = ((300 * whole - whole.sum(0)) ** 2).sum(1)
    assert found[found.component == 1].set_index("vec_id").sort_index().deviation.loc[:299].astype(float).tolist() == deviation.tolist()


def test_equal_variances_and_missing_ones(spark):
    # The corners of a square in three dimensions: two equal variances, and none in the third.
    found = whitening.whiten(table(spark, [[1.0, 1.0, 7.0], [1.0, -1.0, 7.0], [-1.0, 1.0, 7.0], [-1.0, -1.0, 7.0]])).toPandas()
    assert sorted(found.component.unique()) == [1, 2] and np.allclose(found.explained, 0.5)
    assert found.identity_error.max() < 1e-12 and (found.groupby("vec_id").whitened.apply(lambda w: (w ** 2).sum()) - 2 < 1e-9).all()
    assert whitening.whiten(table(spark, [[1.0, 2.0]] * 5)).count() == 0
    assert whitening.whiten(table(spark, [None, []])).count() == 0


def test_large_numbers_stay_exact(spark):
    found = whitening.whiten(table(spark, [[1e12, 0.0], [-1e12, 1.0], [3.0, 1e11]]), scale=1).toPandas()
    x = np.array([[10 ** 12, 0], [-10 ** 12, 1], [3, 10 ** 11]], object)
    assert found[found.component == 1].sort_values("vec_id").deviation.tolist() == \
        [Decimal(int(d)) for d in ((3 * x - x.sum(0)) ** 2).sum(1)]


def test_polynomial_and_its_roots(spark):
    rng = np.random.default_rng(2)
    half = rng.integers(-9, 9, (5, 5)).astype(object)
    square = half @ half.T
    polynomial = whitening.characteristic_polynomial(spark, square)
    for x in (-3, 0, 2, 11):
        shifted = (np.eye(5, dtype=int) * x - square).astype(float)
        assert sum(c * x ** k for k, c in enumerate(polynomial)) == pytest.approx(np.linalg.det(shifted), rel=1e-6)
    roots = [float(r) for r in whitening.largest_roots(polynomial, 9)]
    assert roots == pytest.approx(np.linalg.eigvalsh(square.astype(float))[::-1].tolist())
    # (x - 2) ** 2 * (x - 1) * x: a repeated root and one at zero.
    assert [float(r) for r in whitening.largest_roots([0, -4, 8, -5, 1], 9)] == pytest.approx([2, 2, 1])
