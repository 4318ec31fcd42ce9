"""Whitening against NumPy's eigenvectors, on small vectors with equal variances, repeats and unusable rows."""

import numpy as np
import pytest

from firmograph.llm import whitening

NAN, INF = float("nan"), float("inf")


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened string, component int").repartition(3)


def expected(rows, size, scale=64):
    usable = [(i, np.floor(np.array(v) * scale)) for i, v, *_ in rows if v is not None and len(v) == size and all(c is not None and np.isfinite(c) for c in v)]
    distinct = np.unique([x for _, x in usable], axis=0)
    return usable, distinct, np.cov(distinct.T, bias=True)


def test_components_of_vectors(spark):
    rng = np.random.default_rng(4)
    good = [(i, (rng.normal(size=5) * [3, 2, 1, 1, 0.2]).tolist(), "x", 1) for i in range(300)]
    rows = [*good, *good[:80], (None, good[0][1], "x", 1), (900, None, "x", 1), (901, [], "x", 1), (902, [1.0, None, 1.0, 1.0, 1.0], "x", 1),
            (903, [NAN] * 5, "x", 1), (904, [0.0, INF, 0.0, 0.0, 0.0], "x", 1), (905, [1.0] * 4, "x", 1)]
    usable, distinct, covariance = expected(rows, 5)
    frame = vectors(spark, rows)
    model, fitted = whitening.fit(frame, components=4)
    assert model.n == len(distinct) == fitted.count()
    values, axes = np.linalg.eigh(covariance)
    assert model.values == pytest.approx(values[::-1][:4], rel=1e-12)
    assert model.explained == pytest.approx(values[::-1][:4] / values.sum(), rel=1e-12)
    assert np.abs((axes.T[::-1][:4] * model.components).sum(1)) == pytest.approx(np.ones(4), abs=1e-12)
    assert whitening.identity_error(fitted, model) < 1e-9

    found = whitening.whiten(frame, model).collect()
    assert sorted(r.vec_id or -1 for r in found) == sorted(i or -1 for i, _ in usable)
    own = {i: x for i, x in usable}
    for r in found:
        x = own[r.vec_id]
        assert r.deviation == int((((len(distinct) * x) - distinct.sum(0)) ** 2).sum())
        assert r.whitened == pytest.approx((x - distinct.mean(0)) @ model.components.T / np.sqrt(model.values), abs=1e-9)


def test_equal_variances_and_fewer_directions_than_components(spark):
    """A square of points has two equal variances; a third entry never changes."""
    rows = [(i, [a, b, 7.0], "x", 1) for i, (a, b) in enumerate([(0.0, 0.0), (0.0, 1.0), (1.0, 0.0), (1.0, 1.0)])]
    model, fitted = whitening.fit(vectors(spark, rows))
    assert model.values.tolist() == [1024.0, 1024.0]
    assert model.components @ model.components.T == pytest.approx(np.eye(2), abs=1e-15)
    assert whitening.identity_error(fitted, model) < 1e-12


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_nothing_to_compare(spark, rows):
    frame = vectors(spark, [(*r, "x", 1) for r in rows])
    model, fitted = whitening.fit(frame)
    assert len(model.values) == 0 and whitening.identity_error(fitted, model) == 0
    assert all(r.whitened == [] and r.deviation == 0 for r in whitening.whiten(frame, model).collect())


def test_very_large_entries_stay_exact(spark):
    """Their squares exceed 64 bits, so there is no deviation to tell."""
    rows = [(1, [1e15, 0.0], "x", 1), (2, [-1e15, 1.0], "x", 1), (3, [0.0, 3.0], "x", 1)]
    model, fitted = whitening.fit(vectors(spark, rows))
    assert len(model.values) == 2 and whitening.identity_error(fitted, model) < 1e-6
    assert {r.deviation for r in whitening.whiten(vectors(spark, rows), model).where("vec_id < 3").collect()} == {None}


def test_polynomial_and_roots(spark):
    m = [[2, 1, 0], [1, 2, 0], [0, 0, 3]]
    polynomial = whitening.characteristic_polynomial(spark, m)
    assert polynomial == [-9, 15, -7, 1]
    assert [float(r) for r in whitening.largest_roots(polynomial, 3, 7)] == pytest.approx([3, 3, 1], rel=1e-15)
