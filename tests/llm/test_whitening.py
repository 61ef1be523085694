"""Components equal those of a full eigendecomposition. Vectors are made up for the test."""

import numpy as np
import pytest

from cohort_analytics.llm.whitening import whitened_components

SCHEMA = "vec_id long, embedding array<float>, n int"


def check(spark, rows, usable):
    found = whitened_components(spark.createDataFrame(rows, SCHEMA)).collect()
    x = {i: np.floor(64 * np.array(v, np.float32).astype(float)).astype(int) + 1_000_000 for i, v, _ in usable}
    fit = np.array(sorted({tuple(v.tolist()) for v in x.values()}))
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    rank = min(16, int((values > 1e-9 * values[0]).sum()))
    assert len(found) == len(usable) * rank
    white = {(r.vec_id, r.component): r.whitened for r in found}
    assert max(abs(r.identity_error) for r in found) < 1e-9
    for r in found:
        assert r.n == n
        assert r.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[r.vec_id], sums))
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-9)
    return x, white, values, vectors, sums / n, rank


def test_equals_eigendecomposition(spark):
    rng = np.random.default_rng(1)
    data = rng.standard_normal((400, 24)) * np.linspace(3, 0.2, 24)
    usable = [(i, v.tolist(), 0) for i, v in enumerate(data)] + [(1000 + i, data[i].tolist(), 0) for i in range(40)]
    odd = [(2000, None, 0), (2001, [1.0, None] * 12, 0), (2002, [float("nan")] * 24, 0), (2003, [float("-inf")] * 24, 0),
           (2004, [], 0), (2005, [1.0], 0)]
    x, white, values, vectors, mean, rank = check(spark, usable + odd, usable)
    assert rank == 16
    for k in range(rank):
        expected = np.array([(v - mean) @ vectors[:, k] / np.sqrt(values[k]) for v in x.values()])
        actual = np.array([white[i, k + 1] for i in x])
        assert np.allclose(actual * np.sign(actual @ expected), expected, atol=1e-8)


def test_repeated_variances_and_few_directions(spark):
    # Each axis has the same variance, so one start vector alone would find a single component.
    axes = [(2 * i + s, np.eye(20)[i] * (2.0 * s - 1) * 3, 0) for i in range(20) for s in (0, 1)]
    usable = [(i, v.tolist(), 0) for i, v, _ in axes]
    assert check(spark, usable, usable)[-1] == 16
    flat = [(i, [float(i % 7), float(i % 5), float(i % 7 + i % 5), 2.0], 0) for i in range(60)]
    assert check(spark, flat, flat)[-1] == 2


def test_tables_without_variance(spark):
    rows = [(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0), (3, None, 0)]
    assert whitened_components(spark.createDataFrame(rows, SCHEMA)).count() == 0
    assert whitened_components(spark.createDataFrame([], SCHEMA)).count() == 0
