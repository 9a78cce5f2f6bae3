"""Whitened vectors against the eigenvectors of their covariance matrix."""

import numpy as np
import pytest

from retail_marts.llm.whitening import whiten


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, 0, 0) for i, v in enumerate(vectors)],
                                 "vec_id long, vector array<long>, n int, component int").repartition(3)


@pytest.mark.parametrize("rows, directions, moved", [(60, 6, 100_000), (60, 3, 10**9), (4, 6, 0)])
def test_coordinates_match_eigenvectors(spark, rows, directions, moved):
    rng = np.random.default_rng(5)
    base = rng.integers(-900, 900, (rows, directions)) * np.arange(1, directions + 1) ** 2
    x = np.hstack([base, base[:, :2] + base[:, 1:3], np.full((rows, 1), 7)]) + moved  # dependent and constant dimensions
    x[1] = x[0]
    got = whiten(frame(spark, [None, *x.tolist(), None]), 5).collect()
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / rows)
    count = min(5, directions, rows - 2)
    values, axes = values[::-1][:count], axes[:, ::-1][:, :count]
    expected = centred @ axes / np.sqrt(values)
    assert {(r.vec_id, r.component) for r in got} == {(i + 1, c + 1) for i in range(rows) for c in range(count)}
    sums = [sum(column) for column in x.T.tolist()]
    for r in got:
        row, c = r.vec_id - 1, r.component - 1
        assert abs(r.whitened) == pytest.approx(abs(expected[row, c]), abs=1e-6)
        assert r.explained == pytest.approx(values[c] / centred.var(axis=0).sum(), rel=1e-6)
        assert r.deviation == sum((rows * v - s) ** 2 for v, s in zip(x[row].tolist(), sums))
        assert r.identity_error < 1e-6 and r.n == rows


def test_nothing_to_whiten(spark):
    for vectors in ([], [None], [[3, 4]], [[3, 4]] * 5, [[]]):
        rows = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, vector array<long>")
        assert whiten(rows).count() == 0


def test_deviation_beyond_64_bits(spark):
    got = whiten(frame(spark, [[10**12], [-10**12]])).first()
    assert got.deviation == 4 * 10**24
