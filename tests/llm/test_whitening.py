"""Whitening against exact whole-number sums and known eigenvectors."""

import math

import numpy as np
import pytest

from riskbook.llm.whitening import eigen, whiten


def rotation(n: int, seed: int) -> np.ndarray:
    """Orthonormal columns in extended precision."""
    q = np.linalg.qr(np.random.default_rng(seed).normal(size=(n, n)))[0].astype(np.longdouble)
    for _ in range(4):
        q = q @ (3 * np.eye(n) - q.T @ q) / 2
    return q


@pytest.mark.parametrize("gap", [1e-2, 1e-6, 1e-9, 1e-11])
def test_eigenvectors_of_clustered_eigenvalues(gap):
    values = np.array([9, 5 + 2 * gap, 5 + gap, 5, 3, 1 + gap, 1, 1e-5], np.longdouble)
    q = rotation(8, 2)
    found, axes = eigen((q * values) @ q.T)
    assert np.abs(found - values).max() < 1e-17
    turned = np.abs(q.T @ axes)
    # The matrix itself is only given to 19 digits, which a narrow gap magnifies.
    assert np.abs(turned - np.eye(8)).max() < max(1e-16, 1e-17 / gap)


def test_equal_eigenvalues_and_no_variance():
    q = rotation(6, 3)
    matrix = (q * np.array([2, 2, 2, 1, 1, 0])) @ q.T
    found, axes = eigen(matrix)
    assert np.allclose(np.float64(found), [2, 2, 2, 1, 1, 0], atol=1e-15)
    assert np.abs(axes.T @ axes - np.eye(6)).max() < 1e-16 and np.abs(matrix @ axes - axes * found).max() < 1e-16
    assert not eigen(np.zeros((3, 3)))[0].any()


SCHEMA = "vec_id long, embedding array<float>, n string, component string"


def test_components_of_made_up_vectors(spark):
    r = np.random.default_rng(7)
    vectors = np.float32(r.normal(size=(700, 12)) @ r.normal(size=(12, 12)) * 0.2 + 0.5)
    rows = [(k, [float(c) for c in v], None, None) for k, v in enumerate(vectors)] + [(None, [0.25] * 12, None, None), (3, [0.25] * 12, None, None)]
    odd = [(-1, None, None, None), (-2, [0.1] * 11 + [None], None, None), (-3, [math.nan] * 12, None, None), (-4, [math.inf] * 12, None, None), (-5, [], None, None), (-6, [0.1] * 3, None, None)]
    found = whiten(spark.createDataFrame(rows + odd, SCHEMA).repartition(5), components=4).collect()
    x = np.array([[math.floor(1024 * c) + 100_000 for c in v] for _, v, _, _ in rows], object)
    n, sums = len(x), x.sum(axis=0)
    assert len(found) == 4 * n and {r.component for r in found} == {1, 2, 3, 4} and {r.n for r in found} == {n}
    deviations = sorted(int(((n * row - sums) ** 2).sum()) for row in x)
    assert sorted(int(r.deviation) for r in found if r.component == 2) == deviations

    centred = (n * x - sums).astype(float) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    for k in range(4):
        white = centred @ axes[:, k] / math.sqrt(values[k])
        got = {r.vec_id: r.whitened for r in found if r.component == k + 1 and r.vec_id not in (3, None)}
        sign = math.copysign(1, got[0] * white[0])
        assert all(abs(sign * got[j] - white[j]) < 1e-10 for j in got)
    assert max(abs(r.explained - values[r.component - 1] / values.sum()) for r in found) < 1e-12
    assert max(r.identity_error for r in found) < 1e-12


def test_vectors_without_spread(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([(1, [0.5, 0.5], None, None)] * 3, SCHEMA)).count() == 0
    line = whiten(spark.createDataFrame([(k, [k / 8, 2 * k / 8], None, None) for k in range(9)], SCHEMA)).collect()
    assert {r.component for r in line} == {1} and len(line) == 9
    far = whiten(spark.createDataFrame([(1, [1e38, 0.0], None, None), (2, [-1e38, 0.0], None, None)], SCHEMA)).collect()
    assert sorted(round(r.whitened, 9) for r in far) == [-1, 1]
