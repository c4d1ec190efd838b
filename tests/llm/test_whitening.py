"""Whitening against numpy on the same whole numbers, and its exact parts by themselves."""

import numpy as np
import pytest

from tessera.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x string, component int"


def table(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else [None if c is None else float(c) for c in v], "x", 1)
                                  for i, v in vectors], SCHEMA)


def made_vectors(n, dimension, seed=1):
    rng = np.random.default_rng(seed)
    return rng.standard_normal((n, dimension)) @ np.diag(np.linspace(3, 0.2, dimension)) + 2


def test_whitening_equals_numpy(spark):
    vectors = made_vectors(300, 20)
    odd = [(900, None), (901, [None] + [1] * 19), (902, [float("nan")] * 20), (903, [float("inf")] * 20), (904, []),
           (905, [1.0, 2.0]), (906, [1e30] * 20)]
    repeated = [(i, vectors[0]) for i in (7000, 7001, 7001, None)]
    rows = whitening.whiten(table(spark, list(enumerate(vectors)) + odd + repeated)).collect()
    x = np.floor(64 * vectors.astype(np.float32).astype(float))
    n = len(np.unique(x, axis=0))
    values, directions = np.linalg.eigh(np.cov(np.unique(x, axis=0).T, bias=True))
    assert len(rows) == 16 * (300 + 4) and {r.n for r in rows} == {n} and rows[0].identity_error < 1e-9
    got = np.array([r.whitened for r in sorted((r for r in rows if r.vec_id is not None and r.vec_id < 300),
                                               key=lambda r: (r.vec_id, r.component))]).reshape(300, 16)
    want = ((x - x.mean(0)) @ directions / np.sqrt(values))[:, ::-1][:, :16]
    assert np.allclose(got * np.sign(got[0]), want * np.sign(want[0]), atol=1e-9)
    assert np.allclose([r.explained for r in rows if r.vec_id == 5], values[::-1][:16] / values.sum())
    exact = ((n * x - x.sum(0)) ** 2).sum(1)
    assert all(int(r.deviation) == int(exact[r.vec_id]) for r in rows if r.vec_id is not None and r.vec_id < 300)
    first = sorted(r.whitened for r in rows if r.vec_id == 0)
    assert sorted(r.whitened for r in rows if r.vec_id is None) == first
    assert sorted(r.whitened for r in rows if r.vec_id == 7001) == sorted(first * 2)


@pytest.mark.parametrize("vectors, components", [([], 0), ([[1, 2]] * 5, 0), ([[0, 0], [1, 1], [2, 2]], 1), ([[5], [7]], 1),
                                                 ([[2**50, 0], [-2**50, 1], [3, 2**55]], 2)])
def test_as_many_components_as_directions(spark, vectors, components):
    rows = whitening.whiten(table(spark, list(enumerate(vectors)))).collect()
    assert len(rows) == components * len(vectors)
    assert all(r.identity_error < 1e-9 for r in rows)


def test_equal_eigenvalues_have_components_at_right_angles(spark):
    crosses = [[s * (k == i) for k in range(4)] for i in range(4) for s in (1, -1)]
    rows = whitening.whiten(table(spark, list(enumerate(crosses)))).collect()
    assert len(rows) == 4 * 8 and rows[0].identity_error < 1e-12
    assert all(abs(r.explained - 0.25) < 1e-12 for r in rows)


def test_polynomial_and_roots_are_exact(spark):
    rng = np.random.default_rng(5)
    roots = [0, 0, 3, 10**12, 10**12, 10**12 + 1, 7]
    basis = np.eye(7, dtype=object)
    for _ in range(20):  # whole-number changes of basis keep the roots
        i, j = rng.choice(7, 2, replace=False)
        change, back = np.eye(7, dtype=object), np.eye(7, dtype=object)
        change[i, j], back[i, j] = 1, -1
        basis = (change, back) if isinstance(basis, np.ndarray) else (change @ basis[0], basis[1] @ back)
    matrix = basis[0] @ np.diag(np.array(roots, object)) @ basis[1]
    want = [1]
    for r in roots:
        want = [a - r * b for a, b in zip(want + [0], [0] + want)]
    got = whitening.characteristic_polynomial(spark, matrix.tolist())
    assert got == want
    assert whitening.largest_roots(got, 4) == [r << whitening.ROOT_BITS for r in sorted(roots)[:-5:-1]]
    assert len(whitening.largest_roots(got, 16)) == 5
