import random

import numpy as np
import pytest

from portflow.llm.eigen import leading_components
from portflow.llm.whitening import fit_whitening, whiten

SCHEMA = "component string, vec_id long, vector array<long>, n int"


@pytest.mark.parametrize("values", [
    [9, 5, 3, 1, 0.5, 0.1], [7, 7, 7, 2, 1, 1], [5, 5 - 1e-9, 5 - 2e-9, 1, 0, 0], [3, 0, 0, 0, 0, 0], [1e12, 1, 1e-3, 0, 0, 0], [2, 2, 2, 2, 2, 2], [1e-9, 1e-10, 0, 0, 0, 0]])
def test_components_are_eigenvectors(values):
    basis = np.linalg.qr(np.random.default_rng(1).normal(size=(6, 6)))[0]
    for q in (basis, np.eye(6)):
        matrix = (q * values) @ q.T
        found, rows = leading_components(matrix, 4)
        expected = [v for v in values[:4] if v > 1e-13 * values[0]]
        assert len(found) == len(expected) and np.allclose(found, expected, rtol=1e-12, atol=1e-14 * values[0])
        assert np.abs(rows @ rows.T - np.eye(len(rows))).max() < 1e-12
        assert np.abs(matrix @ rows.T - rows.T * found).max() < 1e-13 * values[0]


def test_large_matrix_and_no_variance():
    parts = np.random.default_rng(2).normal(size=(300, 80))
    matrix = parts.T @ parts
    found, rows = leading_components(matrix, 10)
    assert np.allclose(found, np.linalg.eigvalsh(matrix)[::-1][:10], rtol=1e-13)
    assert np.abs(matrix @ rows.T - rows.T * found).max() < 1e-12 * found[0]
    assert len(leading_components(np.zeros((3, 3)), 2)[0]) == 0 == len(leading_components(np.zeros((0, 0)), 2)[0])


# Far from zero, sums of squares that are not centred would lose their digits.
@pytest.mark.parametrize("middle, odd", [(10**7, [10**7] * 5), (0, [25, 3])])
def test_whitening_equals_numpy_and_counts_equal_vectors_once(spark, middle, odd):
    rnd = random.Random(8)
    vectors = [[middle + rnd.randint(-40, 40) * k for k in (9, 1, 5, 2, 3)] for _ in range(300)] + [odd]
    rows = [("", i, v, 0) for i, v in enumerate(vectors)] + [("", 400 + i, vectors[0], 0) for i in range(500)] + [("", None, vectors[1], 0), ("", 1000, None, 0)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(6)
    model = fit_whitening(table)
    got = whiten(table, model).collect()
    fitted = np.unique(np.array([v + [0] * (5 - len(v)) for v in vectors]), axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    covariance = np.cov(fitted.T.astype(float), bias=True)
    values, basis = np.linalg.eigh(covariance)
    assert len(got) == 4 * (len(rows) - 1)
    signs = {}
    for r in got:
        vector = vectors[1] if r.vec_id is None else vectors[0] if r.vec_id >= 400 else vectors[r.vec_id]
        x = np.array(vector + [0] * (5 - len(vector)))
        exact = sum((n * int(a) - int(s)) ** 2 for a, s in zip(x, sums))
        assert r.n == n and r.deviation == (exact if exact < 2**63 else None)
        expected = (x - sums / n) @ basis[:, -r.component] / np.sqrt(values[-r.component])
        sign = signs.setdefault(r.component, np.sign(expected * r.whitened) if abs(expected) > 1e-3 else 1)
        assert abs(expected * sign - r.whitened) < 1e-6
        assert abs(r.explained / (values[-r.component] / values.sum()) - 1) < 1e-9 and r.identity_error < 1e-9


def test_tables_without_variance(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert fit_whitening(empty) is None and whiten(empty, None).collect() == []
    equal = spark.createDataFrame([("", 1, [3, 4], 0), ("", 2, [3, 4], 0), ("", 3, None, 0)], SCHEMA)
    assert whiten(equal, fit_whitening(equal)).collect() == []
