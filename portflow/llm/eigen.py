"""Leading eigenvectors of a symmetric matrix.

The matrix is made tridiagonal by Householder reflections. Sturm counts, which
tell how many eigenvalues lie above a number, enclose each leading eigenvalue by
bisection, and inverse iteration finds its vector. Vectors of nearly equal
eigenvalues are kept at right angles to each other.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and the orthogonal Q with Q' M Q tridiagonal."""
    a, q = matrix.astype(float), np.eye(len(matrix))
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        length = np.linalg.norm(v)
        if not np.abs(v[1:]).any():
            continue
        v[0] += np.copysign(length, v[0])
        v /= np.linalg.norm(v)
        a[k + 1 :] -= 2 * np.outer(v, v @ a[k + 1 :])
        a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ v, v)
        q[:, k + 1 :] -= 2 * np.outer(q[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), q


def count_above(diagonal: np.ndarray, beside: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix exceed each number of `at`: the
    positive pivots of the matrix less that number."""
    tiny = _EPS * (np.abs(diagonal).max() + np.abs(beside).max(initial=0)) + np.finfo(float).tiny
    pivot, above = np.ones(len(at)), np.zeros(len(at), dtype=int)
    for d, b in zip(diagonal, np.concatenate([[0.0], beside])):
        pivot = d - at - b * b / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        above += pivot > 0
    return above


def leading_values(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The `count` greatest eigenvalues, falling, to the last bits of the greatest."""
    reach = np.abs(np.concatenate([[0.0], beside])) + np.abs(np.concatenate([beside, [0.0]]))
    low, high = np.full(count, (diagonal - reach).min()), np.full(count, (diagonal + reach).max())
    while (high - low > 2 * _EPS * np.maximum(np.abs(low), np.abs(high))).any():
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            break
        enough = count_above(diagonal, beside, middle) > np.arange(count)
        low, high = np.where(enough, middle, low), np.where(enough, high, middle)
    return (low + high) / 2


def leading_components(matrix: np.ndarray, count: int, cluster: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Up to `count` greatest eigenvalues, falling, and their unit vectors as rows.
    Eigenvalues that rounding cannot tell from zero are left out. Neighbours closer
    than `cluster` times the greatest form one cluster."""
    size = len(matrix)
    if not size or not np.abs(matrix).any():
        return np.zeros(0), np.zeros((0, size))
    diagonal, beside, q = tridiagonal(matrix)
    values = leading_values(diagonal, beside, min(count, size))
    values = values[values > 8 * size * _EPS * values[0]]
    band = np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1)
    start = np.random.default_rng(13).normal(size=(len(values), size))
    found: list[np.ndarray] = []
    first = 0
    for k, value in enumerate(values):
        if k and values[k - 1] - value > cluster * values[0]:
            first = k
        # Off the eigenvalue by a few bits, so that the matrix can be solved.
        shifted = band - (value + 4 * (k - first + 1) * _EPS * values[0]) * np.eye(size)
        vector = start[k]
        for _ in range(5):
            vector = np.linalg.solve(shifted, vector / np.linalg.norm(vector))
            vector /= np.linalg.norm(vector)
            for other in found[first:] * 2:
                vector -= (other @ vector) * other
        found.append(vector / np.linalg.norm(vector))
    rows = np.array(found).reshape(len(values), size) @ q.T
    return np.einsum("ki,ij,kj->k", rows, matrix, rows), rows
