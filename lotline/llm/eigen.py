"""The largest eigenpairs of a symmetric matrix, by contour integration.

The spectrum is cut into intervals that hold few eigenvalues each.  For an
interval, solving shifted systems at points of a circle around it and adding
up the solutions projects random vectors onto the interval's eigenvectors;
the matrix restricted to their span gives the eigenpairs (Rayleigh-Ritz).
Counting the negative pivots of a shifted matrix tells how many eigenvalues
lie beyond the shift, so that no pair can be missed.
"""

from __future__ import annotations

import numpy as np

_POINTS, _WEIGHTS = np.polynomial.legendre.leggauss(12)
_ANGLES = np.pi * (1 + _POINTS) / 2
#: Eigenvalues that an interval holds at most, unless they are nearly equal.
_MOST = 6


def _tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues, by reflections."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        if length > 0:
            v /= length
            a[k + 1 :] -= 2 * np.outer(v, v @ a[k + 1 :])
            a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy()


class _Inertia:
    """How many eigenvalues of a matrix are greater than a shift."""

    def __init__(self, matrix: np.ndarray) -> None:
        self.diagonal, self.off = _tridiagonal(matrix)
        self.least = np.finfo(float).tiny + np.finfo(float).eps ** 2 * np.abs(matrix).max(initial=0)

    def above(self, shift: float) -> int:
        count, pivot = 0, 1.0
        for value, beside in zip(self.diagonal, np.append(0.0, self.off)):
            pivot = value - shift - beside * beside / pivot
            pivot = pivot if abs(pivot) > self.least else -self.least
            count += pivot > 0
        return count


def _in_interval(matrix: np.ndarray, low: float, high: float, count: int, norm: float) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenpairs between ``low`` and ``high``."""
    size, middle, radius = len(matrix), (low + high) / 2, (high - low) / 2
    around = radius * np.exp(1j * _ANGLES)
    systems = (middle + around)[:, None, None] * np.eye(size) - matrix
    width = min(size, 2 * count + 4)
    random = np.random.default_rng(13)
    tried = random.standard_normal((size, width))
    while True:
        for _ in range(8):
            solved = np.linalg.solve(systems, np.broadcast_to(tried.astype(complex), (len(around), *tried.shape)))
            projected = np.einsum("k,kij->ij", _WEIGHTS * around, solved).real / 2
            basis = np.linalg.qr(projected if width < size else tried)[0]
            values, small = np.linalg.eigh(basis.T @ matrix @ basis)
            tried = basis @ small
            inside = np.sort(np.argsort(np.abs(values - middle))[:count])
            pairs = values[inside], tried[:, inside]
            error = np.abs(matrix @ pairs[1] - pairs[1] * pairs[0]).max()
            if width == size or error < 1e-14 * norm * np.sqrt(size) and (np.abs(pairs[0] - middle) <= radius * 1.000001).all():
                return pairs
        # Eigenvalues just outside the interval slow it down; more vectors take them in.
        width = min(size, 2 * width)
        tried = np.hstack([tried, random.standard_normal((size, width - tried.shape[1]))])


def largest_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns."""
    count = min(count, len(matrix))
    norm = float(np.abs(matrix).sum(axis=1).max(initial=0))
    if not count or not norm:
        return np.zeros(count), np.eye(len(matrix))[:, :count]
    inertia = _Inertia(matrix)
    values, vectors, left = [], [], [(-1.01 * norm, 1.01 * norm)]
    while sum(map(len, values)) < count:
        low, high = left.pop()
        held = inertia.above(low) - inertia.above(high)
        if held > _MOST and high - low > 1e-5 * norm:
            left += [(low, (low + high) / 2), ((low + high) / 2, high)]
        elif held:
            found = _in_interval(matrix, low, high, held, norm)
            values.append(found[0][::-1])
            vectors.append(found[1][:, ::-1])
    return np.concatenate(values)[:count], np.hstack(vectors)[:, :count]
