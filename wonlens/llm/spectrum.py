"""The leading eigenvalues of a symmetric matrix, each isolated and numbered by counting.

The LDLᵀ factors of a matrix less a shift have as many positive pivots as the
matrix has eigenvalues above the shift (Sylvester's law of inertia). Bisection
on that count finds an interval with one eigenvalue only; Rayleigh quotient
iteration then converges within it in a few steps, and two more counts certify
which eigenvalue was found.
"""

from __future__ import annotations

import numpy as np

EPSILON = float(np.finfo(float).eps)


def tridiagonal(matrix: np.ndarray) -> tuple[list[float], list[float]]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues, by reflections."""
    a = np.array(matrix, float)
    for i in range(len(a) - 2):
        mirror = a[i + 1 :, i].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        if size := np.linalg.norm(mirror):
            mirror /= size
            a[i + 1 :, i:] -= 2 * np.outer(mirror, mirror @ a[i + 1 :, i:])
            a[i:, i + 1 :] -= 2 * np.outer(a[i:, i + 1 :] @ mirror, mirror)
    return a.diagonal().tolist(), a.diagonal(-1).tolist()


def count_above(diagonal: list[float], beside: list[float], shift: float) -> int:
    """Number of eigenvalues above ``shift``: the positive pivots of LDLᵀ after subtracting it."""
    smallest = EPSILON * (max(map(abs, diagonal)) + max(map(abs, beside), default=0)) * EPSILON + 1e-300
    pivot, found = 1.0, 0
    for a, b in zip(diagonal, [0.0, *beside]):
        pivot = a - shift - b * b / pivot
        if abs(pivot) < smallest:
            pivot = -smallest
        found += pivot > 0
    return found


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest positive eigenvalues, falling, and their unit eigenvectors as rows; at most ``most``.

    Eigenvalues that are zero within rounding are left out. Equal eigenvalues
    get orthogonal vectors of their common space.
    """
    size = len(matrix)
    scale = float(np.abs(matrix).sum(axis=0).max(initial=0))
    values, vectors = np.zeros(0), np.zeros((0, size))
    if not scale:
        return values, vectors
    sides = tridiagonal(matrix)
    rounding = 8 * size * EPSILON * scale
    random = np.random.default_rng(0)
    for number in range(1, min(most, size) + 1):
        low, high = -2 * scale, 2 * scale
        below, above = size, 0  # eigenvalues above ``low`` and above ``high``
        while True:
            while below - above > 1 and high - low > rounding:
                middle = (low + high) / 2
                found = count_above(*sides, middle)
                low, high, below, above = (middle, high, found, above) if found >= number else (low, middle, below, found)
            value, vector = _rayleigh(matrix, (low + high) / 2, vectors, random.normal(size=size), rounding)
            # The value is right if it is number ``number`` of all within rounding.
            if count_above(*sides, value - rounding) >= number > count_above(*sides, value + rounding) or high - low <= rounding:
                break
            middle = (low + high) / 2
            found = count_above(*sides, middle)
            low, high, below, above = (middle, high, found, above) if found >= number else (low, middle, below, found)
        if value <= rounding:
            break
        values, vectors = np.append(values, value), np.vstack([vectors, vector])
    return values, vectors


def _rayleigh(matrix: np.ndarray, shift: float, known: np.ndarray, start: np.ndarray, rounding: float) -> tuple[float, np.ndarray]:
    """An eigenpair near ``shift``, orthogonal to the known vectors."""

    def unit(x: np.ndarray) -> np.ndarray:
        for _ in range(2):
            x = x - (x @ known.T) @ known
            x = x / np.linalg.norm(x)
        return x

    def step(x: np.ndarray, shift: float) -> np.ndarray:
        try:
            return unit(np.linalg.solve(matrix - shift * np.eye(len(matrix)), x))
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            return unit(np.linalg.solve(matrix - (shift + rounding) * np.eye(len(matrix)), x))

    vector = unit(start)
    for _ in range(2):
        vector = step(vector, shift)
    value, error = float(vector @ matrix @ vector), np.inf
    while True:
        now = float(np.linalg.norm(matrix @ vector - value * vector))
        if now >= error / 2:
            return best
        error, best = now, (value, vector)
        vector = step(vector, value)
        value = float(vector @ matrix @ vector)
