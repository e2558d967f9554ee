"""Leading eigenvectors of a symmetric matrix that fits on one machine.

Householder reflections turn the matrix into a tridiagonal one with the same
eigenvalues.  Sturm counts say how many of them lie below a number, so
bisection finds the largest ones alone.  Inverse iteration gives their
vectors; those of close eigenvalues are kept orthogonal to each other.
"""

from __future__ import annotations

import numpy as np

# Eigenvalues closer than this share of the largest one form a cluster.
CLUSTER_GAP = 1e-3
ITERATIONS = 4
_EPS = np.finfo(np.float64).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and reflections of the tridiagonal form of a symmetric matrix.

    Row ``k`` of the reflections is the unit vector ``v`` of the k-th one,
    ``I - 2 v v'``, or zero where none was needed.
    """
    rest, size = np.array(matrix, np.float64), len(matrix)
    reflections = np.zeros((max(size - 2, 0), size))
    for k in range(size - 2):
        vector = rest[k + 1 :, k].copy()
        length = np.linalg.norm(vector)
        if np.linalg.norm(vector[1:]) == 0:
            continue
        vector[0] += np.copysign(length, vector[0])
        vector /= np.linalg.norm(vector)
        reflections[k, k + 1 :] = vector
        block = rest[k + 1 :, k + 1 :]
        image = block @ vector
        image -= (vector @ image) * vector
        block -= 2 * (np.outer(vector, image) + np.outer(image, vector))
        rest[k + 1 :, k] -= 2 * vector * (vector @ rest[k + 1 :, k])
    return np.diag(rest).copy(), np.diag(rest, -1).copy(), reflections


def count_below(diagonal: np.ndarray, off: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix lie below each number of ``at``."""
    least = max(np.abs(diagonal).max(), np.abs(off).max(initial=0), 1e-300) * _EPS**2
    pivot = diagonal[0] - at
    below = (pivot < 0).astype(np.int64)
    for entry, beside in zip(diagonal[1:], off**2):
        pivot = np.where(np.abs(pivot) < least, -least, pivot)
        pivot = entry - at - beside / pivot
        below += pivot < 0
    return below


def largest_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues of a tridiagonal matrix, in falling order."""
    size = len(diagonal)
    reach = np.append(np.abs(off), 0) + np.append(0, np.abs(off))
    low = np.full(count, (diagonal - reach).min())
    high = np.full(count, (diagonal + reach).max())
    margin = 2 * size * _EPS * max(abs(low[0]), abs(high[0]))
    low, high = low - margin, high + margin
    below_it = size - 1 - np.arange(count)
    for _ in range(200):
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high)):
            break
        is_below = count_below(diagonal, off, middle) > below_it
        low, high = np.where(is_below, low, middle), np.where(is_below, middle, high)
    return (low + high) / 2


def _solve_shifted(diagonal: np.ndarray, off: np.ndarray, shift: float, right: np.ndarray, least: float) -> np.ndarray:
    """Solve ``(T - shift) x = right`` by elimination, choosing the larger of two rows as pivot."""
    size, right = len(diagonal), right.tolist()
    main, beside = (diagonal - shift).tolist(), [*off.tolist(), 0.0]
    upper, second = beside.copy(), [0.0] * size
    for k in range(size - 1):
        lower = beside[k]
        if abs(lower) > abs(main[k]):
            main[k], lower = lower, main[k]
            upper[k], main[k + 1] = main[k + 1], upper[k]
            second[k], upper[k + 1] = upper[k + 1], 0.0
            right[k], right[k + 1] = right[k + 1], right[k]
        factor = lower / (main[k] or least)
        main[k + 1] -= factor * upper[k]
        upper[k + 1] -= factor * second[k]
        right[k + 1] -= factor * right[k]
    found = [0.0] * (size + 2)
    for k in range(size - 1, -1, -1):
        pivot = main[k] if abs(main[k]) > least else least
        found[k] = (right[k] - upper[k] * found[k + 1] - second[k] * found[k + 2]) / pivot
    return np.array(found[:size])


def leading_eigenvectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest ``count`` eigenvalues, falling, and their unit eigenvectors as columns."""
    count = min(count, len(matrix))
    scale = np.abs(matrix).max(initial=0)
    if not count or not scale:
        return np.zeros(count), np.eye(len(matrix), count)
    diagonal, off, reflections = tridiagonal(matrix / scale)
    values = largest_eigenvalues(diagonal, off, count)
    norm = np.abs(values).max()
    draw, vectors, first = np.random.default_rng(0), np.zeros((len(matrix), count)), 0
    for k, value in enumerate(values):
        if k and values[k - 1] - value > CLUSTER_GAP * norm:
            first = k
        # Equal values are set apart a little, so that each finds a vector of its own.
        shift = value - (k - first) * 2 * _EPS * norm
        vector, others = draw.standard_normal(len(matrix)), vectors[:, first:k]
        for _ in range(ITERATIONS):
            vector = _solve_shifted(diagonal, off, shift, vector, _EPS * norm)
            vector /= np.abs(vector).max()
            for _ in range(2):
                vector -= others @ (others.T @ vector)
            vector /= np.linalg.norm(vector)
        vectors[:, k] = vector
    for reflection in reflections[::-1]:
        vectors -= 2 * np.outer(reflection, reflection @ vectors)
    return values * scale, vectors
