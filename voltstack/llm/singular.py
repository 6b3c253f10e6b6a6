"""Leading right singular vectors of a square matrix by a bidiagonal qd solver.

The matrix is made bidiagonal by Householder reflections. The squares of its
singular values come from the differential qd algorithm with shifts, which only
adds, multiplies and divides positive numbers and so keeps even the smallest ones
accurate. Each vector comes from a twisted factorisation: the one that joins a
factorisation from the top and one from the bottom where they disagree least.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps
_TINY = np.finfo(float).tiny
# Vectors of values closer than this share are found one after another, each without the ones before.
_CLOSE = 1e-4


def _reflection(x: np.ndarray) -> np.ndarray:
    """Unit vector of the reflection that leaves only the first entry of ``x``; zeros if it is so already."""
    v = x.copy()
    if not np.any(x[1:]):
        return np.zeros_like(x)
    v[0] += np.copysign(np.linalg.norm(x), x[0])
    return v / np.linalg.norm(v)


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, entries above it, and the reflections from the right that made the square ``matrix`` bidiagonal."""
    m, right = matrix.astype(float), []
    for i in range(len(m)):
        v = _reflection(m[i:, i])
        m[i:, i:] -= 2 * np.outer(v, v @ m[i:, i:])
        if i + 2 < len(m):
            v = _reflection(m[i, i + 1:])
            m[i:, i + 1:] -= 2 * np.outer(m[i:, i + 1:] @ v, v)
            right.append(v)
    return np.diag(m).copy(), np.diag(m, 1).copy(), right


def _step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float] | None:
    """One qd transformation, and the inverse trace that bounds the least eigenvalue from below; None if ``shift`` is too large."""
    d, inverse, new_q, new_e = q[0] - shift, 0.0, [], []
    for i, f in enumerate(e):
        if d < 0:
            return None
        inverse += 1 / max(d, _TINY)
        new_q.append(d + f)
        t = q[i + 1] / max(new_q[-1], _TINY)
        new_e.append(f * t)
        d = d * t - shift
    return None if d < 0 else (new_q + [d], new_e, 1 / (inverse + 1 / max(d, _TINY)))


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of the singular values of a bidiagonal matrix, in falling order."""
    found, blocks = [], [((diagonal ** 2).tolist(), (above ** 2).tolist(), 0.0)]
    while blocks:
        q, e, shifted = blocks.pop()
        while len(q) > 1:
            cut = next((i for i in reversed(range(len(e))) if e[i] <= _EPS ** 2 * (shifted + min(q[i], q[i + 1]))), None)
            if cut is not None:
                blocks.append((q[:cut + 1], e[:cut], shifted))
                q, e = q[cut + 1:], e[cut + 1:]
                continue
            if q[0] < q[-1]:
                q, e = q[::-1], e[::-1]
            q, e, bound = _step(q, e, 0.0)
            if (better := _step(q, e, bound * (1 - 8 * _EPS))) is not None:
                q, e, shifted = better[0], better[1], shifted + bound * (1 - 8 * _EPS)
        found += [shifted + x for x in q]
    return np.sort(found)[::-1]


def _twisted_vector(diagonal: np.ndarray, above: np.ndarray, value: float) -> np.ndarray:
    """Unit eigenvector of the bidiagonal matrix's transpose times itself, for an eigenvalue."""
    n, tiny = len(diagonal), max(_EPS ** 2 * value, _TINY)
    a2, b2, ab = diagonal ** 2, above ** 2, diagonal[:-1] * above
    down, up, lower, upper = np.empty(n), np.empty(n), np.empty(n - 1), np.empty(n - 1)
    down[0], up[-1] = -value, a2[-1] - value
    for i in range(n - 1):
        pivot = a2[i] + down[i] or tiny
        lower[i] = ab[i] / pivot
        down[i + 1] = b2[i] * down[i] / pivot - value
    for i in reversed(range(n - 1)):
        pivot = b2[i] + up[i + 1] or tiny
        upper[i] = ab[i] / pivot
        up[i] = a2[i] * up[i + 1] / pivot - value
    twist = int(np.argmin(np.abs(down + up + value)))
    z = np.zeros(n)
    z[twist] = 1
    for i in reversed(range(twist)):
        z[i] = -lower[i] * z[i + 1]
    for i in range(twist, n - 1):
        z[i + 1] = -upper[i] * z[i]
    return z / np.linalg.norm(z)


def leading_directions(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest squared singular values of a square ``matrix`` and their right singular vectors, one a row.

    Vectors of equal values are some orthonormal basis of what they span. Values that rounding cannot tell from 0 are left out.
    """
    values, vectors = [], []
    least = (len(matrix) * _EPS * np.linalg.norm(matrix)) ** 2
    while len(vectors) < min(count, len(matrix)):
        diagonal, above, right = bidiagonal(matrix)
        new = []
        for value in squared_singular_values(diagonal, above)[:min(count, len(matrix)) - len(vectors)]:
            if value <= least or new and values[-1] - value <= _CLOSE * values[-1]:
                break
            z = _twisted_vector(diagonal, above, value)
            for v in reversed(right):
                z[-len(v):] -= 2 * v * (v @ z[-len(v):])
            for known in vectors:
                z -= known * (known @ z)
            new.append(z / np.linalg.norm(z))
            values.append(value)
        if not new:
            break
        vectors += new
        for z in new:
            matrix = matrix - np.outer(matrix @ z, z)
    return np.array(values), np.array(vectors).reshape(-1, len(matrix))
