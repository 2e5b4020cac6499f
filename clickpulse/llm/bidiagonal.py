"""Singular values and right singular vectors of a small triangular matrix.

The matrix is made bidiagonal by Householder reflections.  The dqds algorithm
finds the singular values of that form to high relative accuracy, and twisted
factorisations give the vectors that belong to the largest of them.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def reflector(column: np.ndarray) -> tuple[np.ndarray, float]:
    """A unit vector whose reflection maps ``column`` to ``(length, 0, ..., 0)``, and that signed length."""
    length = -np.copysign(np.linalg.norm(column), column[0])
    mirror = column.copy()
    mirror[0] -= length
    size = np.linalg.norm(mirror)
    return (mirror / size if size else mirror), length


def bidiagonalised(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal and ``right`` with ``matrix = left @ bidiagonal @ right.T``."""
    work, size = matrix.astype(float).copy(), len(matrix)
    right = np.eye(size)
    diagonal, upper = np.zeros(size), np.zeros(size - 1)
    for i in range(size):
        mirror, diagonal[i] = reflector(work[i:, i])
        work[i:, i:] -= 2 * np.outer(mirror, mirror @ work[i:, i:])
        if i + 1 < size:
            mirror, upper[i] = reflector(work[i, i + 1:])
            work[i:, i + 1:] -= 2 * np.outer(work[i:, i + 1:] @ mirror, mirror)
            right[:, i + 1:] -= 2 * np.outer(right[:, i + 1:] @ mirror, mirror)
    return diagonal, upper, right


def shifted_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], int, float]:
    """One dqds transform of the squares ``q`` and ``e``; how many pivots come before a negative one, and the last pivot."""
    pivot, new_q, new_e = q[0] - shift, [], []
    for i, off in enumerate(e):
        if pivot < 0:
            return new_q, new_e, i, pivot
        new_q.append(pivot + off)
        ratio = q[i + 1] / new_q[i] if new_q[i] else 0.0
        new_e.append(off * ratio)
        pivot = pivot * ratio - shift
    return [*new_q, pivot], new_e, len(e) + (pivot >= 0), pivot


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squares of the singular values of an upper bidiagonal matrix, largest first."""
    found, blocks = [], [((diagonal ** 2).tolist(), (upper ** 2).tolist(), 0.0)]
    least = EPS ** 4 * max(blocks[0][0] + blocks[0][1])
    while blocks:
        q, e, moved = blocks.pop()
        while len(q) > 1:
            cut = next((i for i in reversed(range(len(e))) if e[i] <= max(least, (10 * EPS) ** 2 * (moved + min(q[i], q[i + 1])))), None)
            if cut is not None:
                blocks.append((q[:cut + 1], e[:cut], moved))
                q, e = q[cut + 1:], e[cut + 1:]
                continue
            # The lesser value of the last two rows bounds the least of all from above.  A shift that is too large only for
            # the last pivot tells a very good one, any other is cut down, and none at all always works.
            last, other = q[-1] + e[-1], q[-2] + (e[-2] if len(e) > 1 else 0.0)
            half = (other - last) / 2
            shift = last - q[-2] * e[-1] / (half + np.copysign(np.hypot(half, (q[-2] * e[-1]) ** 0.5), half or 1.0))
            for attempt in range(4):
                shift = max(shift, 0.0) if attempt < 3 else 0.0
                new_q, new_e, good, pivot = shifted_step(q, e, shift)
                if good == len(q) or not shift:
                    break
                shift = (shift + pivot) * (1 - 2 * EPS) if good == len(q) - 1 else shift / 4
            q, e, moved = [*new_q[:-1], max(new_q[-1], 0.0)], new_e, moved + shift
        found += [moved + x for x in q]
    return np.sort(found)[::-1]


def twisted_vectors(diagonal: np.ndarray, upper: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """Right singular vectors of an upper bidiagonal matrix, one column for each of the squared singular values given.

    The matrix of squares minus a value is factorised from the top and from the
    bottom.  Where the two meet with the least pivot, the vector can be read off.
    Values that nearly agree share a space of vectors: there a vector is made
    orthogonal to the ones before it and solved for again.
    """
    size, draw = len(diagonal), np.random.default_rng(5)
    main, off = diagonal ** 2 + np.append(0.0, upper ** 2), diagonal[:-1] * upper
    tiny = EPS * (squares[0] or 1.0)
    guarded = lambda pivot: pivot if abs(pivot) > tiny else tiny
    vectors = np.zeros((size, len(squares)))
    for number, square in enumerate(squares):
        down, up = main - square, main - square
        for i in range(1, size):
            down[i] -= off[i - 1] ** 2 / guarded(down[i - 1])
            up[-i - 1] -= off[-i] ** 2 / guarded(up[-i])
        twist = int(np.abs(down + up - (main - square)).argmin())
        near = vectors[:, :number][:, squares[:number] - square < np.maximum(1e-3 * squares[:number], 100 * tiny)]

        def solved(right: np.ndarray) -> np.ndarray:
            """Solve for ``right`` from both ends towards the twist, and back."""
            x = right.copy()
            for i in range(twist):
                x[i + 1] -= off[i] / guarded(down[i]) * x[i]
            for i in range(size - 1, twist, -1):
                x[i - 1] -= off[i - 1] / guarded(up[i]) * x[i]
            x[twist] /= guarded(down[twist] + up[twist] - main[twist] + square)
            for i in range(twist - 1, -1, -1):
                x[i] = (x[i] - off[i] * x[i + 1]) / guarded(down[i])
            for i in range(twist + 1, size):
                x[i] = (x[i] - off[i - 1] * x[i - 1]) / guarded(up[i])
            return x / np.linalg.norm(x)

        vector = solved(np.eye(size)[twist])
        if near.size:
            if np.linalg.norm(vector - near @ (near.T @ vector)) < 0.5:
                vector = draw.standard_normal(size)
            for _ in range(4):
                vector = solved(vector - near @ (near.T @ vector))
        for _ in range(2):
            vector = vector - vectors[:, :number] @ (vectors[:, :number].T @ vector)
            vector /= np.linalg.norm(vector)
        vectors[:, number] = vector
    return vectors


def leading_directions(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest squared singular values of a square matrix, and their right singular vectors as columns."""
    scale = np.abs(matrix).max(initial=0.0) or 1.0
    diagonal, upper, right = bidiagonalised(matrix / scale)
    squares = squared_singular_values(diagonal, upper)[:count]
    return squares * scale ** 2, right @ twisted_vectors(diagonal, upper, squares)
