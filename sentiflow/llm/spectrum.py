"""Eigenpairs of a symmetric matrix in an interval, by contour integration.

The integral of the resolvent (zI - A)^-1 around an interval projects onto the
eigenvectors whose eigenvalues lie inside. A few points on the circle suffice:
each one is a solve with a complex shifted matrix. Rayleigh-Ritz on the
projected vectors gives eigenpairs, and a repetition with these sharpens them.
The signs of the pivots of A - sI (its inertia) count the eigenvalues above s,
which places the interval before and proves afterwards that none was missed.
"""

from __future__ import annotations

import numpy as np

POINTS, ROUNDS = 8, 12
_PIVOT = (1 + 17**0.5) / 8


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix are greater than ``shift``."""
    left = matrix - shift * np.eye(len(matrix))
    positive = 0
    while len(left):
        size = np.abs(left)
        on = int(np.argmax(np.diag(size)))
        row, column = np.unravel_index(np.argmax(size - np.diag(np.diag(size))), size.shape)
        if size[on, on] >= _PIVOT * size[row, column] or row == column:
            if left[on, on] == 0:
                return positive
            positive += int(left[on, on] > 0)
            rest = np.delete(np.arange(len(left)), on)
            left = left[np.ix_(rest, rest)] - np.outer(left[rest, on], left[on, rest] / left[on, on])
        else:
            # A pivot of two rows whose off-diagonal entry dominates has one eigenvalue of either sign.
            positive += 1
            pair, rest = np.array([row, column]), np.delete(np.arange(len(left)), [row, column])
            left = left[np.ix_(rest, rest)] - left[np.ix_(rest, pair)] @ np.linalg.solve(left[np.ix_(pair, pair)], left[np.ix_(pair, rest)])
    return positive


def in_interval(matrix: np.ndarray, low: float, high: float) -> tuple[np.ndarray, np.ndarray]:
    """All eigenvalues between two bounds that are none themselves, rising, and unit eigenvectors as columns."""
    size = len(matrix)
    wanted = count_above(matrix, low) - count_above(matrix, high)
    if not wanted:
        return np.zeros(0), np.zeros((size, 0))
    centre, radius = (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    turns = np.exp(-0.5j * np.pi * (nodes - 1))
    noise = np.random.default_rng(0).standard_normal((size, size))
    width = min(size, 2 * wanted + 8)
    found, best = noise[:, :width], (np.inf, np.zeros(0), noise[:, :0])
    tolerance = 1e-14 * size * np.linalg.norm(matrix)
    while True:
        for _ in range(ROUNDS):
            solved = np.zeros(found.shape)
            for turn, weight in zip(turns, weights):
                solved += weight / 2 * (radius * turn * np.linalg.solve((centre + radius * turn) * np.eye(size) - matrix, found)).real
            basis = np.linalg.qr(solved)[0]
            values, mixed = np.linalg.eigh(basis.T @ matrix @ basis)
            found = basis @ mixed
            inside = np.flatnonzero((values > low) & (values < high))
            if len(inside) == wanted:
                error = np.linalg.norm(matrix @ found[:, inside] - found[:, inside] * values[inside], axis=0).max()
                settled = best[0] <= tolerance and error >= best[0] / 2
                if error < best[0]:
                    best = error, values[inside], found[:, inside]
                if settled:
                    return best[1], best[2]
        if best[0] <= tolerance:
            return best[1], best[2]
        if width == size:
            raise ArithmeticError("the contour integration did not find every eigenvalue of the interval")
        # Eigenvalues close to the circle fade slowly; more vectors leave room for them.
        width = min(size, 2 * width)
        found = np.concatenate((found, noise[:, found.shape[1] : width]), axis=1)


def largest(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest positive eigenvalues, falling, and unit eigenvectors as columns.

    Fewer come back where the matrix has fewer that are not zero but for rounding.
    """
    top = float(np.abs(matrix).sum(axis=1).max(initial=0)) * 1.01
    floor = top * len(matrix) * 1e-15
    count = min(count, count_above(matrix, floor)) if top else 0
    if not count:
        return np.zeros(0), np.zeros((len(matrix), 0))
    low, high = floor, top
    while high - low > 1e-3 * high:
        middle = (low + high) / 2
        low, high = (middle, high) if count_above(matrix, middle) >= count else (low, middle)
    below, above = low, top
    while above - below > 1e-2 * above:
        middle = (below + above) / 2
        below, above = (middle, above) if count_above(matrix, middle) else (below, middle)
    # A little beyond the outermost wanted eigenvalues, so that they lie well inside the circle.
    values, vectors = in_interval(matrix, 0.97 * low, 1.03 * above)
    order = np.argsort(-values)[:count]
    vectors = vectors[:, order]
    strongest = np.abs(vectors).argmax(axis=0)
    return values[order], vectors * np.sign(vectors[strongest, np.arange(len(order))])
