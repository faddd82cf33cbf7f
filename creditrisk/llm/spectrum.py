"""The eigendecomposition of a growing scatter matrix, kept up to date by rank-one changes.

Adding ``rho * v v'`` to a matrix with known eigenvalues ``d`` and eigenvectors moves each
eigenvalue up to a root of the secular equation ``1 + rho * sum(z_j^2 / (d_j - x)) = 0``, where
``z`` is ``v`` in the old eigenvectors. There is one root above each eigenvalue and below the next.
Directions that ``v`` doesn't touch, and all but one of those that share an eigenvalue, keep
theirs: they are deflated before the equation is solved.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_EPS = np.finfo(float).eps
_STEPS = 40


def _secular_roots(d: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``d[:, None] - roots`` for ascending, distinct ``d`` and positive ``weights`` (rho * z^2).

    Each root is sought as a distance from the nearer of its two neighbours in ``d``, so that the
    differences keep their relative precision. A step takes the root of a function with the same
    two poles, value and slope, or halves the bracket where that leaves it.
    """
    size = len(d)
    above = np.append(d[1:], d[-1] + weights.sum())
    middle = (d + above) / 2
    lower_half = 1 + (weights / (d - middle[:, None])).sum(axis=1) > 0
    lower_half[-1] = True  # no pole lies above the last root
    origin = np.where(lower_half, d, above)
    gaps = d - origin[:, None]
    left, right = d - origin, above - origin
    low, high = np.where(lower_half, 0.0, middle - origin), np.where(lower_half, np.where(np.arange(size) < size - 1, middle, above) - origin, 0.0)
    below = np.tri(size, dtype=bool)
    x = (low + high) / 2
    for _ in range(_STEPS):
        differences = gaps - x[:, None]
        with np.errstate(all="ignore"):
            terms = weights / differences
            value = 1 + terms.sum(axis=1)
            slopes = terms / differences
            slope_below, slope = (slopes * below).sum(axis=1), slopes.sum(axis=1)
            low, high = np.where(value <= 0, x, low), np.where(value >= 0, x, high)
            p, q = left - x, right - x
            c = value - p * slope_below - q * (slope - slope_below)
            a, b = (p + q) * value - p * q * slope, p * q * value
            root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
            step = np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
        done = np.abs(value) <= 8 * _EPS * size * (1 + np.abs(terms).sum(axis=1))
        if done.all():
            break
        moved = x + step
        x = np.where(done, x, np.where((moved > low) & (moved < high), moved, (low + high) / 2))
    return (gaps - x[:, None]).T


def rank_one_update(values: np.ndarray, vectors: np.ndarray, v: np.ndarray, rho: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, ascending, and eigenvectors (columns) after adding ``rho * v v'``, with rho >= 0."""
    z = np.sqrt(rho) * (v @ vectors)
    scale = values[-1] + z @ z
    if not scale > 0:
        return values, vectors
    vectors = vectors.copy()
    small = 8 * _EPS * scale
    apart = np.flatnonzero(np.diff(values) > small) + 1
    for start, stop in zip([0, *apart], [*apart, len(values)], strict=True):
        if stop - start > 1 and (length := np.linalg.norm(z[start:stop])) > 0:  # reflect directions that share a value, so that v touches the last one only
            mirror = z[start:stop].copy()
            mirror[-1] += np.copysign(length, mirror[-1])
            own = vectors[:, start:stop]
            own -= np.outer(own @ mirror, mirror * (2 / (mirror @ mirror)))
            z[stop - 1] = -np.copysign(length, z[stop - 1])
            z[start : stop - 1] = 0.0
    active = np.flatnonzero(np.abs(z) * np.sqrt(scale) > small)
    if not len(active):
        return values, vectors
    d = values[active]
    differences = _secular_roots(d, z[active] ** 2)  # [i, j]: d_i less root j
    new = values.copy()
    new[active] = d - np.diagonal(differences)
    # The z for which the roots found are exact: with it the new eigenvectors are orthogonal.
    gaps = d[:, None] - d
    np.fill_diagonal(gaps, 1.0)
    exact = np.sqrt(np.abs(np.prod(differences / gaps, axis=1))) * np.sign(z[active])
    turned = exact[:, None] / differences
    vectors[:, active] = vectors[:, active] @ (turned / np.linalg.norm(turned, axis=0))
    order = np.argsort(new, kind="stable")
    return new[order], vectors[:, order]


@dataclass
class Spectrum:
    """Number and sums of some vectors, and the eigendecomposition of their centred scatter matrix."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size), np.zeros(size), np.eye(size))

    def _take(self, n: int, sums: np.ndarray, directions: np.ndarray) -> None:
        """Add ``n`` vectors with these sums and a centred scatter of ``directions' directions``."""
        for direction in directions[np.abs(directions).max(axis=1, initial=0) > 0]:
            self.values, self.vectors = rank_one_update(self.values, self.vectors, direction)
        if self.n:
            apart = sums / n - self.sums / self.n
            self.values, self.vectors = rank_one_update(self.values, self.vectors, apart, self.n * n / (self.n + n))
        self.n, self.sums = self.n + n, self.sums + sums

    def add_rows(self, rows: np.ndarray) -> None:
        """Add vectors. Many are first reduced to as many rows as they have dimensions, with the same scatter."""
        if len(rows):
            centred = rows - rows.mean(axis=0)
            self._take(len(rows), rows.sum(axis=0), np.linalg.qr(centred, mode="r") if len(rows) > rows.shape[1] else centred)

    def add(self, other: Spectrum) -> None:
        if other.n:
            self._take(other.n, other.sums, np.sqrt(np.maximum(other.values, 0))[:, None] * other.vectors.T)
