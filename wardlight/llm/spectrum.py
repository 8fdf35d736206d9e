"""Eigendecomposition of a scatter matrix that grows by one vector at a time.

A rank-one update of ``Q diag(d) Q'`` by ``w v v'`` leads to the eigenvalues of ``diag(d) + z z'``.  They are the
roots of the secular equation ``1 + sum(z_j**2 / (d_j - x)) = 0``, one between each two neighbouring ``d``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_EPS = np.finfo(float).eps
_STEPS = 60
_PRECISION = 1e-10  # of a root's equation, relative to its terms


def _deflated(d: np.ndarray, z: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The coordinates that the update changes, ascending by ``d``.

    Those with a negligible ``z`` keep their eigenpair.  Of two with equal ``d`` one is freed of its ``z`` by
    turning both axes (in place).
    """
    tolerance = 8 * _EPS * max(d[-1], z @ z)
    size = np.sqrt(z @ z)
    active = np.flatnonzero(np.abs(z) * size > tolerance)
    products = np.abs(z[active[1:]] * z[active[:-1]]) / (z[active[1:]] ** 2 + z[active[:-1]] ** 2)
    if (np.diff(d[active]) * products > tolerance).all():
        return active
    kept = []
    for j in active:
        if kept:
            i = kept[-1]
            r = np.hypot(z[i], z[j])
            c, s = z[j] / r, z[i] / r
            if (d[j] - d[i]) * abs(c * s) <= tolerance:
                basis[:, [i, j]] = basis[:, [i, j]] @ np.array([[c, s], [-s, c]])
                d[i], d[j] = d[i] * c * c + d[j] * s * s, d[i] * s * s + d[j] * c * c
                z[i], z[j] = 0.0, r
                kept.pop()
        kept.append(j)
    return np.array(kept, dtype=np.int64)


def secular_roots(d: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of ``diag(d) + z z'`` and the matrix of ``d_j - eigenvalue_i``, precise even where that is tiny.

    d ascends strictly and no z is 0.  Each root is found as its distance from the nearer pole; every step solves the
    equation of the two neighbouring poles that agrees in value and slope, and halves the interval where that fails.
    """
    size, weights = len(d), z * z
    last = size - 1
    gaps = np.append(np.diff(d), weights.sum())
    every = np.arange(size)
    left = (every[:, None] <= every).astype(float)  # poles left of each root, by column
    middle = 1 + (weights[:, None] / ((d[:, None] - d) - gaps / 2)).sum(axis=0)
    from_right = (middle < 0) & (every < last)
    origin = np.where(from_right, every + 1, every)
    poles = d[:, None] - d[origin]
    low = np.where(from_right, -gaps / 2, np.where(middle < 0, gaps / 2, 0.0))
    high = np.where(from_right, 0.0, np.where(middle < 0, gaps, gaps / 2))
    x = (low + high) / 2
    right = np.minimum(every + 1, last)
    for _ in range(_STEPS):
        distance = poles - x
        terms = weights[:, None] / distance
        slopes = terms / distance
        value = 1 + terms.sum(axis=0)
        found = np.abs(value) <= _PRECISION * (1 + np.abs(terms).sum(axis=0))
        if found.all():
            break
        low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
        a, b = distance[every, every], distance[right, every]
        slope_left = np.einsum("ji,ji->i", slopes, left)
        slope_right = slopes.sum(axis=0) - slope_left
        constant = value - a * slope_left - b * slope_right
        linear = (a + b) * value - a * b * (slope_left + slope_right)
        root = np.sqrt(np.maximum(linear * linear - 4 * a * b * value * constant, 0.0))
        with np.errstate(divide="ignore", invalid="ignore"):
            step = np.where(linear <= 0, (linear - root) / (2 * constant), 2 * a * b * value / (linear + root))
            step[last] = a[last] + a[last] ** 2 * slope_left[last] / (value[last] - a[last] * slope_left[last])
        moved = x + step
        x = np.where(found, x, np.where((moved > low) & (moved < high), moved, (low + high) / 2))
    return d[origin] + x, poles - x


@dataclass
class Spectrum:
    """Count, exact sums and mean of vectors, and the eigenvalues and eigenvectors of their centred scatter."""

    count: int
    sums: np.ndarray
    values: np.ndarray
    basis: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size, np.int64), np.zeros(size), np.eye(size))

    def _update(self, vector: np.ndarray) -> None:
        """Add ``vector vector'`` to the scatter."""
        z = vector @ self.basis
        if not z.any():
            return
        order = np.argsort(self.values, kind="stable")
        self.values, self.basis, z = self.values[order], self.basis[:, order], z[order]
        active = _deflated(self.values, z, self.basis)
        if not len(active):
            return
        d = self.values[active]
        values, distance = secular_roots(d, z[active])
        # The update whose exact eigenvalues are these roots: its eigenvectors are orthogonal to working precision.
        between = d[:, None] - d
        np.fill_diagonal(between, -1.0)
        exact = np.sqrt(np.abs(np.prod(distance / between, axis=1)))
        vectors = np.copysign(exact, z[active])[:, None] / distance
        self.basis[:, active] = self.basis[:, active] @ (vectors / np.linalg.norm(vectors, axis=0))
        self.values[active] = values

    def add(self, vector: np.ndarray) -> None:
        """Take in one vector of whole numbers."""
        if self.count:
            self._update((vector - self.sums / self.count) * np.sqrt(self.count / (self.count + 1)))
        self.count += 1
        self.sums = self.sums + vector

    def merge(self, other: Spectrum) -> None:
        """Take in all vectors of ``other``: one update for each of its eigenpairs and one for the distance of means."""
        if self.count and other.count:
            apart = other.sums / other.count - self.sums / self.count
            self._update(apart * np.sqrt(self.count * other.count / (self.count + other.count)))
        for value, axis in zip(other.values, other.basis.T, strict=True):
            if value > 0:
                self._update(np.sqrt(value) * axis)
        self.count += other.count
        self.sums = self.sums + other.sums
