"""The eigendecomposition of a scatter matrix, kept up to date one vector at a time.

Adding ``weight * v v'`` to a matrix whose eigenpairs are known moves every eigenvalue to the next root of a
secular equation. The roots lie between the old eigenvalues, so all of them are found at once by rational
interpolation inside their brackets. Directions that the vector does not touch, and equal eigenvalues, are
deflated: they keep their pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

EPSILON = np.finfo(float).eps
MOST_STEPS = 60


def secular_roots(values: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of ``1 + sum(weights / (values - x))``, as the pole each is nearest to and the distance from it.

    ``values`` rise strictly and ``weights`` are positive, so one root follows each value.
    """
    size = len(values)
    upper = np.append(values[1:], values[-1] + weights.sum())
    half = (upper - values) / 2
    at_half = 1 + (weights / (values - (values + half)[:, None])).sum(axis=1)
    pole = np.arange(size) + ((at_half < 0) & (np.arange(size) < size - 1))
    from_pole = values - values[pole][:, None]
    left, right = values - values[pole], upper - values[pole]
    low, high = np.where(at_half < 0, left + half, left), np.where(at_half < 0, right, left + half)
    below = np.tri(size)
    root = (low + high) / 2
    for _ in range(MOST_STEPS):
        gap = from_pole - root[:, None]
        terms = weights / gap
        f = 1 + terms.sum(axis=1)
        slopes = terms / gap
        slope, slope_left = slopes.sum(axis=1), (slopes * below).sum(axis=1)
        low, high = np.where(f < 0, root, low), np.where(f < 0, high, root)
        found = np.abs(f) <= 8 * EPSILON * size * (1 + np.abs(terms).sum(axis=1))
        if found.all():
            break
        # f is replaced by a constant and one pole on either side with the same value and slopes.
        a, b = left - root, right - root
        c = f - a * slope_left - b * (slope - slope_left)
        p, q = (a + b) * f - a * b * slope, a * b * f
        width = np.sqrt(np.maximum(p * p - 4 * q * c, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            step = np.where(p > 0, 2 * q / (p + width), (p - width) / (2 * c))
        following = root + step
        root = np.where(found, root, np.where((following > low) & (following < high), following, (low + high) / 2))
    return pole, root


@dataclass
class Spectrum:
    """``count`` vectors with their exact sums, and eigenpairs of their centred scatter matrix (values rise)."""

    count: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, size: int) -> "Spectrum":
        return cls(0, np.zeros(size, np.int64), np.zeros(size), np.eye(size))

    def add(self, vector: np.ndarray) -> None:
        """Take in one more integer vector: a rank-one update around the mean."""
        if self.count:
            self.update(vector - self.sums / self.count, self.count / (self.count + 1))
        self.count += 1
        self.sums = self.sums + vector

    def merge(self, other: "Spectrum") -> None:
        """Take in another spectrum: one rank-one update for each of its directions, one for the distance of the means."""
        if self.count and other.count:
            for value, vector in zip(other.values, other.vectors.T):
                if value > 0:
                    self.update(vector, value)
            self.update(other.sums / other.count - self.sums / self.count, self.count * other.count / (self.count + other.count))
        elif other.count:
            self.values, self.vectors = other.values, other.vectors
        self.count += other.count
        self.sums = self.sums + other.sums

    def update(self, vector: np.ndarray, weight: float) -> None:
        """Eigenpairs of the matrix plus ``weight * vector vector'``."""
        part = self.vectors.T @ vector
        size = weight * (part @ part)
        if not size > 0:
            return
        values, vectors = self.values, self.vectors
        slack = 8 * EPSILON * max(values[-1], size)
        equal = np.diff(values) <= slack
        if equal.any():
            vectors = vectors.copy()
            edges = np.flatnonzero(np.diff(np.concatenate([[0], equal.astype(np.int8), [0]])))
            for a, b in edges.reshape(-1, 2):
                _into_last(part, vectors, slice(a, b + 1))
        moved = np.flatnonzero(np.sqrt(weight) * np.abs(part) * np.sqrt(size) > slack)
        if not len(moved):
            return
        old, squares = values[moved], weight * part[moved] ** 2
        pole, root = secular_roots(old, squares)
        # distance[i, j] = old[j] - new[i], without cancellation near the pole.
        distance = (old - old[pole][:, None]) - root[:, None]
        # Weights for which the computed roots are exact keep the new directions orthogonal.
        gaps = old - old[:, None]
        np.fill_diagonal(gaps, 1)
        ratio = -distance / np.where(np.eye(len(old), dtype=bool), 1, -gaps.T)
        exact = np.sqrt(np.abs(np.prod(ratio, axis=0))) * np.sign(part[moved])
        turn = (exact / distance).T
        turn /= np.sqrt((turn * turn).sum(axis=0))
        values, vectors = values.copy(), vectors.copy() if vectors is self.vectors else vectors
        values[moved], vectors[:, moved] = old[pole] + root, vectors[:, moved] @ turn
        order = np.argsort(values, kind="stable")
        self.values, self.vectors = values[order], vectors[:, order]


def _into_last(part: np.ndarray, vectors: np.ndarray, group: slice) -> None:
    """Turn the directions of equal eigenvalues so that only the last of them meets the new vector."""
    mirror = part[group].copy()
    length = np.sqrt(mirror @ mirror)
    if not length:
        return
    target = -np.copysign(length, mirror[-1])
    mirror[-1] -= target
    vectors[:, group] -= np.outer(vectors[:, group] @ mirror, 2 * mirror / (mirror @ mirror))
    part[group] = 0
    part[group.stop - 1] = target
