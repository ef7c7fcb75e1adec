"""Bounds on Euclidean distances from the n-simplex projection (Connor, Vadicamo and Rabitti, 2017).

The pivots span a base simplex. A point's distances to them determine its *apex*: its projection onto
the base and its height above it. The distance between two points is at least the distance between
their apexes, and at most that distance with one apex reflected across the base.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# An ill-conditioned base amplifies rounding errors. This condition number limit keeps them well below the bounds' slack.
_WORST_CONDITION, _SLACK = 100, 1e-4


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compute exact squared distances from integer rows to a single point or the corresponding rows of ``others``."""
    difference = points - others
    return np.einsum("ij,ij->i", difference, difference)


@dataclass(frozen=True, eq=False)
class Simplex:
    """Integer ``pivots`` and the ``base`` they span, stored as a triangular matrix of all vertices except the origin."""

    pivots: np.ndarray
    base: np.ndarray

    @classmethod
    def spanned_by(cls, candidates: np.ndarray) -> Simplex:
        """Build a simplex greedily from the first candidate and each later one that adds a dimension."""
        simplex = cls(candidates[:1], np.empty((0, 0)))
        for candidate in candidates[1:]:
            pivots = np.vstack([simplex.pivots, candidate])
            edges = (pivots[1:] - pivots[0]).astype(float)
            min_eigenvalue, max_eigenvalue = np.linalg.eigvalsh(edges @ edges.T)[
                [0, -1]
            ]
            if min_eigenvalue * _WORST_CONDITION**2 > max_eigenvalue:
                simplex = cls(pivots, np.linalg.cholesky(edges @ edges.T))
        return simplex

    def distances(self, points: np.ndarray) -> np.ndarray:
        """Compute the squared distance from each point to each pivot."""
        return np.stack(
            [squared_distances(points, pivot) for pivot in self.pivots], axis=1
        )

    def apexes(self, distances: np.ndarray) -> np.ndarray:
        """Compute apex coordinates from the output of :meth:`distances`. The last coordinate is the height."""
        origin_distances = distances[:, :1]
        dot_products = (
            origin_distances
            - distances[:, 1:]
            + squared_distances(self.pivots[1:], self.pivots[0])
        ) / 2
        projections = np.linalg.solve(self.base, dot_products.T).T
        heights = np.sqrt(
            np.maximum(
                origin_distances - np.square(projections).sum(axis=1, keepdims=True), 0
            )
        )
        return np.hstack([projections, heights])


def distance_bounds(
    apexes: np.ndarray, others: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on the squared distance between the original points for each pair of apexes."""
    norms = np.square(apexes).sum(axis=1)[:, None] + np.square(others).sum(axis=1)
    lower = norms - 2 * apexes @ others.T
    upper = lower + 4 * np.outer(apexes[:, -1], others[:, -1])
    return lower - _SLACK * norms, upper + _SLACK * norms
