"""Exact nearest-centroid search that prunes distance computations with pivot-based lower bounds.

For any four points in a Euclidean space, Ptolemy's inequality gives

    d(x, c) >= |d(x, p) d(c, q) - d(x, q) d(c, p)| / d(p, q)

(Hetland, "Ptolemaic Indexing", 2015). With fixed *pivots* p and q, a vector's pivot distances are
computed once and then bound its distance to any centroid, however far the centroid has moved.
"""

from __future__ import annotations

from itertools import combinations, islice
from typing import NamedTuple

import numpy as np

# About 1000x the relative error that a bound's square roots, products and divisions can accumulate.
_ROUNDING_TOLERANCE = 2.0**-40


class NearestCentroids(NamedTuple):
    """Each vector's nearest centroid, squared distance, and number of distances computed."""

    cluster: np.ndarray
    distance: np.ndarray
    measured: np.ndarray


class Pivots:
    """Deduplicated integer pivot ``points``, and up to ``max_pairs`` pairs of them."""

    def __init__(self, points: np.ndarray, max_pairs: int) -> None:
        self._points = np.unique(points, axis=0)
        # Pair adjacent pivots first so that every pivot is used.
        pairs = sorted(
            combinations(range(len(self._points)), 2),
            key=lambda pair: pair[1] - pair[0],
        )
        self._first, self._second = (
            np.array([*islice(pairs, max_pairs)], int).reshape(-1, 2).T
        )
        self._spans = self.distances(self._points)[self._first, self._second]

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        """Return the Euclidean distances to the pivots, with shape ``(n_vectors, n_pivots)``."""
        return np.sqrt(
            np.column_stack([squared_distances(vectors, p) for p in self._points])
        )

    def lower_bounds(
        self, pivot_distances: np.ndarray, centroids: np.ndarray
    ) -> np.ndarray:
        """Return integer lower bounds on squared distance, with shape ``(n_vectors, n_centroids)``.

        ``pivot_distances`` is the output of ``distances`` for the vectors. The two products may
        nearly cancel, so the rounding tolerance is relative to their sum, not their difference.
        """
        to_first = pivot_distances[:, self._first]
        to_second = pivot_distances[:, self._second]
        bounds = np.empty((len(pivot_distances), len(centroids)))
        for i, centroid_distances in enumerate(self.distances(centroids)):
            first_term = to_first * (centroid_distances[self._second] / self._spans)
            second_term = to_second * (centroid_distances[self._first] / self._spans)
            pair_bounds = np.abs(first_term - second_term) - _ROUNDING_TOLERANCE * (
                first_term + second_term
            )
            bounds[:, i] = pair_bounds.max(axis=1, initial=0)
        return np.floor(bounds**2).astype(np.int64)

    def nearest(
        self, vectors: np.ndarray, pivot_distances: np.ndarray, centroids: np.ndarray
    ) -> NearestCentroids:
        """Find each vector's exact nearest centroid, breaking ties by smaller centroid index.

        The centroid with the smallest lower bound is evaluated first. Any other centroid is pruned
        if its bound exceeds the minimum distance found so far.
        """
        bounds = self.lower_bounds(pivot_distances, centroids)
        initial = bounds.argmin(axis=1)
        cluster = initial.astype(np.int32)
        distance = squared_distances(vectors, centroids[initial])
        n_evaluated = np.ones(len(vectors), np.int32)
        for i, centroid in enumerate(centroids):
            rows = np.flatnonzero((bounds[:, i] <= distance) & (initial != i))
            exact = squared_distances(vectors[rows], centroid)
            is_better = (exact < distance[rows]) | (
                (exact == distance[rows]) & (i < cluster[rows])
            )
            cluster[rows[is_better]], distance[rows[is_better]] = i, exact[is_better]
            n_evaluated[rows] += 1
        return NearestCentroids(cluster, distance, n_evaluated)


def squared_distances(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return exact integer squared distances to a single point, or row-wise to ``others``."""
    differences = vectors - others
    return np.einsum("nd,nd->n", differences, differences)
