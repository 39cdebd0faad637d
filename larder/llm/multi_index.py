"""Codebooks and cell traversal for an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a unit vector is quantised with its own codebook, and a cell is a pair of centroids.
The squared distance to a cell is the sum of the squared distances to its two centroids, so a heap
can enumerate cells nearest first without scanning all of them.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np

_LLOYD_STEPS = 20


def _normalise_and_split(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True), 2, axis=1
    )


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which doesn't affect ranking."""
    return np.square(centroids).sum(axis=1) - 2 * points @ centroids.T


def _fit_k_means(points: np.ndarray, max_centroids: int) -> np.ndarray:
    """Fit k-means on deduplicated points, so that a frequent vector doesn't bias the centroids."""
    points = np.unique(points, axis=0)
    centroids = points[
        np.random.default_rng(0).permutation(len(points))[:max_centroids]
    ]
    for _ in range(_LLOYD_STEPS):
        labels = _distances(points, centroids).argmin(axis=1)
        sums = np.zeros_like(centroids)
        cluster_sizes = np.bincount(labels, minlength=len(centroids))
        np.add.at(sums, labels, points)
        np.divide(
            sums,
            cluster_sizes[:, None],
            out=centroids,
            where=cluster_sizes[:, None] > 0,
        )
    return centroids


@dataclass(frozen=True)
class Codebooks:
    """Centroids for the two vector halves. Cell ``i * len(second) + j`` pairs centroids i and j."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, max_centroids: int) -> "Codebooks":
        """Fit up to ``max_centroids`` centroids for each vector half."""
        return cls(
            *(
                _fit_k_means(subvectors, max_centroids)
                for subvectors in _normalise_and_split(sample)
            )
        )

    @property
    def cells(self) -> int:
        """The number of cells."""
        return len(self.first) * len(self.second)

    def _to_centroids(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        return map(_distances, _normalise_and_split(vectors), (self.first, self.second))

    def cell_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the nearest cell for each vector."""
        first_dists, second_dists = self._to_centroids(vectors)
        return first_dists.argmin(axis=1) * len(self.second) + second_dists.argmin(
            axis=1
        )

    def distances(self, vectors: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return the summed distance from each vector to each cell, as ranked by ``traverse``."""
        first_dists, second_dists = self._to_centroids(vectors)
        rows, columns = np.divmod(cells, len(self.second))
        return first_dists[:, rows] + second_dists[:, columns]

    def traverse(self, vector: np.ndarray) -> Iterator[int]:
        """Yield all cells by ascending summed distance, using the multi-sequence algorithm."""
        first_dists, second_dists = (
            distances[0] for distances in self._to_centroids(vector[None])
        )
        rows = np.argsort(first_dists, kind="stable")
        columns = np.argsort(second_dists, kind="stable")
        row_dists = first_dists[rows].tolist()
        column_dists = second_dists[columns].tolist()
        row_offsets = (rows * len(column_dists)).tolist()
        column_offsets = columns.tolist()
        heap = [(row_dists[0] + column_dists[0], 0, 0)]
        while heap:
            _, row, column = heappop(heap)
            yield row_offsets[row] + column_offsets[column]
            if column == 0 and row + 1 < len(row_dists):
                heappush(heap, (row_dists[row + 1] + column_dists[0], row + 1, 0))
            if column + 1 < len(column_dists):
                heappush(
                    heap, (row_dists[row] + column_dists[column + 1], row, column + 1)
                )
