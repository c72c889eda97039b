"""Vector distance metrics, with the lower bounds used to prune cells during a search.

A Voronoi cell holds the points that are nearest to its pivot. The triangle inequality and the bisecting hyperplane
between two pivots both bound the distance from a query to any point in a cell (Lu, Shen, Chen and Ooi, "Efficient
processing of k nearest neighbor joins using MapReduce", 2012).
"""

from __future__ import annotations

from abc import ABC, abstractmethod

import numpy as np
import pyarrow as pa

from lurelens.operators import blocks

# Keeps the bounds conservative under floating-point error.
_TOLERANCE = 1e-6


def similarity_to_distance(similarity: np.ndarray) -> np.ndarray:
    """Convert similarities to distances, rounded to 9 decimal places so that equal vectors tie exactly."""
    distance = 1 - similarity
    return np.maximum(distance, 0, out=distance).round(9, out=distance)


class Metric(ABC):
    """A distance metric over matrices built by ``place``. Similarity is 1 minus the unrounded distance."""

    @abstractmethod
    def place(
        self, vectors: pa.Array | pa.ChunkedArray, columns: int | np.ndarray
    ) -> np.ndarray:
        """Convert vectors to matrix rows, comparable with any vector within ``columns`` (a width or index array)."""

    @abstractmethod
    def similarity(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the pairwise similarities between the rows of ``left`` and ``right``."""

    @abstractmethod
    def centres(self, sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Compute each group's centroid, used as its pivot, from its vector sum and row count."""

    @abstractmethod
    def extent(self, similarity: np.ndarray) -> np.ndarray:
        """Convert similarity to the distance used for cell radii, which satisfies the triangle inequality."""

    @abstractmethod
    def lower_bounds(
        self, points: np.ndarray, pivots: np.ndarray, radii: np.ndarray
    ) -> np.ndarray:
        """Return a lower bound on the distance from each point to any member of each cell."""

    def distances(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return similarity_to_distance(self.similarity(left, right))

    def pivot_similarity(self, points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
        """Return point-to-pivot similarities, rounded so that cell assignment does not depend on batching."""
        return self.similarity(points, pivots).round(12)

    def _between_pivots(self, similarity: np.ndarray, pivots: np.ndarray) -> np.ndarray:
        """Return the similarity of each row's nearest pivot to all pivots."""
        nearest_pivots, inverse_indices = np.unique(
            similarity.argmax(axis=1), return_inverse=True
        )
        return self.pivot_similarity(pivots[nearest_pivots], pivots)[inverse_indices]


class Cosine(Metric):
    """Cosine distance. The distance to an all-zero vector is 1."""

    def place(
        self, vectors: pa.Array | pa.ChunkedArray, columns: int | np.ndarray
    ) -> np.ndarray:
        return blocks.to_normalized_matrix(vectors, columns)

    def similarity(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left @ right.T

    def centres(self, sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return blocks.normalize_rows(sums)

    def extent(self, similarity: np.ndarray) -> np.ndarray:
        return np.arccos(np.clip(similarity, -1, 1))

    def lower_bounds(
        self, points: np.ndarray, pivots: np.ndarray, radii: np.ndarray
    ) -> np.ndarray:
        """Return the tighter of the hyperplane and cell-radius bounds.

        The angles are compared by their cosines, so each point-cell pair needs only square roots.
        """
        similarity = np.clip(self.pivot_similarity(points, pivots), -1, 1)
        pivot_gap = np.sqrt(
            np.maximum(2 - 2 * self._between_pivots(similarity, pivots), 0)
        )
        margin = similarity.max(axis=1, keepdims=True) - similarity
        sin_to_plane = np.clip(
            (margin - 1e-9) / (pivot_gap + 1e-5) - 4 * _TOLERANCE, 0, 1
        )
        cell_angle = np.minimum(radii + 4 * _TOLERANCE, np.pi)
        clipped_cos = np.minimum(similarity, np.cos(cell_angle), out=similarity)
        cos_to_boundary = clipped_cos * np.cos(cell_angle) + np.sqrt(
            1 - clipped_cos * clipped_cos
        ) * np.sin(cell_angle)
        return (
            1
            - 1e-9
            - np.minimum(np.sqrt(1 - sin_to_plane * sin_to_plane), cos_to_boundary)
        )


class Euclidean(Metric):
    """Euclidean distance, suitable for scaled counters and coordinates."""

    def place(
        self, vectors: pa.Array | pa.ChunkedArray, columns: int | np.ndarray
    ) -> np.ndarray:
        """Convert vectors to a matrix, appending a column with the L2 norm of the components outside ``columns``."""
        rows, indices, values = blocks.to_coo(vectors)
        is_excluded = (
            ~np.isin(indices, columns)
            if isinstance(columns, np.ndarray)
            else indices >= columns
        )
        residual_norms = np.sqrt(
            np.bincount(rows, is_excluded * values * values, len(vectors))
        )
        return np.column_stack([blocks.to_matrix(vectors, columns), residual_norms])

    def similarity(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        centre = right.mean(axis=0)
        left_delta = left - centre
        right_delta = right - centre
        sq_norm_sums = np.add.outer(
            (left_delta * left_delta).sum(axis=1),
            (right_delta * right_delta).sum(axis=1),
        )
        sq_distances = sq_norm_sums - 2 * left_delta @ right_delta.T
        # The dot-product form loses precision for pairs much closer to each other than to the centre.
        is_close = sq_distances < 1e-3 * sq_norm_sums
        for row in np.flatnonzero(is_close.any(axis=1)):
            sq_distances[row, is_close[row]] = (
                (right[is_close[row]] - left[row]) ** 2
            ).sum(axis=1)
        return 1 - np.sqrt(sq_distances, out=sq_distances)

    def centres(self, sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return sums / counts[:, None]

    def extent(self, similarity: np.ndarray) -> np.ndarray:
        return 1 - similarity

    def lower_bounds(
        self, points: np.ndarray, pivots: np.ndarray, radii: np.ndarray
    ) -> np.ndarray:
        similarity = self.pivot_similarity(points, pivots)
        distances = 1 - similarity
        pivot_gap = 1 - self._between_pivots(similarity, pivots)
        tolerance = _TOLERANCE * (1 + distances + radii)
        margin = (
            distances**2
            - distances.min(axis=1, keepdims=True) ** 2
            - tolerance * (distances + radii)
        )
        return (
            np.maximum(
                np.maximum(margin / (2 * pivot_gap + tolerance), distances - radii)
                - tolerance,
                0,
            )
            - 1e-9
        )


COSINE, EUCLIDEAN = Cosine(), Euclidean()
