"""Principal component analysis (PCA) of window vectors, with optional L2 normalisation."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurelens.operators import blocks

AXES = ("x", "y", "z")

# Variance up to this fraction of the mean squared norm is treated as rounding error.
_VARIANCE_EPSILON = 1e-13


def _second_moments(vectors: DataFrame, width: int, by_direction: bool) -> np.ndarray:
    """Sum the outer products of all vectors, appending a 1 to each so the result also holds the sums and count."""

    def sum_outer_products(batch: pa.RecordBatch) -> np.ndarray:
        augmented = np.column_stack(
            [
                blocks.to_matrix(batch["vector"], width, by_direction),
                np.ones(len(batch)),
            ]
        )
        return np.triu(augmented.T @ augmented)

    moments = blocks.sum_matrices(
        vectors.select("vector"), sum_outer_products, (width + 1, width + 1)
    )
    return moments + np.triu(moments, 1).T


@dataclass(frozen=True)
class Projection:
    """A fitted PCA model: the mean and the principal axes, one per column.

    If ``by_direction`` is set, vectors are L2-normalised first.
    """

    mean: np.ndarray
    axes: np.ndarray
    by_direction: bool

    @classmethod
    def fit(
        cls, vectors: DataFrame, width: int, num_components: int, by_direction: bool
    ) -> Projection:
        """Fit the model in one pass over the vectors.

        Each axis is signed so that its largest-magnitude entry is positive. Axes with no variance are all zeros.
        """
        moments = _second_moments(vectors, width, by_direction)
        moments /= max(moments[-1, -1], 1)
        mean = moments[-1, :-1]
        second_moments = moments[:-1, :-1]
        variances, eigenvectors = np.linalg.eigh(second_moments - np.outer(mean, mean))
        axes = np.zeros((width, num_components))
        for axis, variance, eigenvector in zip(
            axes.T, variances[::-1], eigenvectors.T[::-1]
        ):
            if variance > _VARIANCE_EPSILON * np.trace(second_moments):
                axis[:] = eigenvector * np.sign(
                    eigenvector[np.abs(eigenvector).round(12).argmax()]
                )
        return cls(mean, axes, by_direction)

    def transform(self, vectors: DataFrame) -> DataFrame:
        """Add the projected coordinates ``x``, ``y`` and, in three dimensions, ``z``."""
        axes = self.axes
        projected_mean = self.mean @ self.axes
        by_direction = self.by_direction

        @F.arrow_udf("array<double>")
        def project(column: pa.Array) -> pa.Array:
            # Sum entry by entry so that equal vectors get identical coordinates regardless of batching.
            row_indices, col_indices, values = blocks.to_coo(column, unit=by_direction)
            coordinates = [
                np.bincount(row_indices, values * axis[col_indices], len(column))
                for axis in axes.T
            ]
            return blocks.to_lists(np.column_stack(coordinates) - projected_mean)

        return with_axes(
            vectors.withColumn("position", project("vector")), axes.shape[1]
        )


def with_axes(df: DataFrame, num_components: int) -> DataFrame:
    """Unpack the ``position`` array into named coordinate columns."""
    axis_exprs = [
        f"position[{index}] AS {axis}"
        for index, axis in enumerate(AXES[:num_components])
    ]
    return df.selectExpr("*", *axis_exprs).drop("position")
