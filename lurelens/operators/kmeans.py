"""Euclidean k-means on deduplicated, weighted vectors.

A single initialisation often misses the few outlier windows that dominate the cost, and MLlib would rescan the data
for every initialisation and every k. Here they all share each full pass over the points: first for k-means++
seeding, then for Lloyd's iterations, where successive halving periodically drops the worse half of each k's candidates.
"""

from __future__ import annotations

import itertools
import math
import warnings
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurelens.functions.vectors import squared_distance, hash_to_uniform
from lurelens.operators import blocks
from lurelens.operators.centroids import mean_vectors
from lurelens.operators.lookup import look_up
from lurelens.operators.points import Points, deduplicate_vectors
from lurelens.operators.splits import DEFAULT_SEED
from lurelens.sources.scratch import materialize
from lurelens.sources.tables import create_local_df

_NUM_INITS = 8
_PASSES_PER_HALVING = 2
_MAX_ITERATIONS = 300

# A fit has converged when the sum of squared centre shifts is below this fraction of the mean squared distance.
_TOLERANCE = 1e-5


class FitState(NamedTuple):
    centres: np.ndarray
    inertia: float = math.inf
    settled: bool = False


def _find_nearest_centres(matrix: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres * centres).sum(axis=1) - matrix @ (2 * centres.T)).argmin(axis=1)


def _compute_cluster_stats(
    matrix: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Return one row per centre: its points' weighted sum, total weight and weighted sum of squared norms."""
    membership = (
        _find_nearest_centres(matrix, centres) == np.arange(len(centres))[:, None]
    ) * weights
    return np.column_stack(
        [
            membership @ matrix,
            membership.sum(axis=1),
            membership @ np.einsum("ij,ij->i", matrix, matrix),
        ]
    )


def _aggregate_cluster_stats(
    points: Points, models: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Aggregate ``_compute_cluster_stats`` over all points for several sets of centres in one pass."""
    width = points.width
    end_offsets = np.cumsum([len(centres) for centres in models])

    def compute_batch_stats(batch: pa.RecordBatch) -> np.ndarray:
        matrix = blocks.to_matrix(batch["vector"], width)
        weights = batch["copies"].to_numpy().astype(float)
        return np.vstack(
            [_compute_cluster_stats(matrix, weights, centres) for centres in models]
        )

    stats = blocks.sum_matrices(
        points.rows.select("vector", "copies"),
        compute_batch_stats,
        (end_offsets[-1], width + 2),
    )
    return np.split(stats, end_offsets[:-1])


def _sample_next_centres(
    points: Points, models: Sequence[np.ndarray], seed: int
) -> list[np.ndarray]:
    """Add one centre to each model, sampled in proportion to ``copies`` times squared distance (k-means++).

    A model is unchanged if every point coincides with a centre. Weighted sampling uses exponential random keys, so it
    needs only one pass and one small aggregation.
    """
    width = points.width

    def sample_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in blocks.iter_chunks(batches, width):
            matrix = blocks.to_matrix(batch["vector"], width)
            exp_draws = -np.log(blocks.from_lists(batch["draws"]))
            for model_idx, centres in enumerate(models):
                residuals = (
                    matrix - centres[_find_nearest_centres(matrix, centres)]
                    if len(centres)
                    else np.ones((len(matrix), 1))
                )
                priorities = (
                    batch["copies"].to_numpy()
                    * np.einsum("ij,ij->i", residuals, residuals)
                    / (exp_draws[:, model_idx] + 1e-300)
                )
                best_idx = priorities.argmax()
                yield pa.record_batch(
                    {
                        "model": [model_idx],
                        "speed": [priorities[best_idx]],
                        "point": [matrix[best_idx]],
                    }
                )

    uniform_draws = F.array(
        *(
            hash_to_uniform("fingerprint", seed * len(models) + model_idx)
            for model_idx in range(len(models))
        )
    )
    points_with_draws = points.rows.select(
        "vector", "copies", uniform_draws.alias("draws")
    )
    candidates = points_with_draws.mapInArrow(
        sample_candidates, "model bigint, speed double, point array<double>"
    ).filter("speed > 0")
    sampled = dict(
        candidates.groupBy("model").agg(F.max_by("point", "speed")).collect()
    )
    return [
        np.vstack([centres, sampled[model_idx]]) if model_idx in sampled else centres
        for model_idx, centres in enumerate(models)
    ]


def _update_centres(centres: np.ndarray, tally: np.ndarray) -> FitState:
    """Move each centre to its cluster's mean and drop empty clusters."""
    non_empty = tally[:, -2] > 0
    sums = tally[non_empty, :-2]
    weights = tally[non_empty, -2]
    sum_squares = tally[non_empty, -1]
    new_centres = sums / weights[:, None]
    inertia = max(sum_squares.sum() - (sums * new_centres).sum(), 0.0)
    shift = ((new_centres - centres[non_empty]) ** 2).sum()
    return FitState(
        new_centres,
        inertia,
        non_empty.all() and shift <= _TOLERANCE * inertia / weights.sum() + 1e-20,
    )


class KMeans:
    """K-means estimator for a non-empty set of points."""

    def __init__(self, points: Points, seed: int = DEFAULT_SEED):
        self._points = points
        self._seeds = itertools.count(seed * _MAX_ITERATIONS)

    def totals(self) -> tuple[int, float]:
        """Return the number of windows and their sum of squared distances from the mean."""
        origin = np.zeros((1, self._points.width))
        (stats,) = _aggregate_cluster_stats(self._points, [origin])
        return int(stats[0, -2]), (
            _update_centres(origin, stats).inertia if self._points.count > 1 else 0.0
        )

    def _iterate(self, fits: Sequence[FitState]) -> list[FitState]:
        """Run one Lloyd iteration for each fit, resampling the centres of empty clusters."""
        models = [fit.centres for fit in fits]
        fits = list(
            map(_update_centres, models, _aggregate_cluster_stats(self._points, models))
        )
        for _ in range(
            max(len(model) - len(fit.centres) for model, fit in zip(models, fits))
        ):
            resampled = _sample_next_centres(
                self._points, [fit.centres for fit in fits], next(self._seeds)
            )
            fits = [
                fit._replace(centres=centres[: len(model)])
                for fit, centres, model in zip(fits, resampled, models)
            ]
        return fits

    def fit(self, ks: Sequence[int]) -> list[FitState]:
        """Return the centres and inertia for each k. Fewer than k centres means fewer than k distinct points."""
        inits = [np.zeros((0, self._points.width))] * _NUM_INITS
        for _ in range(max(ks)):
            inits = _sample_next_centres(self._points, inits, next(self._seeds))
        fits_by_k = {
            k: [FitState(centres[:k]) for centres in inits]
            for k in ks
            if k < self._points.count
        }
        for iteration in range(1, _MAX_ITERATIONS + 1):
            active = [
                (k, idx)
                for k, fits in fits_by_k.items()
                for idx, fit in enumerate(fits)
                if not fit.settled
            ]
            if not active:
                break
            for (k, idx), fit in zip(
                active, self._iterate([fits_by_k[k][idx] for k, idx in active])
            ):
                fits_by_k[k][idx] = fit
            for fits in fits_by_k.values():
                fits.sort(key=lambda fit: np.float32(fit.inertia))
                if iteration % _PASSES_PER_HALVING == 0:
                    del fits[(len(fits) + 1) // 2 :]
        if unconverged := [k for k, fits in fits_by_k.items() if not fits[0].settled]:
            warnings.warn(
                f"k-means has not converged in {_MAX_ITERATIONS} passes for k in {unconverged}",
                stacklevel=2,
            )
        return [
            fits_by_k[k][0] if k in fits_by_k else FitState(inits[0][:k], 0.0, True)
            for k in ks
        ]


def cluster_by_kmeans(
    vectors: DataFrame, width: int, k: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add each window's ``cluster_id`` and its ``distance`` to that cluster's centroid."""
    points = deduplicate_vectors(vectors, width)
    centres = (
        KMeans(points, seed).fit([k])[0].centres
        if points.count
        else np.zeros((1, width))
    )

    @F.arrow_udf("bigint")
    def assign_cluster(batch: pa.Array) -> pa.Array:
        return pa.array(_find_nearest_centres(blocks.to_matrix(batch, width), centres))

    clustered = materialize(
        points.rows.withColumn("cluster_id", assign_cluster("vector"))
    )
    centroids = F.broadcast(
        mean_vectors(clustered, ["cluster_id"], width).drop("vector")
    )
    distance = F.sqrt(squared_distance("vector", "centre")).alias("distance")
    assignments = clustered.join(centroids, "cluster_id").select(
        "fingerprint", "cluster_id", distance
    )
    return look_up(vectors, assignments, "fingerprint").select(
        *vectors.columns, "cluster_id", "distance"
    )


def compute_elbow_curve(
    vectors: DataFrame,
    width: int,
    ks: Sequence[int] = range(2, 11),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the within-cluster sum of squares for each k, along with the total sum of squares."""
    points = deduplicate_vectors(vectors, width)
    rows = []
    if points.count:
        kmeans = KMeans(points, seed)
        totals = kmeans.totals()
        rows = [(k, *totals, fit.inertia) for k, fit in zip(ks, kmeans.fit(ks))]
    return create_local_df(
        vectors.sparkSession,
        rows,
        "k int, windows bigint, total_ss double, inertia double",
    )
