from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose

from lurelens.limits import BLOCK_VECTORS
from lurelens.operators.kmeans import KMeans, compute_elbow_curve, cluster_by_kmeans
from lurelens.operators.points import deduplicate_vectors
from lurelens.operators.projection import Projection
from lurelens.operators.scoring import assign_nearest_centroid
from lurelens.sources.tables import create_local_df
from tests import brute_force
from tests.support import to_sorted_pandas, collect_sorted_tuples, make_vectors_df


def make_edge_case_clusters() -> tuple[np.ndarray, np.ndarray]:
    """Generate overlapping blobs, noise, a singleton cluster and two clusters of the same duplicated vector."""
    rng = np.random.default_rng(2)
    labels = np.concatenate(
        [rng.choice([-1, 0, 0, 0, 1, 2, 3, 4], size=150), [7], [8] * 5, [9] * 4]
    )
    matrix = (
        rng.normal(size=(len(labels), 6)) * (rng.random((len(labels), 6)) < 0.7)
        + (labels % 3)[:, None]
    )
    matrix[labels >= 8] = [40.1, 0.3, 0, 0, -7.7, 0]
    return matrix, labels


def test_kmeans_converges_to_nearest_centroid_assignments(spark):
    matrix = np.random.default_rng(4).normal(size=(300, 4)) + 3 * np.eye(4).repeat(
        75, axis=0
    )
    clustered = to_sorted_pandas(cluster_by_kmeans(make_vectors_df(spark, matrix), 4))
    distances = brute_force.euclidean_distances(
        matrix, pd.DataFrame(matrix).groupby(clustered.cluster_id).mean()
    )
    assert (
        distances.shape[1] == 5
        and (distances.argmin(axis=1) == clustered.cluster_id).mean() >= 0.99
    )
    assert_allclose(clustered.distance, distances[np.arange(300), clustered.cluster_id])


def test_kmeans_finds_small_outlier_cluster(spark):
    rng = np.random.default_rng(6)
    matrix = rng.normal(size=(2003, 4)) + np.diag([4, 4, 4, 300]).repeat(
        [700, 700, 600, 3], axis=0
    )
    fits = KMeans(deduplicate_vectors(make_vectors_df(spark, matrix), 4)).fit([2, 4])
    for k, fit in zip([2, 4], fits):
        distances = brute_force.euclidean_distances(fit.centres, matrix).min(axis=0)
        assert_allclose(fit.inertia, (distances**2).sum(), rtol=1e-4)
        assert fit.inertia < 1.01 * min(
            brute_force.kmeans_inertia(matrix, k, seed) for seed in range(10)
        )


@pytest.mark.parametrize("distinct", [1, 5])
def test_kmeans_assigns_one_cluster_per_vector_with_at_most_k_distinct_vectors(
    spark, distinct
):
    vectors = make_vectors_df(
        spark, np.diag([1e4, 1e2, 1, 0.01, 0.02])[:distinct].repeat(20, axis=0)
    )
    clustered = to_sorted_pandas(cluster_by_kmeans(vectors, 5))
    assert (
        clustered.cluster_id.nunique() == distinct and clustered.distance.max() < 1e-9
    )
    assert collect_sorted_tuples(
        compute_elbow_curve(vectors, 5, ks=[5, 6]), "k", "inertia"
    ) == [(5, 0), (6, 0)]


def test_projection_onto_zero_variance_axis_is_zero(spark):
    vectors = make_vectors_df(spark, np.array([[1, -2, 5], [2, -4, 5], [3, -6, 5]]))
    projected = to_sorted_pandas(
        Projection.fit(vectors, 3, 3, by_direction=False).transform(vectors)
    )
    assert_allclose(projected.x, np.sqrt(5) * np.array([1, 0, -1]), atol=1e-12)
    assert (projected[["y", "z"]] == 0).all(axis=None)


def test_nearest_centroid_breaks_ties_by_lowest_cluster_id(any_session):
    schema = "fingerprint string, cluster_id bigint, x double, y double"
    train_df = create_local_df(
        any_session,
        [("a", 7, -1, 0), ("b", 3, 0, 0), ("c", 3, 2, 0), ("d", -1, 0, 0)],
        schema,
    )
    new_df = create_local_df(
        any_session,
        [("e", None, 0, 0), ("f", None, -1, 0.5), ("g", None, 9, 0)],
        schema,
    )
    columns = ("fingerprint", "nearest_cluster", "distance", "cluster_id")
    assert collect_sorted_tuples(
        assign_nearest_centroid(train_df, new_df), *columns
    ) == [("e", 3, 1, 3), ("f", 7, 0.5, 7), ("g", 3, 8, -1)]
    without_centroids = assign_nearest_centroid(
        train_df.where("cluster_id = -1"), new_df
    )
    assert (
        collect_sorted_tuples(without_centroids, *columns[1:]) == [(None, None, -1)] * 3
    )
