"""Test that density clustering is exact regardless of how the work is partitioned into cells, shards and bands."""

from __future__ import annotations

import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from lurelens.limits import TASK_ROWS
from lurelens.operators.density import (
    DensityParams,
    cluster_points,
    cluster_by_density,
    with_clusters,
)
from lurelens.operators.graphs import (
    EDGE_SCHEMA,
    connected_components,
    minimum_spanning_forest,
)
from lurelens.operators.metrics import EUCLIDEAN
from lurelens.operators.points import deduplicate_vectors
from lurelens.sources.scratch import materialize
from lurelens.sources.tables import create_local_df
from tests import brute_force
from tests.support import to_sorted_pandas, make_vectors_df


def make_edge_case_points() -> np.ndarray:
    """Generate lattice points with many tied distances, loose blobs, zero vectors and a heavily duplicated vector."""
    rng = np.random.default_rng(5)
    blobs = rng.normal(size=(12, 4)).repeat(10, axis=0) + rng.normal(
        scale=0.15, size=(120, 4)
    )
    parts = [
        rng.integers(-1, 3, size=(130, 4)),
        blobs,
        np.zeros((4, 4)),
        np.tile([3, 1, 0, 0], (120, 1)),
    ]
    return rng.permutation(np.vstack(parts))


def test_cosine_clusters_match_reference_hdbscan(any_session):
    matrix = make_edge_case_points()
    param_grid = [
        DensityParams(2, 1),
        DensityParams(3, 1),
        DensityParams(4, None),
        DensityParams(15, 4),
    ]
    param_grid.append(DensityParams(5, len(matrix)))
    vectors = make_vectors_df(any_session, matrix)
    points = deduplicate_vectors(vectors, 4)
    assignments = materialize(cluster_points(points, param_grid))
    distances = brute_force.cosine_distances(matrix, matrix)
    for setting_no, params in enumerate(param_grid, 1):
        labels, persistence = brute_force.hdbscan(
            distances, params.min_cluster_size, params.neighbour_number
        )
        clustered = to_sorted_pandas(
            with_clusters(
                vectors, points, assignments.where(f"setting_no = {setting_no}")
            )
        )
        assert_array_equal(clustered.cluster_id, labels)
        assert_allclose(clustered.persistence, persistence, rtol=1e-6)


def test_euclidean_clusters_match_reference_hdbscan(any_session):
    matrix = make_edge_case_points()
    labels, persistence = brute_force.hdbscan(
        brute_force.euclidean_distances(matrix, matrix).round(9), 4, 3
    )
    clustered = to_sorted_pandas(
        cluster_by_density(
            make_vectors_df(any_session, matrix), 4, DensityParams(4, 3), EUCLIDEAN
        )
    )
    assert labels.max() > 5
    assert_array_equal(clustered.cluster_id, labels)
    assert_allclose(clustered.persistence, persistence, rtol=1e-6)


def test_rejects_min_cluster_size_of_one(spark):
    with pytest.raises(ValueError, match="min_cluster_size"):
        cluster_by_density(make_vectors_df(spark, np.eye(2)), 2, DensityParams(1, 1))


def test_connected_components_of_long_chain_star_and_self_loop(tight):
    chain = [(0, n, n + 1) for n in range(400)]
    star = [(0, 1000, 1001 + n) for n in range(300)]
    edges = create_local_df(
        tight,
        [*chain, *star, (0, 5000, 5000), (1, 0, 1000)],
        "graph int, src bigint, dst bigint",
    )
    components = (
        to_sorted_pandas(connected_components(edges))
        .groupby(["graph", "component"])
        .vertex
    )
    assert sorted(zip(components.min(), components.size())) == [
        (0, 2),
        (0, 401),
        (1000, 301),
        (5000, 1),
    ]


def test_spanning_forest_with_many_equal_weights(tight):
    tight.conf.set(TASK_ROWS.setting, 40)
    weights = np.random.default_rng(1).integers(1, 30, size=(60, 60)).astype(float)
    weights = np.minimum(weights, weights.T)
    edges = create_local_df(
        tight,
        [(0, *endpoints, weights[endpoints]) for endpoints in np.ndindex(60, 60)],
        EDGE_SCHEMA,
    )
    forest = materialize(minimum_spanning_forest(edges))
    assert sorted(to_sorted_pandas(forest).weight) == [
        weight for weight, _, _ in brute_force.minimum_spanning_tree(weights)
    ]
    assert to_sorted_pandas(connected_components(forest)).groupby(
        "component"
    ).size().tolist() == [60]
