from __future__ import annotations

import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from lurelens.limits import MAX_CELLS
from lurelens.operators.cells import CellGeometry, CellIndex
from lurelens.operators.metrics import EUCLIDEAN
from lurelens.operators.points import deduplicate_vectors
from lurelens.operators.scoring import ExemplarIndex, build_neighbour_graph
from tests import brute_force
from tests.support import to_sorted_pandas, assert_same_rows, make_vectors_df


def generate_blobs(count: int, seed: int) -> np.ndarray:
    """Generate points around eight centres, rounded to create duplicates, plus two zero vectors."""
    centres = np.random.default_rng(0).normal(size=(8, 5))
    rng = np.random.default_rng(seed)
    points = centres[rng.integers(8, size=count - 2)] + rng.normal(
        scale=0.07, size=(count - 2, 5)
    )
    return rng.permutation(np.vstack([points.round(1), np.zeros((2, 5))]))


def test_nearest_search_is_exact_and_breaks_ties_by_earliest_exemplar(any_session):
    train_vectors = generate_blobs(300, 1)
    query_vectors = np.vstack(
        [generate_blobs(150, 2), np.random.default_rng(3).normal(size=(50, 5))]
    )
    index = ExemplarIndex(make_vectors_df(any_session, train_vectors, range(300)), 5)
    matches = to_sorted_pandas(
        index.nearest(make_vectors_df(any_session, query_vectors)).drop("fingerprint")
    )
    distances = brute_force.cosine_distances(query_vectors, train_vectors)
    assert_array_equal(matches.cluster_id, distances.argmin(axis=1))
    assert_allclose(matches.distance, distances.min(axis=1))


def test_neighbour_graph_is_exact_when_k_exceeds_cell_size(any_session):
    matrix = generate_blobs(120, 4)
    graph = to_sorted_pandas(
        build_neighbour_graph(make_vectors_df(any_session, matrix), 5, neighbours=50)
    )
    distances = brute_force.cosine_distances(matrix, matrix) + np.diag(
        np.full(120, np.inf)
    )
    assert_allclose(
        graph.distance.to_numpy().reshape(120, 50), np.sort(distances, axis=1)[:, :50]
    )


def test_cosine_lower_bounds_hold_and_prune_most_cells(spark):
    matrix = generate_blobs(400, 5)
    index = CellIndex(deduplicate_vectors(make_vectors_df(spark, matrix), 5), cells=16)
    members = to_sorted_pandas(index.members)
    distances = brute_force.cosine_distances(
        matrix, matrix[members.client_ip.astype(int)]
    )
    bounds = CellGeometry(*index.geometry.value).lower_bounds(
        brute_force.normalize_rows(matrix)
    )
    assert (bounds[:, members.cell] <= distances).all()
    assert (bounds > np.sort(distances, axis=1)[:, [5]]).mean() > 0.75


@pytest.mark.parametrize("scale", [1e-3, 1, 1e6])
def test_euclidean_lower_bounds_hold_and_prune_most_cells(scale):
    matrix = scale * generate_blobs(400, 5)
    pivots = matrix[[0, *range(0, 400, 25)]]
    distances = brute_force.euclidean_distances(matrix, matrix)
    similarity = EUCLIDEAN.pivot_similarity(matrix, pivots)
    cells = similarity.argmax(axis=1)
    radii = np.zeros(len(pivots))
    np.maximum.at(radii, cells, EUCLIDEAN.extent(similarity.max(axis=1)))
    bounds = EUCLIDEAN.lower_bounds(matrix, pivots, radii)
    assert (bounds[:, cells] <= distances).all()
    assert (bounds > np.sort(distances, axis=1)[:, [5]]).mean() > 0.75


def test_approximate_search_is_deterministic(spark):
    vectors = make_vectors_df(spark, generate_blobs(400, 6))
    repartitioned_graph = build_neighbour_graph(
        vectors.repartition(5), 5, approximate=True
    )
    assert_same_rows(
        build_neighbour_graph(vectors, 5, approximate=True), repartitioned_graph
    )


def test_empty_index_returns_no_matches(spark):
    empty_exemplars = make_vectors_df(spark, np.zeros((0, 5)), [])
    queries = make_vectors_df(spark, generate_blobs(5, 7))
    assert ExemplarIndex(empty_exemplars, 5).nearest(queries).isEmpty()
    assert (
        ExemplarIndex(empty_exemplars, 5, approximate=True).nearest(queries).isEmpty()
    )


def test_oversized_cells_are_split_and_search_stays_exact(tight):
    train_vectors, query_vectors = (
        np.random.default_rng(seed).normal(size=(count, 3))
        for seed, count in ((8, 1500), (9, 200))
    )
    saved_index = ExemplarIndex(
        make_vectors_df(tight, train_vectors, range(1500)), 3
    ).for_saving()
    cell_sizes = to_sorted_pandas(
        saved_index.tables["members"].groupBy("cell").count()
    )["count"]
    assert (
        len(cell_sizes) > 5 * MAX_CELLS.of(saved_index.tables["points"])
        and cell_sizes.max() <= 80
    )
    restored_index = ExemplarIndex(
        make_vectors_df(tight, train_vectors[:0], []), 3, saved=saved_index
    )
    matches = to_sorted_pandas(
        restored_index.nearest(make_vectors_df(tight, query_vectors)).drop(
            "fingerprint"
        )
    )
    assert_array_equal(
        matches.cluster_id,
        brute_force.cosine_distances(query_vectors, train_vectors).argmin(axis=1),
    )


def test_approximate_search_maintains_recall_when_a_hard_query_is_heavily_duplicated(
    spark,
):
    train_vectors, query_vectors = (
        np.random.default_rng(seed).normal(size=(1500, 12)) for seed in (10, 11)
    )
    index = ExemplarIndex(
        make_vectors_df(spark, train_vectors, range(1500)), 12, approximate=True
    )

    def matches_brute_force(vectors: np.ndarray) -> np.ndarray:
        matches = to_sorted_pandas(
            index.nearest(make_vectors_df(spark, vectors)).drop("fingerprint")
        )
        return matches.cluster_id.to_numpy() == brute_force.cosine_distances(
            vectors, train_vectors
        ).argmin(axis=1)

    missed = query_vectors[~matches_brute_force(query_vectors)]
    assert (
        len(missed)
        and matches_brute_force(
            np.vstack([query_vectors, missed[:1].repeat(375, axis=0)])
        ).mean()
        >= 0.95
    )
