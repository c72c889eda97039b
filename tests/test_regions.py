"""Searches and spanning trees shuffle each vector once per region, regardless of how many cells it probes."""

from __future__ import annotations

import numpy as np
import pytest
from numpy.testing import assert_array_equal
from pyspark.sql import functions as F

from lurelens.limits import BLOCK_VECTORS, BROADCAST_NUMBERS
from lurelens.operators import blocks
from lurelens.operators.scoring import ExemplarIndex
from tests import brute_force
from tests.support import to_sorted_pandas, make_vectors_df

# At this dimensionality, distance bounds prune almost no cells for random points.
VECTOR_DIMENSIONS = 16


@pytest.fixture
def session(spark):
    session = spark.newSession()
    session.conf.set(BLOCK_VECTORS.setting, 60)
    session.conf.set(BROADCAST_NUMBERS.setting, 1)
    return session


@pytest.fixture
def shuffled(monkeypatch) -> list[tuple[int, int]]:
    """Record the number of replicated query rows and output rows for each call to `meet_in_cells`."""
    counts, original_join = [], blocks.meet_in_cells

    def join_spy(queries, *args, **kwargs):
        results = original_join(queries, *args, **kwargs)
        counts.append((queries.agg(F.sum(F.size("cells"))).first()[0], results.count()))
        return results

    monkeypatch.setattr(blocks, "meet_in_cells", join_spy)
    return counts


def generate_gaussian_vectors(count: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).normal(size=(count, VECTOR_DIMENSIONS))


def test_queries_are_not_replicated_per_cell(session, shuffled):
    train_vectors = generate_gaussian_vectors(600, 1)
    query_vectors = generate_gaussian_vectors(200, 2)
    index = ExemplarIndex(
        make_vectors_df(session, train_vectors, range(600)), VECTOR_DIMENSIONS
    )
    matches = to_sorted_pandas(
        index.nearest(make_vectors_df(session, query_vectors)).drop("fingerprint")
    )
    assert_array_equal(
        matches.cluster_id,
        brute_force.cosine_distances(query_vectors, train_vectors).argmin(axis=1),
    )
    assert np.max(shuffled) <= 3 * 200
