from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurelens.llm import permutation_index
from lurelens.llm.permutation_index import (
    IndexConfig,
    InvertedFiles,
    PermutationIndex,
    footrule_distances,
)
from lurelens.sources.tables import create_local_df
from tests.support import collect_sorted_tuples


def vectors(spark: SparkSession, rows) -> DataFrame:
    df = create_local_df(spark, rows, "vec_id bigint, embedding array<float>")
    return df.withColumns(
        {
            name: F.lit("own")
            for name in ("vector", "shard", "block", "rank", "distance")
        }
    )


def test_footrule_distances_match_reference_for_truncated_permutations():
    rng = np.random.default_rng(0)
    query, *others = (rng.permutation(20)[:6] for _ in range(30))

    def get_pivot_ranks(permutation: np.ndarray) -> np.ndarray:
        return np.array([[*permutation, pivot].index(pivot) for pivot in range(20)])

    expected = [
        abs(get_pivot_ranks(query) - get_pivot_ranks(other)).sum() for other in others
    ]
    assert (
        list(footrule_distances(np.array(others), query[None], 20).ravel()) == expected
    )


def test_recall_on_random_vectors_with_many_duplicates(any_session):
    matrix = (
        np.random.default_rng(1)
        .normal(size=(3000, 48))
        .astype(np.float32)
        .astype(float)
    )
    matrix[2000:] = matrix[2000]
    df = vectors(any_session, enumerate(matrix.tolist()))
    index = PermutationIndex.build(df)
    queries = df.where("vec_id % 100 = 0")
    recalls = []
    for query_id, hits in (
        index.search(queries).toPandas().sort_values("rank").groupby("query_id")
    ):
        distances = np.linalg.norm(matrix - matrix[query_id], axis=1)
        distances[query_id] = np.inf
        assert (
            list(hits["rank"]) == list(range(1, 11))
            and hits.distance.is_monotonic_increasing
        )
        assert list(hits.distance) == pytest.approx(distances[hits.vec_id], rel=1e-12)
        recalls.append(
            np.isin(distances.argsort(kind="stable")[:10], hits.vec_id).mean()
        )
    assert len(recalls) == 30 and np.mean(recalls) >= 0.95 and min(recalls[20:]) == 1
    assert index.recall(queries) == pytest.approx(np.mean(recalls))


def test_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [1.0, float("-inf")],
    ]
    valid_rows = [(1, [1.0, 1.0]), (1, [1.0, 1.0]), (3, [1.0, 2.0]), (2, [2.0, 1.0])]
    df = vectors(
        spark, [*valid_rows, (None, [1.0, 1.0]), *enumerate(invalid_vectors, 10)]
    )
    hits_df = PermutationIndex.build(df).search(df.where("NOT vec_id <=> 3"))
    assert collect_sorted_tuples(hits_df) == [
        (1, 1, 2, 1.0),
        (1, 2, 3, 1.0),
        (2, 1, 1, 1.0),
        (2, 2, 1, 1.0),
        (2, 3, 3, 2**0.5),
    ]


def test_searches_only_vectors_of_the_same_dimension(spark):
    rows = [
        (1, [1.0]),
        (2, [3.0]),
        (3, [4.0]),
        (4, [1.0, 1.0]),
        (5, [1.0, 3.0]),
        (6, [1.0, 1.0, 1.0]),
    ]
    hits_df = PermutationIndex.build(vectors(spark, rows)).search(
        vectors(spark, rows), k=1
    )
    assert collect_sorted_tuples(hits_df, "query_id", "vec_id", "distance") == [
        (1, 2, 2),
        (2, 3, 1),
        (3, 2, 1),
        (4, 5, 2),
        (5, 4, 2),
    ]


def test_empty_index_or_queries_return_no_rows(spark):
    empty_df = vectors(spark, [])
    non_empty_df = vectors(spark, [(1, [1.0]), (2, [2.0])])
    assert PermutationIndex.build(empty_df).search(non_empty_df).collect() == []
    assert PermutationIndex.build(non_empty_df).search(empty_df).collect() == []


def test_row_is_a_candidate_once_per_query_probing_any_of_its_inverted_files():
    rng = np.random.default_rng(2)
    inverted_files = InvertedFiles(pivots=30, length=8, postings=3, visits=10)
    rows, queries = (
        [rng.permutation(30)[:length].astype(np.uint16) for _ in range(300)]
        for length in (8, 10)
    )

    def build_postings(
        permutations: list[np.ndarray], prefix_len: int, file_id: int, id_column: str
    ) -> pa.Table:
        ids = [
            i
            for i, permutation in enumerate(permutations)
            if file_id in permutation[:prefix_len]
        ]
        return pa.table(
            {
                "file": [file_id] * len(ids),
                id_column: ids,
                "permutation": [permutations[i].tobytes() for i in ids],
            }
        )

    candidates = pa.concat_tables(
        inverted_files.offers(
            build_postings(queries, 10, file_id, "query_id"),
            build_postings(rows, 3, file_id, "vec_id"),
            300,
        )
        for file_id in range(30)
    )
    expected = [
        (query_id, vec_id)
        for query_id, probed_files in enumerate(map(set, queries))
        for vec_id, permutation in enumerate(rows)
        if query_id != vec_id and not probed_files.isdisjoint(permutation[:3])
    ]
    assert (
        sorted(
            zip(candidates["query_id"].to_pylist(), candidates["vec_id"].to_pylist())
        )
        == expected
    )


def test_postings_are_shuffled_once_without_vectors_regardless_of_query_count(
    spark, monkeypatch
):
    rng = np.random.default_rng(3)
    shuffles = []
    original_by_file = permutation_index._by_file
    matrix = rng.normal(size=(40, 16)).repeat(50, axis=0) + 0.1 * rng.normal(
        size=(2000, 16)
    )
    session = spark.newSession()
    session.conf.set(permutation_index.SHARD_VECTORS.setting, 400)

    def spy_by_file(probes, postings, kernel, schema):
        sizes = original_by_file(
            probes,
            postings,
            lambda *sides: pa.table({"n": [sum(map(len, sides))]}),
            "n bigint",
        )
        shuffles.append((postings.columns, sizes.groupBy().sum().first()[0]))
        return original_by_file(probes, postings, kernel, schema)

    monkeypatch.setattr(permutation_index, "_by_file", spy_by_file)
    df = vectors(session, enumerate(matrix.tolist()))
    index = PermutationIndex.build(df, IndexConfig(pivots=256, length=32, postings=3))
    assert index.recall(df, k=3) >= 0.95
    (columns, num_shuffled_rows), num_probes = shuffles[1], index.spaces[0].files.visits
    assert (
        "vector" not in columns
        and num_probes <= 8
        and num_shuffled_rows == len(matrix) * (3 + num_probes)
    )


def test_falls_back_to_full_scan_when_probed_files_have_too_few_rows(spark):
    df = vectors(spark, [(i, [1.0 + i]) for i in range(60)])
    index = PermutationIndex.build(df, IndexConfig(length=4, postings=1, coverage=0.01))
    hits_df = index.search(df.where("vec_id = 0"), k=40)
    assert collect_sorted_tuples(hits_df, "rank", "vec_id") == [
        (i, i) for i in range(1, 41)
    ]
