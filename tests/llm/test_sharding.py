from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from lurelens.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.llm.support import documents, sort_rows, make_edge_case_rows


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000, 4097])
def test_feistel_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, seed=3)
    row_numbers = np.arange(size)
    positions = permutation.position_of(row_numbers)
    assert sorted(positions) == list(row_numbers)
    assert list(permutation.row_number_at(positions)) == list(row_numbers)


def test_positions_are_uncorrelated_and_depend_on_seed():
    row_numbers = np.arange(10_000)
    first, second = (
        FeistelPermutation(len(row_numbers), seed).position_of(row_numbers)
        for seed in (0, 1)
    )
    assert (
        abs(
            np.corrcoef([row_numbers, first, second, np.roll(first, 1)]) - np.eye(4)
        ).max()
        < 0.05
    )


def test_permutes_a_trillion_rows_without_lookup_table():
    permutation = FeistelPermutation(10**12)
    row_numbers = np.array([0, 5, 10**12 - 1])
    assert list(
        permutation.row_number_at(permutation.position_of(row_numbers))
    ) == list(row_numbers)


def reference_feistel_permutation(index: int, size: int, seed: int = 0) -> int:
    """Apply an eight-round Feistel network to a Python integer, cycle-walking until the result is in range."""

    def splitmix64(value: int, key: int) -> int:
        value = (value * 0x9E3779B97F4A7C15 + key) % 2**64
        for shift, factor in (
            (30, 0xBF58476D1CE4E5B9),
            (27, 0x94D049BB133111EB),
            (31, 1),
        ):
            value = (value ^ value >> shift) * factor % 2**64
        return value

    modulus = next(2**bits for bits in range(1, 33) if 4**bits >= size)
    left, right = divmod(index, modulus)
    for round_number in range(1, 9):
        left, right = (
            right,
            left ^ splitmix64(right, splitmix64(round_number, seed)) % modulus,
        )
    return (
        index
        if (index := right * modulus + left) < size
        else reference_feistel_permutation(index, size, seed)
    )


def test_assigns_unique_slots_regardless_of_input_partitioning(any_session):
    docs = documents(
        any_session,
        [*((doc_id, "same") for doc_id in range(100)), *make_edge_case_rows()],
    )
    sharded_rows = assign_shards(docs, 7).collect()
    assert sort_rows(row[:-3] for row in sharded_rows) == sort_rows(docs.collect())
    assert sort_rows(assign_shards(docs.repartition(5), 7).collect()) == sort_rows(
        sharded_rows
    )
    positions = [
        reference_feistel_permutation(row.row_number, len(sharded_rows))
        for row in sharded_rows
    ]
    assert [row.slot * 7 + row.shard for row in sharded_rows] == positions
    assert sorted(positions) == list(range(len(sharded_rows)))
    assert set(Counter(row.shard for row in sharded_rows).values()) == {15, 16}
    assert max(sharded_rows, key=lambda row: row.row_number).doc_id is None


def test_shard_files_are_in_slot_order(tight, tmp_path):
    write_shards(
        assign_shards(documents(tight, [(doc_id, "text") for doc_id in range(50)]), 2),
        f"{tmp_path}/out",
    )
    files = sorted(tmp_path.glob("out/shard=1/*.parquet"))
    assert len(files) > 1
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(25))


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()], ids=["none", "odd"])
def test_writes_all_rows_to_shard_files(spark, tmp_path, rows):
    sharded_df = assign_shards(documents(spark, rows), 3)
    write_shards(sharded_df, f"{tmp_path}/out")
    stored_df = (
        spark.read.schema(sharded_df.schema)
        .parquet(f"{tmp_path}/out")
        .select(*sharded_df.columns)
    )
    assert sort_rows(stored_df.collect()) == sort_rows(sharded_df.collect())


def test_empty_input_returns_no_rows_and_conflicting_columns_are_overwritten(spark):
    sharded_df = assign_shards(documents(spark, [], ", shard string"), 3)
    assert sharded_df.collect() == [] and [
        dtype for name, dtype in sharded_df.dtypes if name == "shard"
    ] == ["int"]
