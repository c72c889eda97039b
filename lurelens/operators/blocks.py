"""Blockwise vector comparison.

Spark pairs blocks of query vectors (``visitors``) with blocks of candidate vectors (``residents``). A kernel
multiplies the two blocks and reduces the product immediately, so vector pairs are never materialized as rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import chain, pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lurelens.limits import BLOCK_VECTORS, TASK_NUMBERS
from lurelens.operators.relational import (
    repartition_for_parallelism,
    broadcast_if_small,
)

Columns = Mapping[str, np.ndarray | pa.Array | pa.ChunkedArray]
Rows = TypeVar("Rows", pa.Table, pa.Array, np.ndarray)

# A kernel preprocesses the candidates once, then maps each block of queries to result columns.
Kernel = Callable[[pa.Table, Iterable[pa.Table]], Iterator[Columns]]

# Target cell size as a fraction of task capacity. The headroom means uneven partitioning rarely splits a cell.
FILL_FACTOR = 0.8

_PRODUCT_ENTRIES = 2_000_000

# Overhead on top of the vector, in elements: for a row's keys, and for each of its hits.
_ROW_NUMBERS, _HIT_NUMBERS = 8, 3


def row_element_count(df: DataFrame) -> Column:
    """Estimate a row's size in elements: its ``vector`` plus, for a query, the ``k`` requested hits."""
    hit_elements = (
        _HIT_NUMBERS * F.least("k", F.lit(BLOCK_VECTORS.of(df)))
        if "k" in df.columns
        else 0
    )
    return F.size("vector.indices") + hit_elements + _ROW_NUMBERS


def _to_contiguous(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def to_coo(
    vectors: pa.Array | pa.ChunkedArray, unit: bool = False
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert a vector column to COO arrays (row, index, weight), L2-normalized if ``unit`` is set."""
    indices, weights = _to_contiguous(vectors).flatten()
    rows = np.repeat(np.arange(len(indices)), indices.value_lengths().to_numpy())
    weights = weights.flatten().to_numpy()
    if unit:
        norms = np.sqrt(np.bincount(rows, weights * weights))
        weights = weights / np.where(norms > 0, norms, 1)[rows]
    return rows, indices.flatten().to_numpy(), weights


def get_active_indices(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the indices used by any of the vectors. Similar vectors use few, which keeps matrix products small."""
    return np.flatnonzero(np.bincount(to_coo(vectors)[1]))


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, columns: int | np.ndarray, unit: bool = False
) -> np.ndarray:
    """Convert vectors to a dense matrix; ``columns`` is either its width or the indices to select."""
    rows, indices, weights = to_coo(vectors, unit)
    if isinstance(columns, np.ndarray):
        positions = np.full(max(indices.max(initial=0), columns.max(initial=0)) + 1, -1)
        positions[columns] = np.arange(len(columns))
        mask = positions[indices] >= 0
        rows = rows[mask]
        indices = positions[indices[mask]]
        weights = weights[mask]
        columns = len(columns)
    matrix = np.zeros((len(vectors), columns))
    matrix[rows, indices] = weights
    return matrix


def to_normalized_matrix(
    vectors: pa.Array | pa.ChunkedArray, columns: int | np.ndarray
) -> np.ndarray:
    """Like ``to_matrix``, but with L2-normalized vectors, so that dot products are cosine similarities."""
    return to_matrix(vectors, columns, unit=True)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def from_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix."""
    return (
        _to_contiguous(lists)
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(lists), -1)
    )


def to_lists(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def true_columns(mask: np.ndarray) -> pa.Array:
    """Return the column indices of the true values in each row of a boolean matrix."""
    offsets = np.concatenate([[0], mask.sum(axis=1).cumsum()]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.nonzero(mask)[1].astype(np.int32))


def iter_chunks(blocks: Iterable[Rows], partners: int) -> Iterator[Rows]:
    """Split blocks into chunks whose matrix product with ``partners`` vectors stays small."""
    chunk_size = max(16, _PRODUCT_ENTRIES // max(partners, 1))
    for block in blocks:
        for start in range(0, len(block), chunk_size):
            yield block[start : start + chunk_size]


def _arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _as_table(columns: Columns, schema: pa.Schema) -> pa.Table:
    return pa.table({name: columns[name] for name in schema.names}).cast(schema)


def _repartition_and_group(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    return repartition_for_parallelism(df, *keys).groupBy(*keys)


def for_each_block(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group of rows. The caller must bound the group size."""
    output_schema = _arrow_schema(schema)
    return _repartition_and_group(df, keys).applyInArrow(
        lambda block: _as_table(func(block), output_schema), schema
    )


def sum_matrices(
    df: DataFrame, batch_to_matrix: Callable[[pa.RecordBatch], np.ndarray], shape: tuple
) -> np.ndarray:
    """Sum a fixed-shape matrix over all batches. Spark aggregates the entries, so only one matrix is collected."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(batch_to_matrix, batches), np.zeros(shape))
        entries = np.flatnonzero(total)
        yield pa.record_batch({"entry": entries, "amount": total.flat[entries]})

    partial_sums = df.mapInArrow(sum_partition, "entry bigint, amount double")
    totals = (
        partial_sums.groupBy("entry").agg(F.sum("amount").alias("amount")).toArrow()
    )
    matrix = np.zeros(shape)
    matrix.flat[totals["entry"].to_numpy()] = totals["amount"].to_numpy()
    return matrix


def meet_broadcast(
    visitors: DataFrame, residents: Broadcast, kernel: Kernel, schema: str
) -> DataFrame:
    """Run ``kernel`` on each query partition against a small broadcast table of candidates, avoiding a shuffle."""
    output_schema = _arrow_schema(schema)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_blocks = (pa.Table.from_batches([batch]) for batch in batches)
        first_block = next(query_blocks, None)
        if first_block is not None and len(residents.value):
            for columns in kernel(residents.value, chain([first_block], query_blocks)):
                yield from _as_table(columns, output_schema).to_batches()

    return visitors.mapInArrow(apply_kernel, schema)


def _serialize_block(table: pa.Table) -> pa.Array:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as writer:
        writer.write_table(table.combine_chunks())
    return pa.array([sink.getvalue().to_pybytes()], pa.binary())


def _deserialize_block(block: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(block.as_buffer()).read_all()


def _estimate_row_bytes(batch: pa.RecordBatch, most_hits: int) -> np.ndarray:
    """Estimate each row's size in bytes: the batch average plus, for a query, the ``k`` requested hits."""
    hits = (
        np.minimum(batch["k"].to_numpy(), most_hits)
        if "k" in batch.column_names
        else np.zeros(len(batch))
    )
    return batch.nbytes / max(len(batch), 1) + 8.0 * _HIT_NUMBERS * hits


def _pack_query_blocks(
    room: int, most_hits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack consecutive rows into blocks of about ``room`` bytes, each with the union of its rows' ``cells``."""

    def build_block(slices: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(slices)
        cells = pc.list_flatten(table["cells"]).unique()
        return pa.record_batch(
            {
                "cells": pa.ListArray.from_arrays([0, len(cells)], cells),
                "visitors": _serialize_block(table),
            }
        )

    buffer, buffered_bytes = [], 0
    for batch in batches:
        row_bytes = _estimate_row_bytes(batch, most_hits)
        starts = np.flatnonzero(
            np.diff((row_bytes.cumsum() - row_bytes) // room, prepend=-1)
        )
        for start, end in pairwise([*starts, len(batch)]):
            slice_bytes = row_bytes[start:end].sum()
            if buffer and buffered_bytes + slice_bytes > room:
                yield build_block(buffer)
                buffer, buffered_bytes = [], 0
            buffer.append(batch.slice(start, end - start))
            buffered_bytes += slice_bytes
    if buffer:
        yield build_block(buffer)


def block_nested_loop_join(
    visitors: DataFrame, residents: DataFrame, kernel: Kernel, schema: str
) -> DataFrame:
    """Like ``meet_in_cells``, but for queries that probe many large cells: they are not replicated per cell.

    Both sides are materialized once, in blocks that fit in a task, and each pair of blocks is read by the task
    that compares it. Cell IDs must be of type ``int``.
    """
    # Import locally: this module is shipped to the executors with its top-level imports, and scratch cannot be.
    from lurelens.sources.scratch import materialize_blocks

    output_schema = _arrow_schema(schema)
    capacity = TASK_NUMBERS.of(residents)
    shard_counts = residents.groupBy("cell").agg(
        F.ceil(F.sum(row_element_count(residents)) / capacity).alias("shards")
    )
    shard = F.expr(f"pmod(xxhash64({residents.columns[0]}), shards) AS shard")

    def serialize_shard(table: pa.Table) -> Columns:
        return {
            "cell": table["cell"][:1],
            "residents": _serialize_block(table.drop_columns("shard")),
        }

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cell, queries, candidates in zip(
                batch["cell"], batch["visitors"], batch["residents"]
            ):
                queries = _deserialize_block(queries)
                cells = _to_contiguous(queries["cells"])
                row_indices = cells.value_parent_indices().filter(
                    pc.equal(cells.flatten(), cell)
                )
                queries = queries.drop_columns("cells").take(row_indices)
                for columns in kernel(_deserialize_block(candidates), [queries]):
                    yield from _as_table(columns, output_schema).to_batches()

    sharded = residents.join(F.broadcast(shard_counts), "cell").select(
        *residents.columns, shard
    )
    candidate_blocks = materialize_blocks(
        for_each_block(
            sharded, ["cell", "shard"], serialize_shard, "cell int, residents binary"
        )
    )
    pack_queries = partial(
        _pack_query_blocks,
        8 * capacity,
        residents.count() if "k" in visitors.columns else 0,
    )
    query_blocks = visitors.mapInArrow(
        pack_queries, "cells array<int>, visitors binary"
    )
    pairs = materialize_blocks(query_blocks).join(
        candidate_blocks.hint("shuffle_replicate_nl"),
        F.expr("array_contains(cells, cell)"),
    )
    return pairs.select("cell", "visitors", "residents").mapInArrow(
        apply_kernel, schema
    )


def meet_in_cells(
    visitors: DataFrame,
    residents: DataFrame,
    cell_count: int,
    kernel: Kernel,
    schema: str,
    roomy: bool = False,
) -> DataFrame:
    """Compare each query with the candidates of every ``cell`` listed in its ``cells``.

    Each side of an oversized cell is hash-sharded on its first column, which must be unique. Each pair
    of shards is one unit of work, so task size is independent of cell size. For a kernel that works in chunks,
    set ``roomy`` to size shards to the full task capacity, which reduces row replication.
    """
    output_schema = _arrow_schema(schema)
    block_size = BLOCK_VECTORS.of(residents)
    probes = visitors.withColumn("cell", F.explode("cells")).drop("cells")

    def count_shards(df: DataFrame, shard_col: str) -> DataFrame:
        num_shards = (
            F.sum(row_element_count(df)) / TASK_NUMBERS.of(df)
            if roomy
            else F.count("*") / block_size
        )
        return df.groupBy("cell").agg(
            F.ceil(num_shards).cast("int").alias(f"{shard_col}s")
        )

    shard_counts = count_shards(probes, "visitor_shard").join(
        count_shards(residents, "resident_shard"), "cell"
    )

    def group_by_shard_pair(
        df: DataFrame, shard_col: str, other_shard_col: str
    ) -> GroupedData:
        replicated = df.join(
            broadcast_if_small(shard_counts, cell_count), "cell"
        ).selectExpr(
            *[f"{name} AS {name}" for name in df.columns],
            f"int(pmod(xxhash64({df.columns[0]}), {shard_col}s)) AS {shard_col}",
            f"explode(sequence(0, {other_shard_col}s - 1)) AS {other_shard_col}",
        )
        return _repartition_and_group(
            replicated, ["cell", "visitor_shard", "resident_shard"]
        )

    def apply_kernel(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        results = (
            kernel(candidates, [queries]) if len(queries) and len(candidates) else []
        )
        return pa.concat_tables(
            [
                output_schema.empty_table(),
                *[_as_table(columns, output_schema) for columns in results],
            ]
        )

    query_groups = group_by_shard_pair(probes, "visitor_shard", "resident_shard")
    return query_groups.cogroup(
        group_by_shard_pair(residents, "resident_shard", "visitor_shard")
    ).applyInArrow(apply_kernel, schema)
