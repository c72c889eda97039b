"""Distributed list ranking: prefix sums over linked lists that are too long for a single task.

Each level partitions the elements into blocks of bounded size and contracts every contiguous sublist within a block
into one element. The contracted lists are ranked recursively and their sums are joined back. An element is assigned to
a block by the smaller hash of its two links, so a third of all links are contracted at each level regardless of id
order. The number of levels is therefore logarithmic and the total work is linear (Anderson and Miller, 1990).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurelens.limits import SLICE_ROWS
from lurelens.sources.scratch import materialize_with_metrics


def _contract_block(
    weights: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each element's sublist ``head`` and exclusive prefix sums within that sublist by pointer jumping.

    Only the tail of each sublist keeps its ``next``, and its weights are replaced by the sublist totals.
    """
    batches = list(batches)
    if not batches:
        return
    block = pa.concat_batches(batches)
    ids = block["id"].to_numpy()
    next_ids = block["next"]
    weight_matrix = np.column_stack([block[name].to_numpy() for name in weights])
    successor = pd.Index(ids).get_indexer(next_ids.fill_null(0).to_numpy())
    is_tail = (successor < 0) | next_ids.is_null().to_numpy(zero_copy_only=False)

    head = np.arange(len(ids))
    prefix_sums = np.zeros_like(weight_matrix)
    head[successor[~is_tail]], prefix_sums[successor[~is_tail]] = (
        np.flatnonzero(~is_tail),
        weight_matrix[~is_tail],
    )
    is_head = np.ones(len(ids), bool)
    is_head[successor[~is_tail]] = False
    for _ in range(len(ids).bit_length() + 1):
        unresolved = np.flatnonzero(~is_head[head])
        prefix_sums[unresolved] += prefix_sums[head[unresolved]]
        head[unresolved] = head[head[unresolved]]
    if len(unresolved):
        raise ValueError("the links form a cycle")

    prefix_cols = {
        f"{name}_before": values for name, values in zip(weights, prefix_sums.T)
    }
    total_cols = {
        name: pa.array(values, mask=~is_tail)
        for name, values in zip(weights, (prefix_sums + weight_matrix).T)
    }
    tail_next_ids = next_ids.take(pa.array(np.arange(len(ids)), mask=~is_tail))
    yield pa.record_batch(
        {
            "id": ids,
            "head": ids[head],
            "next": tail_next_ids,
            **prefix_cols,
            **total_cols,
        }
    )


def required_partitions(df: DataFrame, num_elements: int) -> int:
    """Return the number of partitions needed for ``num_elements`` so that each partition fits in one task."""
    return num_elements // SLICE_ROWS.of(df) + 1


def exclusive_prefix_sums(
    elements: DataFrame, weights: Sequence[str], level: int = 0
) -> DataFrame:
    """Return each element's ``id``, with each ``weights`` column summed over the preceding elements in its list.

    Elements have a unique ``id`` and a ``next`` id, which is null at the end of a list; all values are 64-bit integers.
    The input partitions are used as the initial blocks, so each must fit in one task. The more adjacent elements are
    co-located in a partition, the fewer recursion levels are needed.
    """
    columns = ["id", "head", "next", *(f"{name}_before" for name in weights), *weights]
    schema = ", ".join(f"{name} bigint" for name in columns)
    local_sums = elements.select("id", "next", *weights).mapInArrow(
        partial(_contract_block, weights), schema
    )
    local_sums, num_remaining_links, num_sublists = materialize_with_metrics(
        local_sums, F.count("next"), F.count(weights[0])
    )
    if not num_remaining_links:
        return local_sums.selectExpr(
            "id", *(f"{name}_before AS {name}" for name in weights)
        )

    contracted = local_sums.where(f"{weights[0]} IS NOT NULL").selectExpr(
        "head AS id", "next", *weights
    )
    link_hash = F.expr(
        f"least(xxhash64({level}, id), nvl2(next, xxhash64({level}, next), NULL))"
    )
    num_blocks = required_partitions(elements, num_sublists)
    offsets = exclusive_prefix_sums(
        contracted.repartitionById(
            num_blocks, F.pmod(link_hash, num_blocks).cast("int")
        ),
        weights,
        level + 1,
    )
    joined = local_sums.drop(*weights).join(
        offsets.withColumnRenamed("id", "head"), "head"
    )
    return joined.selectExpr(
        "id", *(f"{name} + {name}_before AS {name}" for name in weights)
    )
