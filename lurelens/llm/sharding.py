"""Deterministic shuffling of documents into shards balanced by row count.

Rows are numbered in id order, and a keyed Feistel network maps each row number to a position in the shuffled
corpus. Shard and slot are computed from the position. The network is invertible, so a data loader can find the
row in any slot without a lookup table (Black and Rogaway, "Ciphers with arbitrary finite
domains", 2002).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurelens.llm.arrays import chain
from lurelens.llm.documents import pack_documents, unpack_documents
from lurelens.operators.ordering import number_rows

_ROUNDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A seeded permutation of the integers 0 to ``size - 1``."""

    size: int
    seed: int = 0

    def position_of(self, row_numbers: np.ndarray) -> np.ndarray:
        return self._walk(row_numbers, self._round_keys())

    def row_number_at(self, positions: np.ndarray) -> np.ndarray:
        return self._walk(positions, self._round_keys()[::-1])

    def _round_keys(self) -> np.ndarray:
        return chain(np.arange(1, _ROUNDS + 1), self.seed)

    def _walk(self, numbers: np.ndarray, round_keys: Sequence[int]) -> np.ndarray:
        """Re-encrypt each value until it is in range (cycle walking). The network's domain is at most ``4 * size``."""
        if ((numbers < 0) | (numbers >= self.size)).any():
            raise ValueError(f"only the numbers from 0 to {self.size - 1} are permuted")
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        half_mask = (1 << half_bits) - 1
        values = numbers.astype(np.uint64)
        pending = np.arange(len(numbers))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & half_mask
            for key in round_keys:
                left, right = right, left ^ (chain(right, key) & half_mask)
            values[pending] = (right << half_bits) | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def assign_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add contiguous, 0-based ``row_number``, ``shard`` and ``slot`` columns, replacing any with the same names.

    Shard row counts differ by at most one, and a row's position is ``slot * shards + shard``. The result depends on
    the rows and the seed, but not on the input partitioning. Null ids are numbered last, and ties on id are broken by
    a content hash. Duplicate rows and identical texts each get their own slot.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    hashed = pack_documents(docs).withColumn(
        "content", F.xxhash64(F.col("document").cast("string"))
    )
    numbered = number_rows(
        hashed, [F.col("document.doc_id").asc_nulls_last(), "content"], "number"
    )
    permutation = FeistelPermutation(numbered.count(), seed)

    @F.arrow_udf("bigint")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.position_of(row_numbers.to_numpy()))

    permuted = numbered.withColumn("row_number", F.col("number") - 1).withColumn(
        "position", permute("row_number")
    )
    shard = F.expr(f"int(position % {shards})")
    slot = F.expr(f"position div {shards}")
    return unpack_documents(
        permuted, row_number=F.col("row_number"), shard=shard, slot=slot
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write new Parquet output partitioned by shard. Large shards span many tasks; file names sort in slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
