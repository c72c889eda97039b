"""Shuffle many small values efficiently by packing them into binary arrays.

A corpus has too many shingles or n-grams to shuffle one per row. Texts are partitioned into chunks of bounded size.
Each chunk sorts and counts its distinct hashes, then emits one row per shard (hash range). There are as many shards as
chunks, so the size of each is independent of the corpus size, and even a hot key has only one entry per chunk.

The payload per row shrinks as the shard count grows, down to a single key at a few terabytes. Large shuffles therefore
use two hops, as in a two-dimensional all-to-all, so the payload shrinks only with the square root of the corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from lurelens.limits import Limit
from lurelens.llm.arrays import lengths_to_offsets, run_offsets

# Target average chunk size, in bytes of text.
CHUNK_BYTES = Limit("spark.lurelens.chunkBytes", 4 << 20)

# Maximum shard count for a single-hop shuffle. At the default, a row still holds about twenty keys.
DIRECT_SHARDS = Limit("spark.lurelens.directShards", 32_768)

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files as soon as each query in the block finishes, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def chunk_count(text_bytes: Column, chunk_bytes: int) -> Column:
    """Return an aggregate expression for the number of chunks needed. A per-row overhead accounts for empty texts."""
    total_bytes = F.coalesce(F.sum(F.coalesce(text_bytes, F.lit(0)) + 32), F.lit(0))
    return (F.floor(total_bytes / chunk_bytes) + 1).cast("int")


def pack_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each slice of ``values`` delimited by ``offsets`` into one binary value."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_array(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Unpack all rows of a binary column into one concatenated array."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def pack_like(values: np.ndarray, column: pa.ChunkedArray, dtype: type) -> pa.Array:
    """Pack one value per element of ``unpack_array(column, dtype)``, using the row boundaries of ``column``."""
    return pack_array(
        values,
        lengths_to_offsets(
            pc.binary_length(column).to_numpy() // np.dtype(dtype).itemsize
        ),
    )


def hash_to_shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Map each hash to one of ``shards`` contiguous, equal-width hash ranges."""
    return ((hashes >> 32) * shards >> 32).astype(np.int32)


def partition_by_shard(
    hashes: np.ndarray, shards: int, chunk: int = 0, **values: np.ndarray
) -> pa.Table:
    """Range-partition ``values`` by the sorted ``hashes`` into rows of ``chunk``, ``shard`` and packed values."""
    offsets = run_offsets(hash_to_shard(hashes, shards))
    shard_ids = hash_to_shard(hashes[offsets[:-1]], shards)
    columns = {name: pack_array(array, offsets) for name, array in values.items()}
    return pa.table(
        {
            "chunk": np.full(len(shard_ids), chunk, np.int32),
            "shard": shard_ids,
            **columns,
        }
    )


@dataclass(frozen=True)
class ShuffleRoute:
    """Routes rows of packed ``values`` between the tasks identified by the ``sender`` and ``receiver`` columns.

    A team is a block of ``team`` consecutive task ids. If ``team`` is 1, rows are shuffled directly. Otherwise each
    pair of teams has a relay task: a sender bundles its rows for an entire team into one row, and the relay rebundles
    an entire team's rows by receiver. A relay holds about as much data as one sender emits.
    """

    sender: str
    receiver: str
    values: tuple[str, ...]
    team: int = 1

    @classmethod
    def to_shards(cls, docs: DataFrame, shards: int, *values: str) -> ShuffleRoute:
        """Create a route from the chunks of ``docs`` to shards, with relays if ``shards`` exceeds ``DIRECT_SHARDS``."""
        return cls(
            "chunk",
            "shard",
            values,
            math.isqrt(shards) if shards > DIRECT_SHARDS.of(docs) else 1,
        )

    def back(self, *values: str) -> ShuffleRoute:
        """Return the reverse route, used for responses."""
        return ShuffleRoute(self.receiver, self.sender, values, self.team)

    @property
    def schema(self) -> str:
        """The DDL schema of the table returned by ``sent``."""
        metadata_columns = (
            [*(f"{name}_lengths" for name in self.values), "places"]
            if self.team > 1
            else []
        )
        return f"{self.sender} int, {self.receiver} int, " + ", ".join(
            f"{n} binary" for n in (*self.values, *metadata_columns)
        )

    def sent(self, rows: pa.Table) -> pa.Table:
        """Encode a sender's rows for the shuffle. Rows for the same team should be contiguous."""
        return self._bundled(rows, self.receiver)

    def delivered(self, outgoing: DataFrame) -> GroupedData:
        """Group the rows by receiver, routing through relays if needed. Decode each group with ``received``."""

        def relay(bundles: pa.Table) -> pa.Table:
            return self._bundled(
                self._opened(bundles, self.receiver).sort_by(self.receiver), self.sender
            )

        if self.team > 1:
            relays = outgoing.selectExpr(
                "*", f"{self.sender} div {self.team} AS team"
            ).groupBy("team", self.receiver)
            outgoing = relays.applyInArrow(relay, self.schema)
        return outgoing.groupBy(self.receiver)

    def received(self, group: pa.Table) -> pa.Table:
        """Decode the rows sent to one receiver. Row order is not guaranteed."""
        return self._opened(group, self.sender)

    def _bundled(self, rows: pa.Table, team_column: str) -> pa.Table:
        """Bundle consecutive rows whose ``team_column`` ids share a team, replacing those ids with the team id."""
        if self.team == 1:
            return rows.select([self.sender, self.receiver, *self.values])
        endpoints = {
            name: rows[name].to_numpy() for name in (self.sender, self.receiver)
        }
        endpoints[team_column], positions = np.divmod(endpoints[team_column], self.team)
        offsets = run_offsets(
            endpoints[self.sender].astype(np.int64) << 32 | endpoints[self.receiver]
        )
        lengths = {
            name: pc.binary_length(rows[name]).to_numpy().astype(np.int32)
            for name in self.values
        }
        return pa.table(
            {name: ids[offsets[:-1]] for name, ids in endpoints.items()}
            | {
                name: pack_array(
                    unpack_array(rows[name], np.uint8),
                    lengths_to_offsets(sizes)[offsets],
                )
                for name, sizes in lengths.items()
            }
            | {
                f"{name}_lengths": pack_array(sizes, offsets)
                for name, sizes in lengths.items()
            }
            | {"places": pack_array(positions.astype(np.uint16), offsets)}
        )

    def _opened(self, bundles: pa.Table, team_column: str) -> pa.Table:
        if self.team == 1:
            return bundles
        row_counts = (
            pc.binary_length(bundles["places"]).to_numpy()
            // np.dtype(np.uint16).itemsize
        )
        columns = {
            name: bundles[name].to_numpy().repeat(row_counts)
            for name in (self.sender, self.receiver)
        }
        columns[team_column] = columns[team_column] * self.team + unpack_array(
            bundles["places"], np.uint16
        )
        for name in self.values:
            offsets = lengths_to_offsets(
                unpack_array(bundles[f"{name}_lengths"], np.int32)
            )
            columns[name] = pack_array(unpack_array(bundles[name], np.uint8), offsets)
        return pa.table(columns)
