"""Group neighbouring index cells into regions that are shuffled together.

Smaller cells prune more of the search space, but query vectors (``visitors``) must then probe more cells of indexed
vectors (``residents``). Each query is therefore shuffled once per *region*, a group of cells that fits in one task,
with a bitmap of the cells it probes (``stops``). The region count also grows with the data, so queries that probe
many regions use a block nested loop join instead of a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurelens.limits import TASK_NUMBERS
from lurelens.operators import blocks

ROUTING_FIELDS = "regions array<int>, stops binary"

# Up to this many regions per query, shuffling a copy to each moves less data than storing both sides in blocks.
_SHUFFLED_PROBES = 1.5

# One cell's indexed vectors sorted by id, and the row indices of the queries that probe it.
CellProbe = tuple[pa.Table, np.ndarray]

# Computes result columns from a region's queries and their cell probes.
RegionKernel = Callable[[pa.Table, Iterable[CellProbe]], Iterator[blocks.Columns]]


def _bisect_cells(
    cells: np.ndarray, pivots: np.ndarray, loads: np.ndarray, num_parts: int
) -> list[np.ndarray]:
    """Recursively bisect cells into parts of roughly equal load, projecting onto the axis between two distant pivots."""
    if num_parts < 2 or len(cells) < 2:
        return [cells]
    cell_pivots = pivots[cells]
    offsets = (
        cell_pivots
        - cell_pivots[
            np.linalg.norm(cell_pivots - cell_pivots.mean(axis=0), axis=1).argmax()
        ]
    )
    cells = cells[
        np.argsort(
            offsets @ offsets[np.linalg.norm(offsets, axis=1).argmax()], kind="stable"
        )
    ]
    cumulative_load = loads[cells].cumsum()
    num_left = num_parts // 2
    split = (
        np.abs(
            cumulative_load[:-1] - cumulative_load[-1] * num_left / num_parts
        ).argmin()
        + 1
    )
    return _bisect_cells(cells[:split], pivots, loads, num_left) + _bisect_cells(
        cells[split:], pivots, loads, num_parts - num_left
    )


def _literal_array_element(values: np.ndarray, index_col: str) -> Column:
    return F.get(
        F.split(F.lit(" ".join(map(str, values))), " ").cast("array<int>"),
        F.col(index_col).cast("int"),
    )


def _probes_to_byte_matrix(bitmaps: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(bitmaps.to_pylist()), np.uint8).reshape(
        len(bitmaps), -1
    )


def _tour(
    kernel: RegionKernel,
    bits: np.ndarray,
    residents: pa.Table,
    arrivals: Iterable[pa.Table],
) -> Iterator:
    residents = (
        residents.drop_columns("cell")
        .rename_columns({"own_cell": "cell"})
        .combine_chunks()
    )
    sort_indices = np.lexsort(
        (residents["id"].to_numpy(), residents["cell"].to_numpy())
    )
    cells, cell_offsets = np.unique(
        residents["cell"].to_numpy()[sort_indices], return_index=True
    )

    def iter_probes(bitmaps: np.ndarray) -> Iterator[CellProbe]:
        for bit, member_indices in zip(
            bits[cells].tolist(), np.split(sort_indices, cell_offsets[1:])
        ):
            if len(
                query_indices := np.flatnonzero(bitmaps[:, bit // 8] & (128 >> bit % 8))
            ):
                yield residents.take(member_indices), query_indices

    for queries in arrivals:
        yield from kernel(
            queries.drop_columns("stops").combine_chunks(),
            iter_probes(_probes_to_byte_matrix(queries["stops"])),
        )


class Regions(NamedTuple):
    """A partitioning of index cells: ``cells`` is ordered by region and ``starts`` holds each region's offset."""

    cells: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, members: DataFrame, pivots: np.ndarray) -> Regions:
        """Partition cells into the fewest regions that use every core and each fit in one task."""
        loads = np.zeros(len(pivots))
        for cell, load in (
            members.groupBy("cell")
            .agg(F.sum(blocks.row_element_count(members)))
            .collect()
        ):
            loads[cell] = load
        parallelism = members.sparkSession.sparkContext.defaultParallelism
        num_regions = max(
            math.ceil(loads.sum() / (blocks.FILL_FACTOR * TASK_NUMBERS.of(members))),
            parallelism,
        )
        region_cells = _bisect_cells(np.arange(len(pivots)), pivots, loads, num_regions)
        return cls(
            np.concatenate(region_cells), np.cumsum([0, *map(len, region_cells[:-1])])
        )

    def itineraries(self, probe_mask: np.ndarray) -> pa.StructArray:
        """Encode a probe mask with one row per query and one column per cell as ``ROUTING_FIELDS``."""
        probe_mask = probe_mask.take(self.cells, axis=1)
        regions = blocks.true_columns(
            np.logical_or.reduceat(probe_mask, self.starts, axis=1)
        )
        bitmaps = pa.array(
            [row.tobytes() for row in np.packbits(probe_mask, axis=1)], pa.binary()
        )
        return pa.StructArray.from_arrays([regions, bitmaps], ["regions", "stops"])

    def visited(self, bitmaps: pa.Array) -> np.ndarray:
        """Decode ``stops`` bitmaps into the original probe mask."""
        return (
            np.unpackbits(_probes_to_byte_matrix(bitmaps), axis=1)
            .view(bool)
            .take(np.argsort(self.cells), axis=1)
        )

    def _is_much_travelled(self, visitors: DataFrame) -> bool:
        """Return whether query fan-out is too high to shuffle. With at most one region per core, it is bounded."""
        if len(self.starts) <= visitors.sparkSession.sparkContext.defaultParallelism:
            return False
        return (
            visitors.agg(F.avg(F.size("regions"))).first()[0] or 0
        ) > _SHUFFLED_PROBES

    def meet(
        self,
        visitors: DataFrame,
        residents: DataFrame,
        kernel: RegionKernel,
        schema: str,
    ) -> DataFrame:
        """Apply ``kernel`` to queries and the indexed vectors of each ``cell`` they probe.

        ``visitors`` must be materialized and include the ``ROUTING_FIELDS``.
        """
        cell_positions = np.argsort(self.cells)
        cell_to_region = np.searchsorted(self.starts, cell_positions, side="right") - 1
        residents = residents.withColumnRenamed("cell", "own_cell").withColumn(
            "cell", _literal_array_element(cell_to_region, "own_cell")
        )
        if self._is_much_travelled(visitors):
            visitors = visitors.withColumnRenamed("regions", "cells")
            return blocks.block_nested_loop_join(
                visitors, residents, partial(_tour, kernel, cell_positions), schema
            )

        # Shuffle only the target region's bytes of each bitmap, so that row size does not grow with the index.
        start_bytes = self.starts // 8
        end_bytes = (np.append(self.starts[1:], len(cell_positions)) + 7) // 8
        bits = cell_positions - 8 * start_bytes[cell_to_region]
        bitmap = F.substring(
            "stops",
            _literal_array_element(start_bytes + 1, "region"),
            _literal_array_element(end_bytes - start_bytes, "region"),
        )
        exploded_df = visitors.withColumn("region", F.explode("regions"))
        return blocks.meet_in_cells(
            exploded_df.withColumns({"stops": bitmap, "cells": F.array("region")}).drop(
                "region", "regions"
            ),
            residents,
            len(self.starts),
            partial(_tour, kernel, bits),
            schema,
            roomy=True,
        )
