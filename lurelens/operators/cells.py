"""Partition vectors by their nearest pivot, so that a search can prune entire cells."""

from __future__ import annotations

import copy
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurelens.limits import BLOCK_VECTORS, MAX_CELLS
from lurelens.operators.blocks import iter_chunks
from lurelens.operators.metrics import COSINE, Metric
from lurelens.operators.points import Points
from lurelens.operators.relational import repartition_if_small
from lurelens.sources.scratch import materialize

CELLS_PER_BLOCK = 4

# Number of vector-by-cell matrices held in memory at once while computing bounds.
BOUND_STEPS = 8

_SAMPLE_PER_CELL = 8
_REFINEMENTS = 4


class CellGeometry(NamedTuple):
    """Each cell's pivot, radius (maximum extent from the pivot to a member) and member count.

    If members are labelled, ``sole_labels`` holds the labels shared by all members of each cell.
    """

    pivots: np.ndarray
    radii: np.ndarray
    sizes: np.ndarray
    metric: Metric = COSINE
    sole_labels: np.ndarray | None = None

    def lower_bounds(self, placed: np.ndarray) -> np.ndarray:
        """Return a lower bound on the distance from each vector to any member of each cell."""
        return np.where(
            self.sizes > 0,
            self.metric.lower_bounds(placed, self.pivots, self.radii),
            np.inf,
        )

    def closest_first(self, placed: np.ndarray) -> np.ndarray:
        """For each vector, return the non-empty cells sorted by distance to their pivots."""
        non_empty = np.flatnonzero(self.sizes)
        return non_empty[
            np.argsort(
                -self.metric.pivot_similarity(placed, self.pivots[non_empty]),
                axis=1,
                kind="stable",
            )
        ]


def _choose_pivots(points: Points, cells: int) -> np.ndarray:
    """Run a few k-means iterations on a sample whose size depends only on the number of cells."""
    df = points.rows
    sample_size = cells * _SAMPLE_PER_CELL
    if sample_size > BLOCK_VECTORS.of(df):
        # Find the cutoff from the fingerprints alone; otherwise every task would shuffle a full sample of vectors.
        cutoff = (
            df.select("fingerprint")
            .orderBy("fingerprint")
            .limit(sample_size)
            .agg(F.max("fingerprint"))
            .first()[0]
        )
        df = df.filter(F.col("fingerprint") <= cutoff)
    sample = df.orderBy("fingerprint").limit(sample_size).select("vector").toArrow()
    vectors = points.metric.place(sample["vector"], points.width)
    pivots = vectors[:: max(len(vectors) // cells, 1)][:cells].copy()
    for _ in range(_REFINEMENTS):
        chunks, sums = (
            np.array_split(vectors, math.ceil(len(vectors) / 1024)),
            pivots.copy(),
        )
        cell_ids = np.concatenate(
            [
                points.metric.pivot_similarity(chunk, pivots).argmax(axis=1)
                for chunk in chunks
            ]
        )
        np.add.at(sums, cell_ids, vectors)
        pivots = points.metric.centres(
            sums, 1 + np.bincount(cell_ids, minlength=len(pivots))
        )
    return pivots


class CellIndex:
    """An index of non-empty points with their ``cell`` and ``closeness`` to its pivot, plus the broadcast geometry."""

    def __init__(
        self, points: Points, cells: int | None = None, max_cells: int | None = None
    ):
        target_cells = cells or math.ceil(
            points.count * CELLS_PER_BLOCK / BLOCK_VECTORS.of(points.rows)
        )
        pivots = _choose_pivots(
            points, min(target_cells, max_cells or MAX_CELLS.of(points.rows))
        )
        sc = points.rows.sparkSession.sparkContext
        broadcast_pivots = sc.broadcast(pivots)
        width = points.width
        metric = points.metric

        @F.arrow_udf("cell int, closeness double")
        def assign_cell(vectors: pa.Array) -> pa.Array:
            assignments = []
            for chunk in iter_chunks([vectors], len(broadcast_pivots.value) + width):
                similarity = metric.pivot_similarity(
                    metric.place(chunk, width), broadcast_pivots.value
                )
                fields = [
                    similarity.argmax(axis=1).astype(np.int32),
                    similarity.max(axis=1),
                ]
                assignments.append(
                    pa.StructArray.from_arrays(fields, ["cell", "closeness"])
                )
            return pa.concat_arrays(assignments)

        assigned = repartition_if_small(points.rows, "id").withColumn(
            "place", assign_cell("vector")
        )
        self.members = materialize(assigned.select(*points.rows.columns, "place.*"))
        self.cell_count, self.metric = len(pivots), metric
        radii = np.zeros(len(pivots))
        self.sizes = np.zeros(len(pivots), dtype=np.int64)
        for cell, min_similarity, size in (
            self.members.groupBy("cell").agg(F.min("closeness"), F.count("*")).collect()
        ):
            radii[cell], self.sizes[cell] = metric.extent(min_similarity), size
        self.geometry = sc.broadcast((pivots, radii, self.sizes))

    def with_members(self, members: DataFrame) -> CellIndex:
        """Return a copy of the index backed by a materialized table of the same members with additional columns."""
        index = copy.copy(self)
        index.members = members
        return index

    def in_shards(self, shard_size: int | None = None) -> DataFrame:
        """Return the members with a ``shard`` column that splits oversized cells into blocks of bounded size."""
        shard_counts = np.ceil(
            self.sizes / (shard_size or BLOCK_VECTORS.of(self.members))
        ).astype(int)
        shard_sql = f"int(pmod(xxhash64(fingerprint), array({', '.join(map(str, shard_counts))})[cell]))"
        return self.members.withColumn("shard", F.expr(shard_sql))
