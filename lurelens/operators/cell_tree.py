"""A hierarchical cell index that keeps cells small regardless of the number of points.

Only the top-level pivots are broadcast. Oversized cells are split recursively, and their child pivots are
stored in a table that is joined only with the queries routed to the parent cell.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurelens.limits import BLOCK_VECTORS, MAX_CELLS
from lurelens.operators import blocks
from lurelens.operators.cells import (
    BOUND_STEPS,
    CELLS_PER_BLOCK,
    CellGeometry,
    CellIndex,
)
from lurelens.operators.lookup import look_up
from lurelens.operators.metrics import Metric
from lurelens.operators.regions import ROUTING_FIELDS, Regions
from lurelens.operators.relational import top_n_per_group
from lurelens.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# Returns a mask of the cells to probe, given their geometry, the query matrix and one extra value per query.
CellSelector = Callable[[CellGeometry, np.ndarray, pa.Array], np.ndarray]

# Sentinel in ``sole_labels`` for a cell whose members have different labels.
_MIXED = -1

# Cell size, in blocks, above which a cell is eligible for splitting.
_SPLIT_THRESHOLD_BLOCKS = 2

# Each level adds a query shuffle, so splitting a few skewed top-level cells only pays off above this many blocks.
_OVERSIZED_CELL_BLOCKS = 32

# Maximum children per cell; Spark only pushes a top-N limit below the shuffle up to this value.
_MAX_CHILDREN = 1000

# A child with more than this fraction of its parent's points holds vectors at distance 0, which cannot be split.
_UNSPLIT_SHARE = 0.99


def _assign_nearest_child(
    width: int, metric: Metric, children: pa.Table, members: Iterable[pa.Table]
) -> Iterator[blocks.Columns]:
    children = children.sort_by("child")
    pivots = metric.place(children["vector"], width)
    for chunk in blocks.iter_chunks(members, len(pivots)):
        similarity = metric.pivot_similarity(
            metric.place(chunk["vector"], width), pivots
        )
        nearest_child = children["child"].take(similarity.argmax(axis=1))
        yield {
            "id": chunk["id"],
            "child": nearest_child,
            "extent": metric.extent(similarity.max(axis=1)),
        }


def _select_children(
    width: int,
    metric: Metric,
    choose: CellSelector,
    children: pa.Table,
    visitors: Iterable[pa.Table],
) -> Iterator[blocks.Columns]:
    children = children.sort_by("child")
    radii = children["radius"].to_numpy()
    sizes = children["size"].to_numpy()
    labels = (
        blocks.from_lists(children["sole_labels"])
        if "sole_labels" in children.column_names
        else None
    )
    geometry = CellGeometry(
        metric.place(children["vector"], width), radii, sizes, metric, labels
    )
    for chunk in blocks.iter_chunks(visitors, len(children)):
        mask = choose(geometry, metric.place(chunk["vector"], width), chunk["argument"])
        selected = blocks.true_columns(mask)
        cells = pa.ListArray.from_arrays(
            selected.offsets, children["child"].take(selected.values).combine_chunks()
        )
        yield {"visitor": chunk["visitor"], "cell": chunk["cell"], "cells": cells}


def _split_cells(
    members: DataFrame,
    oversized_cells: DataFrame,
    cell_count: int,
    width: int,
    metric: Metric,
) -> tuple[DataFrame, DataFrame]:
    """Split ``cell_count`` oversized cells using random members as pivots; return the updated members and children."""
    block_size = BLOCK_VECTORS.of(members)
    to_reassign = look_up(
        members.select("id", "vector", "fingerprint", "cell"), oversized_cells, "cell"
    )
    to_reassign = to_reassign.withColumn(
        "child", F.xxhash64("cell", "fingerprint", "id")
    )
    pivots = top_n_per_group(
        to_reassign,
        ["cell"],
        ["child"],
        min(_MAX_CHILDREN, block_size, MAX_CELLS.of(members)),
        "place",
    )
    pivots = materialize(
        pivots.filter(f"place <= size * {CELLS_PER_BLOCK} / {block_size}").select(
            "child", "vector", "cell"
        )
    )
    queries = to_reassign.selectExpr("id", "vector", "array(cell) AS cells")
    kernel = partial(_assign_nearest_child, width, metric)
    schema = "id bigint, child bigint, extent double"
    assignments = materialize(
        blocks.meet_in_cells(queries, pivots, cell_count, kernel, schema)
    )
    child_stats = assignments.groupBy("child").agg(
        F.max("extent").alias("radius"), F.count("*").alias("size")
    )
    updated = members.join(assignments.drop("extent"), "id", "left").withColumn(
        "cell", F.coalesce("child", "cell")
    )
    updated = updated.withColumn(
        "path", F.array_compact(F.array_append("path", F.col("child")))
    )
    return materialize(updated.select(*members.columns)), materialize(
        pivots.join(child_stats, "child")
    )


@dataclass(frozen=True)
class CellTree:
    """Holds ``members`` with their leaf ``cell`` and ``path``, the top-level ``geometry`` and each level's cells."""

    members: DataFrame
    width: int
    metric: Metric
    geometry: Broadcast
    levels: list[DataFrame]
    top_labels: np.ndarray | None = None

    @classmethod
    def grow(cls, index: CellIndex, width: int) -> CellTree:
        members = index.members.withColumn("cell", F.expr("bigint(cell)")).withColumn(
            "path", F.array("cell")
        )
        levels = []
        max_size = _SPLIT_THRESHOLD_BLOCKS * BLOCK_VECTORS.of(members)
        sizes = members.groupBy("cell").agg(F.count("*").alias("size"))
        while (
            index.sizes.mean() > max_size
            or index.sizes.max() > _OVERSIZED_CELL_BLOCKS * BLOCK_VECTORS.of(members)
        ):
            oversized_cells, oversized_count = materialize_with_count(
                sizes.filter(f"size > {max_size}")
            )
            if not oversized_count:
                break
            members, children = _split_cells(
                members, oversized_cells, oversized_count, width, index.metric
            )
            levels.append(children)
            shares = children.selectExpr(
                "*", "size / sum(size) OVER (PARTITION BY cell) AS share"
            )
            sizes = shares.filter(f"share <= {_UNSPLIT_SHARE}").selectExpr(
                "child AS cell", "size"
            )
        return cls(members, width, index.metric, index.geometry, levels)

    def tables(self) -> dict[str, DataFrame]:
        """Return the tables that ``restored`` needs to rebuild the tree."""
        pivots, radii, sizes = self.geometry.value
        top_level = {
            "cell": np.arange(len(sizes)),
            "pivot": blocks.to_lists(pivots),
            "radius": radii,
            "size": sizes,
        }
        levels = [
            self.members.sparkSession.createDataFrame(pa.table(top_level)),
            *self.levels,
        ]
        level_tables = {f"level{depth}": cells for depth, cells in enumerate(levels)}
        return {"members": self.members.select("id", "vector", "cell"), **level_tables}

    @classmethod
    def restored(
        cls, tables: Mapping[str, DataFrame], width: int, metric: Metric
    ) -> CellTree:
        top_level, *levels = (
            tables[f"level{depth}"]
            for depth in range(sum(name.startswith("level") for name in tables))
        )
        top_level = top_level.toArrow().sort_by("cell")
        geometry = (
            blocks.from_lists(top_level["pivot"]),
            top_level["radius"].to_numpy(),
            top_level["size"].to_numpy(),
        )
        members = tables["members"]
        return cls(
            members,
            width,
            metric,
            members.sparkSession.sparkContext.broadcast(geometry),
            levels,
        )

    @cached_property
    def cell_count(self) -> int:
        return len(self.geometry.value[-1]) + sum(
            children.count() for children in self.levels
        )

    @cached_property
    def regions(self) -> Regions:
        """The tree's regions. Only valid for a tree with no child levels."""
        return Regions.of(self.members, self.geometry.value[0])

    def labelled(
        self, members: DataFrame, labels_col: str, num_labels: int
    ) -> CellTree:
        """Return the tree over the same members with a label array each, adding ``sole_labels`` for cell selectors."""
        label_sql = f"if(min({labels_col}[{{0}}]) = max({labels_col}[{{0}}]), min({labels_col}[{{0}}]), {_MIXED})"
        shared_labels = F.array(
            *(F.expr(label_sql.format(i)) for i in range(num_labels))
        ).alias("sole_labels")
        cells = members.selectExpr(labels_col, "posexplode(path) AS (depth, child)")
        cells = materialize(cells.groupBy("depth", "child").agg(shared_labels))
        top_level = cells.filter("depth = 0").toArrow()
        top_labels = np.full((len(self.geometry.value[-1]), num_labels), _MIXED)
        top_labels[top_level["child"].to_numpy()] = blocks.from_lists(
            top_level["sole_labels"]
        )
        levels = [
            materialize(children.join(cells.drop("depth"), "child"))
            for children in self.levels
        ]
        return replace(self, members=members, levels=levels, top_labels=top_labels)

    def _marked(
        self,
        choose: CellSelector,
        arg_col: str,
        encode: Callable[[np.ndarray], pa.Array],
        return_type: str,
    ) -> Column:
        geometry = self.geometry
        width = self.width
        metric = self.metric
        labels = self.top_labels

        @F.arrow_udf(return_type)
        def select_cells(queries: pa.Array) -> pa.Array:
            selected = []
            top_geometry = CellGeometry(*geometry.value, metric, labels)
            for chunk in blocks.iter_chunks(
                [queries], BOUND_STEPS * len(top_geometry.sizes) + width
            ):
                vectors, selector_args = chunk.flatten()
                selected.append(
                    encode(
                        choose(
                            top_geometry, metric.place(vectors, width), selector_args
                        )
                    )
                )
            return pa.concat_arrays(selected)

        return select_cells(F.struct("vector", arg_col))

    def route(
        self, queries: DataFrame, choose: CellSelector, arg_col: str
    ) -> DataFrame:
        """Set each query's ``cells`` to the top-level cells that ``choose`` selects, given its ``arg_col`` value."""
        cells = self._marked(choose, arg_col, blocks.true_columns, "array<int>")
        return queries.withColumn("cells", cells.cast("array<bigint>"))

    def with_itineraries(
        self, queries: DataFrame, choose: CellSelector, arg_col: str
    ) -> DataFrame:
        """Like ``route``, but add the routing columns for a join by ``regions``."""
        routing = self._marked(
            choose, arg_col, self.regions.itineraries, ROUTING_FIELDS
        )
        return queries.withColumn("itinerary", routing).select(
            *queries.columns, "itinerary.*"
        )

    def travellers(
        self, queries: DataFrame, choose: CellSelector, arg_col: str
    ) -> DataFrame:
        """Materialize the queries that probe at least one cell, replacing ``arg_col`` with the routing columns."""
        routed = self.with_itineraries(queries, choose, arg_col).drop(arg_col)
        # Observing a metric prevents Spark from evaluating the routing UDF a second time for the filter.
        return materialize_with_metrics(
            routed, F.count("*"), keep=F.size("regions") > 0
        )[0]

    def descend(
        self, visitors: DataFrame, choose: CellSelector, arg_col: str
    ) -> DataFrame:
        """Replace split ``cells`` with the children that ``choose`` selects, down to the leaf cells.

        The first column identifies a query, whose cells may be returned across several rows.
        """
        key, key_type = visitors.dtypes[0]
        kernel = partial(_select_children, self.width, self.metric, choose)
        schema = f"visitor {key_type}, cell bigint, cells array<bigint>"
        for children in self.levels:
            visitors = materialize(visitors)
            queries = visitors.selectExpr(
                f"{key} AS visitor", "vector", f"{arg_col} AS argument", "cells"
            )
            selected = blocks.meet_in_cells(
                queries, children, self.cell_count, kernel, schema
            )
            probes = visitors.withColumn("cell", F.explode("cells")).drop("cells")
            probes = probes.join(
                selected.withColumnRenamed("visitor", key), [key, "cell"], "left"
            )
            visitors = probes.withColumn(
                "cells", F.expr("coalesce(cells, array(cell))")
            ).select(*visitors.columns)
        return visitors


def cells_within(
    geometry: CellGeometry, placed: np.ndarray, radius: pa.Array
) -> np.ndarray:
    """A ``CellSelector`` that selects every cell that could contain a point within each query's radius."""
    return geometry.lower_bounds(placed) <= radius.to_numpy()[:, None]
