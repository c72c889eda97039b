"""K-nearest-neighbour joins using the targets' distance metric.

Each query has a unique ``fingerprint``, a ``vector`` and the number of hits to return, ``k``. Each hit has the query's
fingerprint, the target's ``id``, the ``distance`` and a 1-based ``rank``, with ties broken by ascending id.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lurelens.functions.vectors import hash_to_uniform
from lurelens.limits import BROADCAST_NUMBERS, TASK_NUMBERS
from lurelens.operators import blocks
from lurelens.operators.cell_tree import CellTree, CellSelector, cells_within
from lurelens.operators.cells import CellGeometry, CellIndex
from lurelens.operators.metrics import Metric, similarity_to_distance
from lurelens.operators.points import Points
from lurelens.operators.regions import CellProbe, Regions
from lurelens.operators.relational import repartition_for_parallelism
from lurelens.sources.scratch import materialize

HIT_SCHEMA = "fingerprint string, k int, id bigint, distance double, rank int"

_CALIBRATION_QUERIES = 400


class _Hits(NamedTuple):
    """Parallel arrays of query row indices, target ids and distances."""

    rows: np.ndarray
    ids: np.ndarray
    distances: np.ndarray

    @classmethod
    def among(
        cls,
        rows: np.ndarray,
        ids: np.ndarray,
        similarity: np.ndarray,
        max_k: int,
        radius: np.ndarray,
    ) -> _Hits:
        """Select each query's top ``max_k`` targets within its radius, plus any possible ties."""
        max_k = min(max_k, len(ids))
        threshold = (
            similarity.max(axis=1)
            if max_k == 1
            else np.partition(similarity, -max_k, axis=1)[:, -max_k]
        )
        threshold = np.maximum(threshold, 1 - radius)
        query_idx, target_idx = np.divmod(
            np.flatnonzero(similarity > threshold[:, None] - 2e-9), len(ids)
        )
        return cls(
            rows[query_idx],
            ids[target_idx],
            similarity_to_distance(similarity[query_idx, target_idx]),
        )

    @classmethod
    def best_of(cls, partial_hits: Iterable[_Hits], k: np.ndarray) -> _Hits:
        """Merge partial results into the top ``k`` hits per query, ordered by query and rank."""
        rows, ids, distances = map(np.concatenate, zip(*partial_hits))
        order = np.lexsort((ids, distances, rows))
        order = order[_rank_within_query(rows[order]) <= k[rows[order]]]
        return cls(rows[order], ids[order], distances[order])

    def columns(self, queries: pa.Table) -> blocks.Columns:
        query_columns = {
            name: queries[name].take(self.rows) for name in ("fingerprint", "k")
        }
        return {
            **query_columns,
            "id": self.ids,
            "distance": self.distances,
            "rank": _rank_within_query(self.rows),
        }


def _rank_within_query(rows: np.ndarray) -> np.ndarray:
    return np.arange(len(rows)) - np.searchsorted(rows, rows) + 1


def _get_radii(queries: pa.Table) -> np.ndarray:
    return (
        np.array(queries["radius"].to_numpy())
        if "radius" in queries.column_names
        else np.full(len(queries), np.inf)
    )


def best_hits(
    queries: pa.Table, target_ids: np.ndarray, similarity: np.ndarray
) -> blocks.Columns:
    """Return each query's top ``k`` targets in a similarity block, excluding those with a similarity of ``-inf``.

    If the queries have a ``radius`` column, targets beyond it are also excluded.
    """
    k = queries["k"].to_numpy()
    candidates = _Hits.among(
        np.arange(len(queries)),
        target_ids,
        similarity,
        int(k.max()),
        _get_radii(queries),
    )
    return _Hits.best_of([candidates], k).columns(queries)


def merge_hits(hits: DataFrame) -> DataFrame:
    """Merge hits from separate blocks, keeping the top ``k`` per query."""
    rank = F.row_number().over(
        Window.partitionBy("fingerprint").orderBy("distance", "id")
    )
    return hits.withColumn("rank", rank).filter("rank <= k")


def _search_block(
    metric: Metric, targets: pa.Table, queries: Iterable[pa.Table]
) -> Iterator[blocks.Columns]:
    targets = targets.sort_by("id")
    active_indices = blocks.get_active_indices(targets["vector"])
    ids = targets["id"].to_numpy()
    target_matrix = metric.place(targets["vector"], active_indices)
    for chunk in blocks.iter_chunks(queries, len(ids)):
        yield best_hits(
            chunk,
            ids,
            metric.similarity(
                metric.place(chunk["vector"], active_indices), target_matrix
            ),
        )


def _search_region(
    metric: Metric, queries: pa.Table, meetings: Iterable[CellProbe]
) -> Iterator[blocks.Columns]:
    """Yield each query's top ``k`` targets across its probed cells, shrinking its radius as hits accumulate."""
    k = queries["k"].to_numpy()
    radius = _get_radii(queries)
    candidates = []
    num_unmerged = 0
    merge_threshold = k.sum()
    for targets, query_rows in meetings:
        active_indices = blocks.get_active_indices(targets["vector"])
        ids = targets["id"].to_numpy()
        target_matrix = metric.place(targets["vector"], active_indices)
        for rows in blocks.iter_chunks(
            [query_rows], 2 * (len(ids) + len(active_indices))
        ):
            similarity = metric.similarity(
                metric.place(queries["vector"].take(rows), active_indices),
                target_matrix,
            )
            in_radius = similarity.max(axis=1) > 1 - radius[rows] - 2e-9
            if len(rows := rows[in_radius]):
                candidates.append(
                    _Hits.among(
                        rows,
                        ids,
                        similarity[in_radius],
                        int(k[rows].max()),
                        radius[rows],
                    )
                )
                num_unmerged += len(candidates[-1].rows)
            if num_unmerged > merge_threshold:
                merged = _Hits.best_of(candidates, k)
                is_kth = _rank_within_query(merged.rows) == k[merged.rows]
                radius[merged.rows[is_kth]], candidates, num_unmerged = (
                    merged.distances[is_kth],
                    [merged],
                    0,
                )
    if candidates:
        yield _Hits.best_of(candidates, k).columns(queries)


def _select_unvisited_cells(
    regions: Regions, geometry: CellGeometry, placed: np.ndarray, reach: pa.Array
) -> np.ndarray:
    """Return a mask of the cells within each query's radius that it has not probed yet."""
    radius, probed = reach.flatten()
    return cells_within(geometry, placed, radius) & ~regions.visited(probed)


def _select_nearest_cells(
    probes: int, geometry: CellGeometry, placed: np.ndarray, k: pa.Array
) -> np.ndarray:
    """Return a mask of each query's ``probes`` nearest cells, extended as needed to cover ``k`` targets."""
    order = geometry.closest_first(placed)
    sizes = geometry.sizes[order]
    is_selected = (sizes.cumsum(axis=1) - sizes < k.to_numpy()[:, None]) | (
        np.arange(order.shape[1]) < probes
    )
    mask = np.zeros((len(placed), len(geometry.sizes)), dtype=bool)
    np.put_along_axis(mask, order, is_selected, axis=1)
    return mask


def _can_broadcast(targets: Points) -> bool:
    """Check whether the targets are small enough to broadcast. Each Python worker holds them all, plus their matrix."""
    dense_size = targets.count * targets.width
    limit = TASK_NUMBERS.of(targets.rows)
    if dense_size > BROADCAST_NUMBERS.of(targets.rows):
        return False
    return (
        dense_size <= limit
        or targets.rows.agg(F.sum(blocks.row_element_count(targets.rows))).first()[0]
        <= limit
    )


class NeighbourIndex:
    """A reusable nearest-neighbour index, built from targets or restored from the ``saved`` tables of an exact index.

    Small target sets are broadcast. Larger ones are partitioned into a tree of cells: a query probes its nearest cell
    and then only the cells that could contain a closer target, so the result is still exact. An ``approximate`` index
    probes only as many of the nearest top-level cells as needed to reach ``recall``, weighting each query by its
    ``copies``. An exact index that had to partition its targets exposes the top-level ``cells`` for reuse.
    """

    def __init__(
        self,
        targets: Points,
        approximate: bool = False,
        recall: float = 0.98,
        saved: Mapping[str, DataFrame] | None = None,
    ):
        self._targets = targets
        self._kernel = partial(_search_block, targets.metric)
        self._recall = recall if approximate else None
        self._tree = None
        self.cells: CellIndex | None = None
        if approximate and targets.count:
            top_cells = CellIndex(targets, math.isqrt(targets.count))
            members = top_cells.members.withColumn("cell", F.col("cell").cast("bigint"))
            self._tree = CellTree(
                members, targets.width, targets.metric, top_cells.geometry, levels=[]
            )
        elif saved and "members" in saved:
            self._tree = CellTree.restored(saved, targets.width, targets.metric)
        elif not _can_broadcast(targets):
            self.cells = CellIndex(targets)
            self._tree = CellTree.grow(self.cells, targets.width)

    def tables(self) -> dict[str, DataFrame]:
        """Return the index tables to persist alongside the targets."""
        return self._tree.tables() if self._tree else {}

    @cached_property
    def _broadcast(self) -> Broadcast:
        df = self._targets.rows
        return df.sparkSession.sparkContext.broadcast(
            df.select("id", "vector").toArrow()
        )

    def prepare(self) -> None:
        """Broadcast the targets eagerly, if applicable, so that the first search does not block on it."""
        if self._tree is None:
            _ = self._broadcast

    def search(self, queries: DataFrame) -> DataFrame:
        columns = ["fingerprint", "vector", "k", *(["copies"] if self._recall else [])]
        queries = repartition_for_parallelism(
            queries.select(*columns), F.xxhash64("fingerprint")
        )
        if self._tree is None:
            hits = blocks.meet_broadcast(
                queries, self._broadcast, self._kernel, HIT_SCHEMA
            )
        else:
            hits = (
                self._search_approximately(queries)
                if self._recall
                else self._search_pruned(queries)
            )
        return hits.drop("k")

    def _visit(self, routed_queries: DataFrame) -> DataFrame:
        members = self._tree.members.select("id", "vector", "cell")
        return blocks.meet_in_cells(
            routed_queries, members, self._tree.cell_count, self._kernel, HIT_SCHEMA
        )

    def _tour(self, materialized_queries: DataFrame) -> DataFrame:
        members = self._tree.members.select("id", "vector", "cell")
        kernel = partial(_search_region, self._tree.metric)
        return self._tree.regions.meet(
            materialized_queries, members, kernel, HIT_SCHEMA
        )

    def _search_pruned(self, queries: DataFrame) -> DataFrame:
        if self._tree.levels:
            return self._search_levels(queries)
        initial_probes = materialize(
            self._tree.with_itineraries(queries, partial(_select_nearest_cells, 1), "k")
        )
        initial_hits = materialize(merge_hits(self._tour(initial_probes)))
        radii = initial_hits.filter("rank = k").selectExpr(
            "fingerprint", "distance AS radius"
        )
        pending = initial_probes.join(radii.hint("shuffle_hash"), "fingerprint")
        pending = pending.selectExpr(
            "fingerprint", "vector", "k", "radius", "struct(radius, stops) AS reach"
        )
        pending = self._tree.travellers(
            pending, partial(_select_unvisited_cells, self._tree.regions), "reach"
        )
        return merge_hits(initial_hits.unionByName(self._tour(pending)))

    def _search_levels(self, queries: DataFrame) -> DataFrame:
        def route_to_leaves(
            df: DataFrame, selector: CellSelector, arg_column: str
        ) -> DataFrame:
            return self._tree.descend(
                self._tree.route(df, selector, arg_column), selector, arg_column
            )

        initial_probes = materialize(
            route_to_leaves(queries, partial(_select_nearest_cells, 1), "k")
        )
        initial_hits = materialize(merge_hits(self._visit(initial_probes)))
        searched = initial_probes.groupBy("fingerprint").agg(
            F.first("vector").alias("vector"),
            F.flatten(F.collect_list("cells")).alias("searched"),
        )
        radii = initial_hits.filter("rank = k").selectExpr(
            "fingerprint", "k", "distance AS radius"
        )
        pending = route_to_leaves(
            searched.join(radii, "fingerprint"), cells_within, "radius"
        )
        pending = pending.selectExpr(
            "fingerprint",
            "vector",
            "k",
            "radius",
            "array_except(cells, searched) AS cells",
        )
        return merge_hits(initial_hits.unionByName(self._visit(materialize(pending))))

    def _search_approximately(self, queries: DataFrame) -> DataFrame:
        """Run an exact search on a sample to calibrate the probe count, then use it for the remaining queries.

        Priority sampling includes every heavily duplicated query. The highest excluded priority is the threshold that
        determines how many copies of unsampled queries each sampled query represents.
        """
        queries = materialize(
            queries.withColumn(
                "priority", F.col("copies") / hash_to_uniform("fingerprint")
            )
        )
        sample = (
            queries.orderBy(F.desc("priority"))
            .limit(_CALIBRATION_QUERIES + 1)
            .toArrow()
        )
        threshold = float(sample["priority"].to_numpy()[_CALIBRATION_QUERIES:].sum())
        exact_hits = materialize(
            self._search_pruned(queries.filter(F.col("priority") > threshold))
        )
        selector = partial(
            _select_nearest_cells,
            self._probes_for_recall(exact_hits, sample, threshold),
        )
        unsampled = materialize(
            self._tree.route(
                queries.filter(F.col("priority") <= threshold), selector, "k"
            )
        )
        return exact_hits.unionByName(merge_hits(self._visit(unsampled)))

    def _probes_for_recall(
        self, exact_hits: DataFrame, sample: pa.Table, threshold: float
    ) -> int:
        """Estimate from the sample's exact hits how many of the nearest cells to probe to reach the target recall."""
        hits_with_cells = exact_hits.join(self._tree.members.select("id", "cell"), "id")
        counts = hits_with_cells.groupBy("fingerprint", "cell").count().collect()
        if not counts:
            return 1
        metric = self._targets.metric
        keys = sample["fingerprint"].to_pylist()
        geometry = CellGeometry(*self._tree.geometry.value, metric)
        probe_order = dict(
            zip(
                keys,
                geometry.closest_first(
                    metric.place(sample["vector"], self._targets.width)
                ),
            )
        )
        weights = dict(
            zip(keys, np.maximum(threshold - sample["copies"].to_numpy(), 0))
        )
        cum_hits = sum(
            hits * weights[query] * (probe_order[query] == cell)
            for query, cell, hits in counts
        ).cumsum()
        return int(np.searchsorted(cum_hits, self._recall * cum_hits[-1])) + 2
