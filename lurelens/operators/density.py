"""Exact, distributed HDBSCAN under cosine or Euclidean distance.

Follows Campello, Moulavi and Sander, "Density-based clustering based on hierarchical density estimates"
(2013). Parameter sets evaluated together share one neighbour search and one spanning tree per neighbour count.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lurelens.operators.hierarchy import choose_clusters, condense, level
from lurelens.operators.lookup import look_up
from lurelens.operators.metrics import COSINE, Metric
from lurelens.operators.points import Points, deduplicate_vectors
from lurelens.operators.reachability import (
    DEFAULT_MIN_SAMPLES,
    reachability_trees,
    with_core_distances,
)
from lurelens.sources.scratch import materialize, materialize_result

NOISE = -1


class DensityParams(NamedTuple):
    """HDBSCAN parameters. ``min_samples`` is the k used for core distances; ``None`` uses ``min_cluster_size``."""

    min_cluster_size: int = 50
    min_samples: int | None = DEFAULT_MIN_SAMPLES

    @property
    def neighbour_number(self) -> int:
        return self.min_samples or self.min_cluster_size


DEFAULT_SETTING = DensityParams()


def _build_weighted_spanning_trees(
    points: Points, neighbour_counts: Sequence[int]
) -> DataFrame:
    """Build the spanning trees, with the duplicate count of each edge's endpoints.

    Each duplicated point also gets a self-loop weighted by its core distance.
    """
    points = with_core_distances(points, neighbour_counts)
    self_loops = points.rows.filter("copies > 1").selectExpr(
        "id AS src", "id AS dst", "posexplode(cores) AS (graph, weight)"
    )
    edges = reachability_trees(points).unionByName(self_loops)
    for endpoint in ("src", "dst"):
        edges = edges.join(
            points.rows.selectExpr(f"id AS {endpoint}", f"copies AS {endpoint}_size"),
            endpoint,
        )
    return materialize(edges)


def cluster_points(points: Points, param_grid: Sequence[DensityParams]) -> DataFrame:
    """Return each point's ``cluster_id`` and cluster ``persistence`` for every parameter set.

    Parameter sets are numbered from 1. Clusters are numbered from 0 in order of their earliest window; noise is -1.
    """
    if any(
        params.min_cluster_size < 2 or params.neighbour_number < 1
        for params in param_grid
    ):
        raise ValueError(
            "min_cluster_size must be at least 2 and min_samples at least 1"
        )
    point_settings = points.rows.selectExpr(
        f"explode(sequence(1, {len(param_grid)})) AS setting_no", "id"
    )
    window_count = points.rows.agg(F.sum("copies")).first()[0] or 0
    neighbour_counts = sorted(
        {
            params.neighbour_number
            for params in param_grid
            if params.neighbour_number < window_count
        }
    )
    if not neighbour_counts:
        return point_settings.selectExpr(
            "*", f"bigint({NOISE}) AS cluster_id", "double(NULL) AS persistence"
        )

    min_sizes_by_graph = {
        graph: [
            (setting_no, params.min_cluster_size)
            for setting_no, params in enumerate(param_grid, 1)
            if params.neighbour_number == k
        ]
        for graph, k in enumerate(neighbour_counts)
    }
    edges = _build_weighted_spanning_trees(points, neighbour_counts)
    max_levels = dict(
        edges.groupBy("graph").agg(F.expr(level("min(weight)"))).collect()
    )
    max_levels_sql = ", ".join(
        f"{setting_no}, {max_levels[graph]!r}D"
        for graph in min_sizes_by_graph
        for setting_no, _ in min_sizes_by_graph[graph]
    )

    clustered = materialize(choose_clusters(condense(edges, min_sizes_by_graph)))
    cluster_id = (
        F.row_number().over(Window.partitionBy("setting_no").orderBy("earliest")) - 1
    )
    earliest_ids = clustered.groupBy("setting_no", "chosen").agg(
        F.min("id").alias("earliest")
    )
    assignments = look_up(
        clustered,
        earliest_ids.withColumn("cluster_id", cluster_id),
        ["setting_no", "chosen"],
    )
    return point_settings.join(assignments, ["setting_no", "id"], "left").selectExpr(
        "setting_no",
        "id",
        f"bigint(coalesce(cluster_id, {NOISE})) AS cluster_id",
        f"stability / members / map({max_levels_sql})[setting_no] AS persistence",
    )


def _get_labels_by_fingerprint(points: Points, assignments: DataFrame) -> DataFrame:
    return points.rows.join(assignments, "id").select(
        "fingerprint", "cluster_id", "persistence"
    )


def _with_labels(vectors: DataFrame, labels: DataFrame) -> DataFrame:
    return look_up(vectors, labels, "fingerprint").select(
        *vectors.columns, "cluster_id", "persistence"
    )


def with_clusters(
    vectors: DataFrame, points: Points, assignments: DataFrame
) -> DataFrame:
    """Add ``cluster_id`` and ``persistence`` to each window from the point assignments of one parameter set."""
    return _with_labels(vectors, _get_labels_by_fingerprint(points, assignments))


def cluster_by_density(
    vectors: DataFrame,
    width: int,
    params: DensityParams = DEFAULT_SETTING,
    metric: Metric = COSINE,
) -> DataFrame:
    """Add each window's ``cluster_id`` and its cluster's ``persistence``, which is null for noise."""

    def compute_labels() -> DataFrame:
        points = deduplicate_vectors(vectors, width, metric=metric)
        return _get_labels_by_fingerprint(points, cluster_points(points, [params]))

    return _with_labels(
        vectors, materialize_result(vectors.sparkSession, compute_labels)
    )
