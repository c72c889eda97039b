"""Cluster profiles: sizes, feature means, top paths and sample windows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lurelens.operators.density import NOISE
from lurelens.operators.lookup import look_up
from lurelens.operators.relational import (
    join_summary,
    collect_in_order,
    cross_join_items,
    top_n_per_group,
)
from lurelens.operators.windows import (
    WINDOW_KEY,
    WINDOW_ORDER,
    join_windows,
    drop_counters,
    without_lists,
)
from lurelens.sources.scratch import materialize

PROFILE_COLUMNS = (
    "request_count",
    "unique_paths",
    "status_401",
    "status_403",
    "status_429",
    "avg_response_size",
    "ratio_4xx",
)
LABELLING_PATHS = 50


def profile_clusters(
    clustered_df: DataFrame, columns: Sequence[str] = PROFILE_COLUMNS
) -> DataFrame:
    """Return each cluster's ``windows`` count, ``share`` of all windows, and unweighted mean of each column."""
    mean_exprs = [F.expr(f"avg({name}) AS mean_{name}") for name in columns]
    profiles = clustered_df.groupBy("cluster_id").agg(
        F.count("*").alias("windows"), *mean_exprs
    )
    return join_summary(
        profiles, profiles.selectExpr("sum(windows) AS total")
    ).selectExpr(
        "cluster_id",
        "windows",
        "round(windows / total, 4) AS share",
        *[f"mean_{name}" for name in columns],
    )


def cluster_sizes(clustered_df: DataFrame) -> DataFrame:
    return profile_clusters(clustered_df, columns=())


def cluster_path_hits(
    slices: DataFrame,
    clustered_df: DataFrame | None,
    keys: Sequence[str] = ("cluster_id",),
) -> DataFrame:
    """Count requests per cluster and path from the path arrays of window slices.

    If ``clustered_df`` is ``None``, ``slices`` must already contain the key columns.
    """
    keyed_df = (
        slices
        if clustered_df is None
        else join_windows(
            drop_counters(slices), clustered_df.select(*WINDOW_KEY, *keys)
        )
    )
    exploded_df = keyed_df.select(*keys, F.explode("paths").alias("http_path"))
    return exploded_df.groupBy(*keys, "http_path").agg(F.count("*").alias("hits"))


def count_cluster_paths(requests: DataFrame, clustered_df: DataFrame) -> DataFrame:
    """Count windowed requests per cluster and path in one pass, pre-aggregating to reduce floods before the join."""
    window_hits = requests.groupBy(*WINDOW_KEY, "http_path").agg(
        F.count("*").alias("hits")
    )
    clustered_hits = look_up(
        window_hits, clustered_df.select(*WINDOW_KEY, "cluster_id"), WINDOW_KEY
    )
    return clustered_hits.groupBy("cluster_id", "http_path").agg(
        F.sum("hits").alias("hits")
    )


def top_paths(
    hits: DataFrame, top_n: int = LABELLING_PATHS, keys: Sequence[str] = ("cluster_id",)
) -> DataFrame:
    """Return the most requested paths per key, breaking ties by ascending path."""
    ranked_df = top_n_per_group(
        hits, keys, [F.desc("hits"), "http_path"], top_n, "path_rank"
    )
    return ranked_df.select(*keys, "path_rank", "http_path", "hits")


def approximate_top_paths(
    requests: DataFrame,
    clustered_df: DataFrame,
    top_n: int = LABELLING_PATHS,
    max_items_tracked: int = 10_000,
) -> DataFrame:
    """Estimate the top paths with frequent-items sketches to avoid shuffling by path.

    The error in hits is less than ``3 / max_items_tracked`` of the cluster's requests. Falls back to exact
    counts for clusters whose paths are all so rare that the sketch retains too few of them.
    """
    joined_df = look_up(
        requests, clustered_df.select(*WINDOW_KEY, "cluster_id"), WINDOW_KEY
    )
    sketch_expr = F.expr(
        f"approx_top_k(http_path, {top_n}, {max_items_tracked}) AS top"
    )
    sketches = materialize(
        joined_df.groupBy("cluster_id").agg(
            F.count("*").alias("cluster_requests"), sketch_expr
        )
    )
    is_complete = f"size(top) = {top_n} OR aggregate(top, 0L, (total, path) -> total + path.count) = cluster_requests"
    hits = sketches.filter(is_complete).selectExpr(
        "cluster_id", "inline(top) AS (http_path, hits)"
    )
    incomplete_sketches = sketches.filter(f"NOT ({is_complete})")
    if not incomplete_sketches.isEmpty():
        fallback_requests = look_up(
            joined_df, incomplete_sketches.select("cluster_id"), "cluster_id"
        )
        hits = hits.union(fallback_requests.groupBy("cluster_id", "http_path").count())
    return top_paths(hits, top_n).join(sketches.drop("top"), "cluster_id")


def _count_cluster_requests(hits: DataFrame) -> DataFrame:
    return hits.groupBy("cluster_id").agg(F.sum("hits").alias("cluster_requests"))


def endpoint_shares(hits: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top paths of each non-noise cluster, with their percentage of the cluster's total requests."""
    hits = hits.filter(f"cluster_id != {NOISE}")
    top_hits = top_paths(hits, top_n).join(_count_cluster_requests(hits), "cluster_id")
    return top_hits.withColumn("pct", F.expr("100 * hits / cluster_requests"))


def endpoint_matrix(hits: DataFrame, num_paths: int = 20) -> DataFrame:
    """Build a matrix of clusters by most requested paths in three modes, with one row per heatmap cell.

    ``count`` holds raw hits. The other two exclude noise when selecting paths: ``row_pct`` normalises each
    cluster to 100 over those paths, and ``cluster_pct`` is the percentage of the cluster's total requests.
    """
    totals = _count_cluster_requests(hits)
    not_noise = f"cluster_id != {NOISE}"

    def build_cells(candidate_hits: DataFrame) -> DataFrame:
        path_totals = candidate_hits.groupBy("http_path").agg(
            F.sum("hits").alias("hits")
        )
        columns = top_paths(path_totals, num_paths, keys=()).selectExpr(
            "path_rank AS column_no", "http_path"
        )
        return (
            cross_join_items(totals, columns)
            .join(hits, ["cluster_id", "http_path"], "left")
            .fillna({"hits": 0})
        )

    pct_cells = build_cells(hits.filter(not_noise))
    row_total = F.sum("hits").over(Window.partitionBy("cluster_id"))
    modes = {
        "count": (build_cells(hits), F.expr("double(hits)")),
        "row_pct": (pct_cells, F.try_divide(100 * F.col("hits"), row_total)),
        "cluster_pct": (
            pct_cells.filter(not_noise),
            F.expr("round(100 * hits / cluster_requests, 1)"),
        ),
    }
    mode_dfs = [
        df.select(
            F.lit(mode).alias("mode"),
            "cluster_id",
            "column_no",
            "http_path",
            cell_expr.alias("cell"),
        )
        for mode, (df, cell_expr) in modes.items()
    ]
    return reduce(DataFrame.unionByName, mode_dfs)


def pivot_endpoint_matrix(matrix: DataFrame, mode: str) -> DataFrame:
    """Pivot one mode of ``endpoint_matrix`` to one row per cluster and one column per path.

    Columns are named like ``3 /login``; the number avoids collisions between paths that differ only in case.
    """
    cells = matrix.filter(F.col("mode") == mode)
    columns = sorted(cells.select("column_no", "http_path").distinct().collect())
    pivoted_df = (
        cells.groupBy("cluster_id")
        .pivot("column_no", [rank for rank, _ in columns])
        .agg(F.first("cell"))
    )
    return pivoted_df.toDF("cluster_id", *[f"{rank} {path}" for rank, path in columns])


def get_cluster_samples(
    clustered_slices: DataFrame, num_samples: int = 20, preview_length: int = 120
) -> DataFrame:
    """Return the earliest windows of each cluster, with a preview of their paths."""
    windows = without_lists(clustered_slices).select(
        "cluster_id", *WINDOW_KEY, "request_count"
    )
    samples = materialize(
        top_n_per_group(windows, ["cluster_id"], WINDOW_ORDER, num_samples, "sample_no")
    )
    slice_previews = collect_in_order(
        "slice", F.substring(F.array_join("paths", " "), 1, preview_length)
    )
    return (
        samples.join(
            drop_counters(clustered_slices).filter(f"slice <= {preview_length}"),
            WINDOW_KEY,
        )
        .groupBy("cluster_id", "sample_no", *WINDOW_KEY, "request_count")
        .agg(
            F.substring(F.array_join(slice_previews, " "), 1, preview_length).alias(
                "path_preview"
            )
        )
    )
