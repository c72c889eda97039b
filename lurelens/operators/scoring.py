"""Assign new windows to known clusters, or to noise when they are too far from all of them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurelens.functions.time import format_run_id, utc_day
from lurelens.limits import BROADCAST_ROWS
from lurelens.operators import blocks
from lurelens.operators.density import NOISE
from lurelens.operators.lookup import look_up
from lurelens.operators.neighbours import NeighbourIndex
from lurelens.operators.ordering import with_percentile
from lurelens.operators.points import Points, deduplicate_vectors
from lurelens.operators.relational import top_n_per_group
from lurelens.operators.windows import WINDOW_KEY, WINDOW_ORDER
from lurelens.sources.scratch import materialize

NOISE_PERCENTILE = 0.85


class SavedIndex(NamedTuple):
    """The tables of an exact ``ExemplarIndex`` and its number of distinct ``points``."""

    tables: dict[str, DataFrame]
    points: int


class ExemplarIndex:
    """Nearest-neighbour index over the training windows. Pass ``saved`` to reuse an index without rebuilding it."""

    def __init__(
        self,
        exemplars: DataFrame,
        width: int,
        approximate: bool = False,
        saved: SavedIndex | None = None,
    ):
        if saved:
            self._points = Points(saved.tables["points"], width, saved.points)
        else:
            self._points = deduplicate_vectors(exemplars, width, carry=["cluster_id"])
        self._index = NeighbourIndex(
            self._points, approximate, saved=saved and saved.tables
        )

    def prepare(self) -> None:
        self._index.prepare()

    def for_saving(self) -> SavedIndex:
        """Return the tables to persist. Vectors are stored once: with the cell members if any, else with the points."""
        cell_tables = self._index.tables()
        points = self._points.rows.drop("vector") if cell_tables else self._points.rows
        return SavedIndex({"points": points, **cell_tables}, self._points.count)

    def nearest(self, vectors: DataFrame) -> DataFrame:
        """Add the neighbour's key, ``cluster_id`` and ``distance``; ties go to the earliest training window."""
        queries = vectors.groupBy("fingerprint").agg(
            F.first("vector").alias("vector"),
            F.lit(1).alias("k"),
            F.count("*").alias("copies"),
        )
        neighbour_metadata = self._points.rows.selectExpr(
            "id",
            "client_ip AS neighbour_ip",
            "window_start AS neighbour_start",
            "cluster_id",
        )
        return look_up(
            vectors,
            self._index.search(queries)
            .join(neighbour_metadata, "id")
            .drop("id", "rank"),
            "fingerprint",
        )


def apply_noise_threshold(
    assignments: DataFrame,
    group_by: Sequence[str] = (),
    percentile: float = NOISE_PERCENTILE,
    threshold: float | None = None,
) -> DataFrame:
    """Label windows as noise when their ``distance`` exceeds their group's percentile or a fixed ``threshold``.

    Adds the applied ``threshold`` and a ``gated`` flag. Window slices are labelled in place and keep their arrays;
    a sliced window counts once towards the percentile.
    """
    if threshold is None:
        window_distance = (
            F.when(F.col("slice") == 0, F.col("distance"))
            if "slice" in assignments.columns
            else F.col("distance")
        )
        with_threshold = with_percentile(
            assignments.withColumn("_once", window_distance),
            group_by,
            "_once",
            percentile,
        ).drop("_once")
    else:
        with_threshold = assignments.withColumn("threshold", F.lit(float(threshold)))
    flagged = with_threshold.withColumn(
        "gated", F.expr("coalesce(distance > threshold, true)")
    )
    return flagged.withColumn("cluster_id", F.expr(f"if(gated, {NOISE}, cluster_id)"))


def predict_by_run(matches: DataFrame, threshold: float | None = None) -> DataFrame:
    """Apply the noise threshold per run (one ``window_start``) and add ``run_id`` and ``cluster_strength``."""
    predictions = apply_noise_threshold(matches, ["window_start"], threshold=threshold)
    return predictions.withColumns(
        {
            "run_id": format_run_id("window_start"),
            "cluster_strength": F.expr("1 - distance"),
        }
    )


def approximate_daily_thresholds(
    matches: DataFrame, percentile: float = NOISE_PERCENTILE
) -> DataFrame:
    """Estimate each day's noise threshold with a quantile sketch, with an exact count of the windows above it."""
    daily_distances = matches.select(
        utc_day("window_start").alias("traffic_day"), "distance"
    )
    approx_threshold = F.percentile_approx(
        "distance", percentile, accuracy=10_000
    ).alias("threshold")
    thresholds = daily_distances.groupBy("traffic_day").agg(approx_threshold)
    count_exprs = (
        F.count("*").alias("windows"),
        F.expr("count_if(distance > threshold) AS windows_above"),
    )
    daily_counts = (
        look_up(daily_distances, thresholds, "traffic_day")
        .groupBy("traffic_day", "threshold")
        .agg(*count_exprs)
    )
    return daily_counts.select("traffic_day", "windows", "threshold", "windows_above")


def _find_nearest_centre(
    centres: pa.Table, places: Iterable[pa.Table]
) -> Iterator[blocks.Columns]:
    centres = centres.sort_by("cluster_id")
    for chunk in blocks.iter_chunks(places, len(centres)):
        deltas = (
            chunk[axis].to_numpy()[:, None] - centres[axis].to_numpy()
            for axis in ("x", "y")
        )
        distances = np.hypot(*deltas).round(6)
        yield {
            "fingerprint": chunk["fingerprint"],
            "distance": distances.min(axis=1),
            "nearest_cluster": centres["cluster_id"].take(distances.argmin(axis=1)),
        }


def assign_nearest_centroid(
    training_windows: DataFrame, new_windows: DataFrame
) -> DataFrame:
    """Assign projected windows to the nearest cluster centroid in ``x`` and ``y``, then apply the noise threshold."""
    clusters = training_windows.filter(f"cluster_id != {NOISE}").groupBy("cluster_id")
    centroids = materialize(clusters.agg(F.avg("x").alias("x"), F.avg("y").alias("y")))
    query_points = new_windows.select("fingerprint", "x", "y").distinct()
    schema = "fingerprint string, distance double, nearest_cluster bigint"
    if centroids.count() <= BROADCAST_ROWS.of(centroids):
        broadcast_centroids = centroids.sparkSession.sparkContext.broadcast(
            centroids.toArrow()
        )
        nearest = blocks.meet_broadcast(
            query_points, broadcast_centroids, _find_nearest_centre, schema
        )
    else:
        cell_queries = query_points.selectExpr("*", "array(0) AS cells")
        cell_centroids = centroids.selectExpr("*", "0 AS cell")
        candidates = blocks.meet_in_cells(
            cell_queries, cell_centroids, 1, _find_nearest_centre, schema
        ).groupBy("fingerprint")
        nearest = candidates.agg(
            F.expr("min(struct(distance, nearest_cluster)) AS best")
        ).select("fingerprint", "best.*")
    assignments = look_up(new_windows, nearest, "fingerprint", "left")
    return apply_noise_threshold(
        assignments.withColumn("cluster_id", F.col("nearest_cluster"))
    )


def build_neighbour_graph(
    vectors: DataFrame, width: int, neighbours: int = 5, approximate: bool = False
) -> DataFrame:
    """Build the k-nearest-neighbour graph of the windows, without self-edges. Identical vectors rank first."""
    k_with_self = neighbours + 1
    points = deduplicate_vectors(vectors, width)
    matches = NeighbourIndex(points, approximate).search(
        points.rows.withColumn("k", F.lit(k_with_self))
    )
    earliest_windows = (
        top_n_per_group(
            vectors.select("fingerprint", *WINDOW_KEY),
            ["fingerprint"],
            WINDOW_ORDER,
            k_with_self,
            "copy_no",
        )
        .join(points.rows.select("fingerprint", "id"), "fingerprint")
        .selectExpr(
            "id", "window_start AS neighbour_start", "client_ip AS neighbour_ip"
        )
    )
    top_k_sql = f"slice(sort_array(collect_list(struct(distance, neighbour_start, neighbour_ip))), 1, {k_with_self})"
    candidates = (
        matches.join(earliest_windows, "id")
        .groupBy("fingerprint")
        .agg(F.expr(f"{top_k_sql} AS candidates"))
    )
    exclude_self_sql = "filter(candidates, other -> other.neighbour_ip != client_ip OR other.neighbour_start != window_start)"
    edges = look_up(vectors, candidates, "fingerprint").selectExpr(
        *WINDOW_KEY,
        f"posexplode(slice({exclude_self_sql}, 1, {neighbours})) AS (place, link)",
    )
    return edges.selectExpr(
        *WINDOW_KEY,
        "place + 1 AS neighbour_rank",
        "link.neighbour_ip",
        "link.neighbour_start",
        "link.distance",
    )
