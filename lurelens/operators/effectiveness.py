"""Measure the effectiveness of the defences from HTTP response status codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurelens.functions.time import floor_time
from lurelens.operators.density import NOISE
from lurelens.operators.lookup import look_up
from lurelens.operators.rollups import describe_clusters
from lurelens.operators.windows import MODEL_WINDOWS, WINDOW_KEY

# HTTP status code for each request outcome.
OUTCOME_STATUSES = {"blocked": 403, "limited": 429, "served": 200}


def compute_stop_rates(
    requests: DataFrame, clusters: DataFrame, cluster_map: DataFrame
) -> DataFrame:
    """Compute stop rates by traffic ``category`` and severity, both per log (``scope`` log) and across all logs.

    ``clusters`` maps windows to a ``cluster_id``; unmatched windows count as noise. For known-good traffic,
    ``stop_rate`` is the false-positive rate. ``unstopped_clients`` counts the clients that were never blocked or
    rate-limited within the group.
    """
    outcome_counts = (
        F.count_if(F.col("status") == status).alias(name)
        for name, status in OUTCOME_STATUSES.items()
    )
    windows = requests.withColumn(
        "window_start", floor_time("ts", MODEL_WINDOWS.seconds)
    )
    windows = windows.groupBy("log_name", *WINDOW_KEY).agg(
        F.count("*").alias("requests"), *outcome_counts
    )
    windows = windows.join(
        clusters.select(*WINDOW_KEY, "cluster_id"), WINDOW_KEY, "left"
    ).fillna({"cluster_id": NOISE})

    noise_cluster = requests.sparkSession.range(NOISE, NOISE + 1)
    annotations = describe_clusters(
        clusters.select("cluster_id").union(noise_cluster).distinct(), cluster_map
    )
    windows = look_up(
        windows,
        annotations.selectExpr("cluster_id", "cluster_label AS category", "severity"),
        "cluster_id",
    )
    scoped_windows = windows.selectExpr(
        "* EXCEPT (log_name)",
        "stack(2, 'log', log_name, 'all', '') AS (scope, log_name)",
    )

    group_keys = ["scope", "log_name", "category", "severity"]
    sum_exprs = [F.sum(name).alias(name) for name in ("requests", *OUTCOME_STATUSES)]
    return (
        scoped_windows.groupBy(*group_keys, "client_ip")
        .agg(*sum_exprs)
        .groupBy(*group_keys)
        .agg(
            *sum_exprs,
            F.expr("sum(blocked + limited) / sum(requests) AS stop_rate"),
            F.count("*").alias("clients"),
            F.expr("count_if(blocked + limited = 0) AS unstopped_clients"),
        )
    )
