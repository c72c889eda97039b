"""Identify the clusters that need attention in each run and choose their firewall actions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lurelens.functions.severity import TICKET_PRIORITIES, severity_rank
from lurelens.operators.labelling import match_rules
from lurelens.operators.model import TrafficModel
from lurelens.operators.rollups import (
    RUN_CLUSTER_KEY,
    describe_clusters,
    with_cluster_entry,
)

BENIGN_SEVERITY = "INFO"
ANOMALY_SEVERITY = "HIGH"
DEFAULT_ACTION = "block_ip"


def with_activity(
    rollups: DataFrame, predictions: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Add request volume, error ratios and any ``extra_aggs`` per run and cluster."""
    activity = predictions.groupBy(*RUN_CLUSTER_KEY).agg(
        F.sum("request_count").alias("request_count"),
        F.expr(
            "sum(status_401 + status_403 + status_404) / sum(request_count) AS ratio_4xx"
        ),
        F.avg("request_count").alias("mean_requests"),
        F.avg("ratio_4xx").alias("mean_ratio_4xx"),
        *extra_aggs,
    )
    return rollups.join(activity, RUN_CLUSTER_KEY)


def _find_new_serious_matches(
    benign_clusters: DataFrame, training_paths: DataFrame, rules: DataFrame
) -> DataFrame:
    """Find runs and clusters whose top paths match a high or critical rule the cluster did not match in training."""
    current_paths = benign_clusters.selectExpr(
        *RUN_CLUSTER_KEY, "explode(top_paths.http_path) AS http_path"
    )
    baseline_paths = training_paths.selectExpr(
        "string(NULL) AS run_id", "cluster_id", "http_path"
    )
    severe_matches = match_rules(
        current_paths.union(baseline_paths),
        rules.filter("severity IN ('HIGH', 'CRITICAL')"),
    )
    return (
        severe_matches.filter("run_id IS NOT NULL")
        .join(
            severe_matches.filter("run_id IS NULL"),
            ["cluster_id", "rule_order"],
            "left_anti",
        )
        .selectExpr(*RUN_CLUSTER_KEY, "true AS shifted")
        .distinct()
    )


def detect_benign_anomalies(
    activity: DataFrame,
    model: TrafficModel,
    rules: DataFrame,
    max_ratio_4xx: float = 0.05,
    volume_factor: float = 2,
) -> DataFrame:
    """Check benign clusters for attack indicators, with one flag per indicator.

    The indicators are requests for secrets files, a high 4xx ratio, volume far above the training baseline, and
    new matches of high or critical rules.
    """
    benign_clusters = activity.filter(f"severity = '{BENIGN_SEVERITY}'")
    baseline = model.exemplars.groupBy("cluster_id").agg(
        F.avg("request_count").alias("baseline_requests")
    )
    volume_spike_sql = (
        f"round(mean_requests, 9) > round({volume_factor}D * baseline_requests, 9)"
    )
    return (
        benign_clusters.join(baseline, "cluster_id", "left")
        .join(
            _find_new_serious_matches(benign_clusters, model.top_paths, rules),
            RUN_CLUSTER_KEY,
            "left",
        )
        .selectExpr(
            *RUN_CLUSTER_KEY,
            "mean_requests",
            "mean_ratio_4xx",
            "baseline_requests",
            "exists(top_paths, top -> contains(lower(top.http_path), '.env')) AS secrets_flag",
            f"round(mean_ratio_4xx, 9) > {max_ratio_4xx}D AS error_flag",
            f"coalesce({volume_spike_sql}, false) AS volume_flag",
            "shifted IS NOT NULL AS shift_flag",
        )
        .withColumn(
            "anomalous",
            F.expr("secrets_flag OR error_flag OR volume_flag OR shift_flag"),
        )
    )


def build_triage_queue(
    activity: DataFrame, anomalies: DataFrame, cluster_map: DataFrame
) -> DataFrame:
    """Order each run's clusters by severity and pick one firewall action for each.

    Benign clusters without anomalies are filtered out. The firewall allows one rate limit per run, and
    ``challenge_all`` is reserved for critical clusters.
    """
    anomalous_clusters = anomalies.filter("anomalous").select(
        *RUN_CLUSTER_KEY, "anomalous"
    )
    triage_columns = {
        "benign_anomaly": F.expr("anomalous IS NOT NULL"),
        "severity": F.expr(f"if(anomalous, '{ANOMALY_SEVERITY}', severity)"),
        "priority": F.expr(
            f"if(anomalous, '{TICKET_PRIORITIES[ANOMALY_SEVERITY]}', entry.ticket_priority)"
        ),
        "wanted": F.col("entry.firewall_action"),
    }
    queue_window = Window.partitionBy("run_id").orderBy("severity_rank", "cluster_id")
    queue_columns = {
        "queue_position": F.row_number().over(queue_window),
        "rate_limits": F.count_if(F.col("wanted") == "rate_limit").over(queue_window),
    }
    action_unavailable_sql = """wanted IS NULL
        OR wanted = 'challenge_all' AND severity != 'CRITICAL'
        OR wanted = 'rate_limit' AND rate_limits > 1"""
    return (
        with_cluster_entry(activity, cluster_map.drop("embedding"))
        .join(anomalous_clusters, RUN_CLUSTER_KEY, "left")
        .filter(f"severity != '{BENIGN_SEVERITY}' OR anomalous")
        .withColumns(triage_columns)
        .withColumn("severity_rank", severity_rank("severity"))
        .withColumns(queue_columns)
        .withColumn(
            "firewall_action",
            F.expr(f"if({action_unavailable_sql}, '{DEFAULT_ACTION}', wanted)"),
        )
        .drop("anomalous", "wanted", "rate_limits")
    )


def client_action_levels(predictions: DataFrame, cluster_map: DataFrame) -> DataFrame:
    """Aggregate activity per client and cluster, adding each client's total requests and highest severity."""
    activity = predictions.groupBy("client_ip", "cluster_id").agg(
        F.count("*").alias("windows"),
        F.sum("request_count").alias("requests"),
        F.min("window_start").alias("first_window"),
        F.max("window_start").alias("last_window"),
    )
    client_window = Window.partitionBy("client_ip")
    highest_severity = F.min(F.struct(severity_rank("severity"), "severity")).over(
        client_window
    )
    return describe_clusters(activity, cluster_map).select(
        *activity.columns,
        "severity",
        F.sum("requests").over(client_window).alias("client_requests"),
        highest_severity["severity"].alias("action_level"),
    )
