"""Detect paths requested in new traffic but not seen in training, an early indicator of unknown attacks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurelens.operators.density import NOISE
from lurelens.operators.labelling import match_rules
from lurelens.operators.lookup import look_up, prefilter_by_key_hash
from lurelens.operators.windows import (
    MODEL_WINDOWS,
    WINDOW_KEY,
    join_windows,
    drop_counters,
)
from lurelens.sources.scratch import materialize


def _requested_paths(slices: DataFrame, windows: DataFrame) -> DataFrame:
    matched_slices = join_windows(
        drop_counters(slices), windows.select(*WINDOW_KEY), "left_semi"
    )
    return matched_slices.select(
        F.explode(F.array_distinct("paths")).alias("http_path")
    ).distinct()


def find_novel_paths(
    requests: DataFrame,
    slices: DataFrame,
    training_windows: DataFrame,
    predictions: DataFrame,
    rules: DataFrame,
) -> DataFrame:
    """Return request statistics for each path that appears in a predicted window but in no training window.

    ``rule_label`` is the label of the first rule that matches the path, or null if none does. Novel paths are
    identified from the requests' window ``slices`` to avoid shuffling the requests for known paths.
    """
    unseen = materialize(
        _requested_paths(slices, predictions).subtract(
            _requested_paths(slices, training_windows)
        )
    )
    candidates = prefilter_by_key_hash(
        MODEL_WINDOWS.requests_in_windows(requests), unseen, ["http_path"]
    )
    candidates = materialize(
        candidates.groupBy(*WINDOW_KEY, "http_path").agg(
            F.count("*").alias("hits"),
            F.expr("count_if(status = 200) AS served"),
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
        )
    )
    path_hits = look_up(candidates, unseen, "http_path", "left_semi")
    stats = look_up(
        path_hits, predictions.select(*WINDOW_KEY, "run_id", "cluster_id"), WINDOW_KEY
    ).groupBy("http_path")
    stats = materialize(
        stats.agg(
            F.sum("hits").alias("requests"),
            F.countDistinct("client_ip").alias("clients"),
            F.countDistinct("run_id").alias("runs"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.expr(f"sum(if(cluster_id = {NOISE}, hits, 0)) AS noise_requests"),
            F.sum("served").alias("served"),
        )
    )
    rule_matches = match_rules(stats.select("http_path"), rules).groupBy("http_path")
    rule_labels = rules.selectExpr("rule_order", "label AS rule_label")
    path_labels = look_up(
        rule_matches.agg(F.min("rule_order").alias("rule_order")),
        rule_labels,
        "rule_order",
    )
    return stats.join(path_labels.drop("rule_order"), "http_path", "left")
