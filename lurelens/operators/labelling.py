"""Assign labels and severities to clusters by matching their top paths against regex rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurelens.functions.regex_literals import folded, extract_required_literals
from lurelens.functions.severity import TICKET_PRIORITIES, severity_rank
from lurelens.operators.density import NOISE
from lurelens.operators.lookup import look_up
from lurelens.operators.ordering import number_rows
from lurelens.operators.relational import collect_in_order, top_n_per_group
from lurelens.operators.substrings import join_on_substring

UNMATCHED_LABEL = "Uncategorized / miscellaneous scanning"
UNSEEN_LABEL = "Unknown / New"
DEFAULT_SEVERITY = "LOW"

_IGNORE_CASE = "(?iU)"


def match_rules(paths: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each distinct row to the rules matching its ``http_path``, adding ``rule_order`` and ``pattern``.

    ``pattern`` is the rule's first matching pattern. A pattern is evaluated only on paths that contain one of its
    required literals, so the paths are scanned once regardless of the number of rules. Patterns that are null or do
    not compile match nothing.
    """
    regex_expr = f"concat('{_IGNORE_CASE}', pattern)"
    patterns = (
        rules.selectExpr("rule_order", "posexplode(patterns) AS (pattern_no, pattern)")
        .filter(
            f"pattern IS NOT NULL AND try_reflect('java.util.regex.Pattern', 'compile', {regex_expr}) IS NOT NULL"
        )
        .withColumn("literals", extract_required_literals("pattern"))
        .selectExpr("* EXCEPT (literals)", "explode(literals) AS literal")
    )
    matches = join_on_substring(paths, folded("http_path"), patterns).filter(
        f"http_path RLIKE {regex_expr}"
    )
    return matches.groupBy(*paths.columns, "rule_order").agg(
        F.min_by("pattern", "pattern_no").alias("pattern")
    )


def score_rules(top_paths: DataFrame, rules: DataFrame) -> DataFrame:
    """Score each rule that matches a cluster by the share of top-path hits it covers.

    Reaching the rule's ``min_hits`` adds a bonus that dominates the other score terms.
    """
    totals = top_paths.groupBy("cluster_id").agg(F.sum("hits").alias("total"))
    match_stats = (
        match_rules(top_paths, rules)
        .groupBy("cluster_id", "rule_order")
        .agg(
            F.sum("hits").alias("hits"),
            F.count("*").alias("matched_paths"),
            F.expr(
                "array_join(sort_array(collect_set(pattern)), ', ') AS matched_patterns"
            ),
        )
    )
    return (
        match_stats.join(totals, "cluster_id")
        .join(rules, "rule_order")
        .withColumn("coverage", F.expr("hits / (total + 1e-9)"))
        .withColumn(
            "score",
            F.expr("if(hits >= min_hits, 10, 0) + 5 * coverage + 0.1D * matched_paths"),
        )
        .select(
            "cluster_id",
            "rule_order",
            "label",
            "hits",
            "matched_paths",
            "matched_patterns",
            "coverage",
            "score",
        )
    )


def label_clusters(
    top_paths: DataFrame,
    rules: DataFrame,
    top_n: int = 3,
    min_score_ratio: float = 0.35,
) -> DataFrame:
    """Label each cluster with its highest-scoring rule.

    Other rules in the ``top_n`` become secondary labels if they reach ``min_score_ratio`` of the best score.
    """
    best = top_n_per_group(
        score_rules(top_paths, rules),
        ["cluster_id"],
        [F.desc("score"), "rule_order"],
        top_n,
        "place",
    )
    ranked = best.groupBy("cluster_id").agg(
        collect_in_order("place", F.struct(*best.columns)).alias("ranked")
    )
    secondary_expr = f"filter(ranked, rule -> rule.place > 1 AND rule.score / (best.score + 1e-9) >= {min_score_ratio}D)"
    return (
        top_paths.select("cluster_id")
        .distinct()
        .join(ranked.withColumn("best", F.expr("ranked[0]")), "cluster_id", "left")
        .selectExpr(
            "cluster_id",
            "best.rule_order",
            f"coalesce(best.label, '{UNMATCHED_LABEL}') AS cluster_label",
            "round(least(coalesce(best.coverage, 0) + if(best.hits >= 10, 0.15D, 0), 1), 3) AS label_conf",
            "coalesce(best.matched_patterns, '') AS matched_patterns",
            f"concat_ws('; ', {secondary_expr}.label) AS secondary_labels",
        )
    )


def rate_severity(labelled_clusters: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the severity, ticket priority and description of each cluster's primary rule."""
    ratings = rules.select("rule_order", "severity", "ticket_priority", "description")
    rated_clusters = labelled_clusters.join(ratings, "rule_order", "left").selectExpr(
        *labelled_clusters.columns,
        f"cluster_id = {NOISE} AS is_noise",
        f"coalesce(severity, '{DEFAULT_SEVERITY}') AS severity",
        f"if(severity IS NULL, '{TICKET_PRIORITIES[DEFAULT_SEVERITY]}', ticket_priority) AS ticket_priority",
        "description",
    )
    return rated_clusters.withColumn("severity_rank", severity_rank("severity"))


def with_review_order(rated_clusters: DataFrame) -> DataFrame:
    """Add ``review_order``, ranking clusters by highest severity and then by highest label confidence."""
    numbered = number_rows(
        rated_clusters,
        ["severity_rank", F.desc("label_conf"), "cluster_id"],
        "review_order",
    )
    return numbered.withColumn("review_order", F.col("review_order").cast("int"))


def draft_cluster_map(rated_clusters: DataFrame) -> DataFrame:
    """Build a new model's initial cluster map for operators to refine. Cluster ids are not stable across models."""
    return rated_clusters.selectExpr(
        "cluster_id",
        "cluster_label AS label",
        "severity",
        "array_remove(split(matched_patterns, ', '), '') AS patterns",
        "ticket_priority",
        "string(NULL) AS firewall_action",
        "CAST(NULL AS array<float>) AS embedding",
    )


def attach_labels(windows: DataFrame, rated_clusters: DataFrame) -> DataFrame:
    """Enrich each window with its cluster's label, confidence, secondary labels and severity."""
    labels = rated_clusters.select(
        "cluster_id", "cluster_label", "label_conf", "secondary_labels", "severity"
    )
    return look_up(windows, labels, "cluster_id", "left").select(
        *windows.columns, *labels.columns[1:]
    )


def with_predicted_label(
    assignments: DataFrame, labelled_clusters: DataFrame
) -> DataFrame:
    """Add ``pred_label``: the assigned cluster's label, or ``UNSEEN_LABEL`` for clusters not seen in training."""
    labels = labelled_clusters.selectExpr("cluster_id", "cluster_label AS pred_label")
    return look_up(assignments, labels, "cluster_id", "left").fillna(
        {"pred_label": UNSEEN_LABEL}
    )


def count_predicted_labels(
    assignments: DataFrame, labelled_clusters: DataFrame
) -> DataFrame:
    """Count windows and clusters per predicted label."""
    cluster_sizes = with_predicted_label(
        assignments.groupBy("cluster_id").count(), labelled_clusters
    )
    return cluster_sizes.groupBy("pred_label").agg(
        F.sum("count").alias("windows"), F.count("*").alias("clusters")
    )
