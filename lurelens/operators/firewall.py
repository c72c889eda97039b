"""Match firewall rules, recommend new ones from triage results, and replay rules against historical traffic.

A rule has the form ``ip eq V``, ``path eq V`` or ``path contains V``, where V is a literal. If several active rules
match a request, the lowest id takes precedence. Unsupported rules are treated as inactive and never raise an error.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurelens.functions.time import floor_time, parse_run_id
from lurelens.operators.lookup import look_up, prefilter_by_key_hash
from lurelens.operators.rollups import RUN_CLUSTER_KEY
from lurelens.operators.substrings import join_on_substring
from lurelens.operators.triage import BENIGN_SEVERITY
from lurelens.operators.windows import (
    MODEL_WINDOWS,
    WINDOW_KEY,
    join_windows,
    drop_counters,
)
from lurelens.sources.scratch import materialize

RULE_SCHEMA = "rule_id bigint, action string, paused boolean, expression string"
TARGET = ["target_kind", "target"]

# SQL fragments: a predicate for blocking actions, and the exact-match rule expression for a target.
IS_BLOCK = "firewall_action IN ('block_ip', 'block_path')"
BLOCK_EXPRESSION = "concat(target_kind, ' eq ', target) AS expression"

_EXPRESSION = r"(?s)^(ip eq|path eq|path contains) (.+)\z"


def _is_active() -> Column:
    is_enabled = F.expr(
        "NOT paused <=> true AND action IN ('block', 'challenge', 'allow')"
    )
    return F.coalesce(is_enabled & F.col("expression").rlike(_EXPRESSION), F.lit(False))


def _parse_conditions(rules: DataFrame) -> DataFrame:
    """Parse each distinct active expression into ``test`` and ``value``, keeping its lowest ``rule_id``."""
    distinct_rules = (
        rules.filter(_is_active())
        .groupBy("expression")
        .agg(F.min("rule_id").alias("rule_id"))
    )
    match_type, value = (
        F.regexp_extract("expression", _EXPRESSION, group) for group in (1, 2)
    )
    return distinct_rules.withColumns({"test": match_type, "value": value})


def find_matching_rules(targets: DataFrame, rules: DataFrame) -> DataFrame:
    """Return every ``expression`` that matches each IP address or path, with its lowest ``rule_id``.

    ``targets`` should be deduplicated and materialised.
    """
    conditions = _parse_conditions(rules)
    columns = [*targets.columns, "expression", "rule_id"]
    exact_matches = targets.selectExpr("*", BLOCK_EXPRESSION).join(
        conditions, "expression"
    )
    substring_rules = conditions.filter("test = 'path contains'").withColumnRenamed(
        "value", "literal"
    )
    substring_matches = join_on_substring(
        targets.filter("target_kind = 'path'"), F.col("target"), substring_rules
    )
    return exact_matches.select(*columns).union(substring_matches.select(*columns))


def with_first_rule(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the ``rule_id`` of the first active rule that matches each row's ``target_kind`` and ``target``."""
    matches = find_matching_rules(materialize(df.select(*TARGET).distinct()), rules)
    return look_up(
        df,
        matches.groupBy(*TARGET).agg(F.min("rule_id").alias("rule_id")),
        TARGET,
        "left",
    )


def _count_path_requests(slices: DataFrame, *keys: str) -> DataFrame:
    request_paths = slices.select(*keys, F.explode("paths").alias("http_path"))
    return request_paths.groupBy(*keys, "http_path").agg(F.count("*").alias("requests"))


def _explode_targets(traffic: DataFrame) -> DataFrame:
    """Expand each row into two: one with its IP address as the target and one with its path."""
    return traffic.selectExpr(
        "*", "stack(2, 'ip', client_ip, 'path', http_path) AS (target_kind, target)"
    )


def select_firewall_targets(
    queue: DataFrame, predictions: DataFrame, slices: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return the targets (site, paths or IP addresses) of each queued action, with any rule that already matches.

    A rate limit targets the cluster's most requested path, and a path block targets the requested paths that contain
    an operator-defined pattern. Both fall back to client IPs if no path matches. A challenge targets the whole site,
    and all other actions target client IPs.
    """

    def ascii_lower(text: Column | str) -> Column:
        return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)

    action_cols = [*RUN_CLUSTER_KEY, "severity", "firewall_action"]
    actions = materialize(
        queue.select(
            *action_cols, "patterns", F.expr("get(top_paths, 0).http_path AS top_path")
        )
    )
    windows = predictions.select(*WINDOW_KEY, *RUN_CLUSTER_KEY)
    queued_windows = materialize(
        look_up(windows, actions.select(*RUN_CLUSTER_KEY), RUN_CLUSTER_KEY, "left_semi")
    )
    queued_slices = join_windows(
        prefilter_by_key_hash(drop_counters(slices), queued_windows, WINDOW_KEY),
        queued_windows,
    )
    traffic = look_up(
        _count_path_requests(queued_slices, *RUN_CLUSTER_KEY, "client_ip"),
        actions,
        RUN_CLUSTER_KEY,
    )
    matches_pattern = F.exists(
        "patterns",
        lambda pattern: (pattern != "")
        & ascii_lower("http_path").contains(ascii_lower(pattern)),
    )
    is_target_path = F.expr("firewall_action = 'rate_limit' AND http_path = top_path")
    is_target_path |= F.expr("firewall_action = 'block_path'") & matches_pattern
    traffic = materialize(
        traffic.withColumn("aimed", is_target_path).drop("patterns", "top_path")
    )

    path_clusters = (
        traffic.filter("aimed")
        .selectExpr(*RUN_CLUSTER_KEY, "true AS by_path")
        .distinct()
    )
    targeted_traffic = look_up(traffic, path_clusters, RUN_CLUSTER_KEY, "left").filter(
        "aimed OR by_path IS NULL"
    )
    targets = targeted_traffic.groupBy(
        *action_cols,
        F.expr(
            "if(aimed, 'path', if(firewall_action = 'challenge_all', 'site', 'ip')) AS target_kind"
        ),
        F.expr(
            "if(aimed, http_path, if(firewall_action = 'challenge_all', '*', client_ip)) AS target"
        ),
    )
    count_exprs = (
        F.sum("requests").alias("requests"),
        F.countDistinct("client_ip").alias("clients"),
    )
    targets = materialize(targets.agg(*count_exprs))
    return with_first_rule(targets, rules).select(*targets.columns, "rule_id")


def recommend_blocks(targets: DataFrame, requests: DataFrame) -> DataFrame:
    """Return one row per IP or path that any run would block, counting requests since its first recommendation.

    ``operation`` is create if no rule matches the target, exempt if an allow rule does, and covered otherwise.
    ``targets`` must include that rule's ``action``. Recommendations are made at the end of a window, so requests are
    pre-aggregated by target and window before the join with the blocks, which may be too large to broadcast.
    """
    blocks = targets.filter(IS_BLOCK).groupBy(*TARGET, "rule_id", "action")
    blocks = blocks.agg(
        F.countDistinct("run_id").alias("runs"),
        F.min("run_id").alias("first_run"),
        F.max("run_id").alias("last_run"),
        F.sum("requests").alias("requests"),
    )
    advised_at = F.timestamp_seconds(
        F.unix_seconds(parse_run_id("first_run")) + MODEL_WINDOWS.seconds
    )
    blocks = materialize(blocks.withColumn("advised_at", advised_at))
    candidates = prefilter_by_key_hash(_explode_targets(requests), blocks, TARGET)
    request_counts = materialize(
        candidates.groupBy(
            *TARGET, floor_time("ts", MODEL_WINDOWS.seconds).alias("since")
        ).count()
    )
    later_counts = look_up(
        request_counts, blocks.select(*TARGET, "advised_at"), TARGET
    ).filter("since >= advised_at")
    return blocks.join(
        later_counts.groupBy(*TARGET).agg(F.sum("count").alias("count")), TARGET, "left"
    ).selectExpr(
        *TARGET,
        BLOCK_EXPRESSION,
        "CASE WHEN rule_id IS NULL THEN 'create' WHEN action = 'allow' THEN 'exempt' ELSE 'covered' END AS operation",
        *blocks.drop(*TARGET, "action").columns,
        "coalesce(count, 0) AS later_requests",
    )


def decide_blocks(targets: DataFrame, created_blocks: DataFrame) -> DataFrame:
    """Determine the ``operation`` for each run's targets, given the ``created_run`` of automatically created blocks.

    Operator-defined rules take precedence: ``operation`` is exempt or covered as in ``recommend_blocks``. Otherwise
    it is create for the run that the block was created for, and kept for any other run.
    """
    operation_sql = """
        CASE WHEN action = 'allow' THEN 'exempt' WHEN rule_id IS NOT NULL THEN 'covered'
        WHEN run_id = created_run THEN 'create' ELSE 'kept' END AS operation"""
    created_run_sql = "if(created_run <= run_id, created_run, NULL) AS created_run"
    joined = look_up(targets, created_blocks, TARGET, "left")
    return joined.selectExpr(
        "run_id", *TARGET, "requests", "rule_id", operation_sql, created_run_sql
    )


def replay_rules(
    slices: DataFrame, clustered: DataFrame, cluster_map: DataFrame, rules: DataFrame
) -> DataFrame:
    """Replay the rules against historical traffic, counting the requests that each ``matched`` and ``decided``.

    ``clients`` and ``benign`` count the distinct clients and benign requests among those decided. A request is benign
    if the operators have annotated its window's own cluster as known-good.
    """
    benign_clusters = cluster_map.filter(f"severity = '{BENIGN_SEVERITY}'").selectExpr(
        "cluster_id", "true AS known_good"
    )
    benign_windows = look_up(clustered, benign_clusters, "cluster_id").select(
        *WINDOW_KEY, "known_good"
    )
    traffic = materialize(
        _count_path_requests(
            join_windows(drop_counters(slices), benign_windows, "left"),
            "client_ip",
            "known_good",
        )
    )
    targets = materialize(
        _explode_targets(traffic)
        .groupBy(*TARGET)
        .agg(F.sum("requests").alias("requests"))
    )
    matches = materialize(find_matching_rules(targets, rules))
    for kind, column in {"ip": "client_ip", "path": "http_path"}.items():
        matches_by_target = matches.filter(f"target_kind = '{kind}'").groupBy(
            F.col("target").alias(column)
        )
        traffic = look_up(
            traffic,
            matches_by_target.agg(F.min("rule_id").alias(f"{kind}_rule")),
            column,
            "left",
        )
    decision_counts = traffic.groupBy(
        F.least("ip_rule", "path_rule").alias("rule_id")
    ).agg(
        F.sum("requests").alias("decided"),
        F.countDistinct("client_ip").alias("clients"),
        F.expr("sum(requests) FILTER (WHERE known_good) AS benign"),
    )
    match_counts = matches.groupBy("expression").agg(
        F.lit(True).alias("active"), F.sum("requests").alias("matched")
    )
    count_cols = ["matched", "decided", "clients", "benign"]
    rule_stats = look_up(
        rules.withColumn("active", _is_active()),
        match_counts,
        ["expression", "active"],
        "left",
    )
    return (
        rule_stats.join(decision_counts, "rule_id", "left")
        .select("rule_id", "action", "active", *count_cols)
        .fillna(0, count_cols)
    )
