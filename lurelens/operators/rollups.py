"""Aggregate scoring runs by cluster, as flat rows and as one nested document per run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurelens.operators.density import NOISE
from lurelens.operators.profiles import cluster_path_hits, top_paths
from lurelens.operators.relational import (
    collect_in_order,
    with_column_evaluated_once,
    join_locally_if_tiny,
)
from lurelens.operators.windows import STATUS_COLUMNS, TRACKED_STATUSES

RUN_CLUSTER_KEY = ["run_id", "cluster_id"]
ROLLUP_COLUMNS = [
    "cluster_label",
    "severity",
    "patterns",
    "windows",
    "avg_strength",
    *STATUS_COLUMNS,
    "top_paths",
]
ROLLUP_PATHS = 10

ROLLUP_SCHEMA = f"""
    run_id string, cluster_id bigint, cluster_label string, severity string, patterns array<string>,
    windows bigint, avg_strength double, {", ".join(f"{name} bigint" for name in STATUS_COLUMNS)},
    top_paths array<struct<http_path: string, hits: bigint>>"""

_DOCUMENT_SCHEMA_TEMPLATE = """
    generated_at string,
    source string,
    summary struct<total_windows: bigint, noise_windows: bigint, noise_rate: double, avg_strength: double>,
    clusters array<struct<
        cluster: bigint, cluster_label: string, severity: string, patterns: array<string>, windows: bigint,
        avg_strength: double, top_paths: map<string, {hits}>, status_totals: map<string, bigint>>>"""
DOCUMENT_SCHEMA = _DOCUMENT_SCHEMA_TEMPLATE.format(hits="bigint")


def with_cluster_entry(df: DataFrame, cluster_map: DataFrame) -> DataFrame:
    """Add the matching cluster map row as the struct ``entry``, falling back to the noise entry, then to null."""
    entries = cluster_map.select(
        "cluster_id", F.struct(*cluster_map.drop("cluster_id").columns).alias("entry")
    )
    fallback = entries.filter(f"cluster_id = {NOISE}").select("entry").scalar()
    return df.join(entries, "cluster_id", "left").withColumn(
        "entry", F.coalesce("entry", fallback)
    )


def describe_clusters(df: DataFrame, cluster_map: DataFrame) -> DataFrame:
    """Add ``cluster_label``, ``severity`` and ``patterns`` from the cluster map."""
    cluster_metadata = cluster_map.select("cluster_id", "label", "severity", "patterns")
    return with_cluster_entry(df, cluster_metadata).selectExpr(
        *df.columns,
        "coalesce(entry.label, 'Unknown') AS cluster_label",
        "coalesce(entry.severity, 'Investigate') AS severity",
        "coalesce(array_compact(entry.patterns), array()) AS patterns",
    )


def summarize_runs(predictions: DataFrame) -> DataFrame:
    """Compute the window counts, noise rate and mean cluster strength per run."""
    return predictions.groupBy("run_id").agg(
        F.count("*").alias("total_windows"),
        F.expr(f"count_if(cluster_id = {NOISE}) AS noise_windows"),
        F.expr(f"count_if(cluster_id = {NOISE}) / count(*) AS noise_rate"),
        F.avg("cluster_strength").alias("avg_strength"),
    )


def build_cluster_rollups(
    predictions: DataFrame, slices: DataFrame, cluster_map: DataFrame
) -> DataFrame:
    """Aggregate to one row per run and cluster; ``top_paths`` is an ordered array of ``(http_path, hits)``.

    Slices that already have ``run_id`` and the predicted ``cluster_id`` are counted without a join.
    """
    path_hits = cluster_path_hits(
        slices, None if "run_id" in slices.columns else predictions, RUN_CLUSTER_KEY
    )
    totals = predictions.groupBy(*RUN_CLUSTER_KEY).agg(
        F.count("*").alias("windows"),
        F.avg("cluster_strength").alias("avg_strength"),
        *[F.expr(f"sum({name}) AS {name}") for name in STATUS_COLUMNS],
    )
    paths = (
        top_paths(path_hits, ROLLUP_PATHS, RUN_CLUSTER_KEY)
        .groupBy(*RUN_CLUSTER_KEY)
        .agg(
            collect_in_order("path_rank", F.struct("http_path", "hits")).alias(
                "top_paths"
            )
        )
    )
    rollups = join_locally_if_tiny(totals, paths, RUN_CLUSTER_KEY)
    return describe_clusters(rollups, cluster_map).select(
        *RUN_CLUSTER_KEY, *ROLLUP_COLUMNS
    )


def top_paths_text(limit: int = ROLLUP_PATHS) -> Column:
    """Format a rollup's first ``limit`` top paths as space-separated ``path=hits`` items."""
    items = f"transform(slice(top_paths, 1, {limit}), top -> concat(top.http_path, '=', top.hits))"
    return F.array_join(F.expr(items), " ")


def with_text_lists(rollups: DataFrame) -> DataFrame:
    """Format the ``patterns`` and ``top_paths`` arrays as strings for display."""
    return rollups.withColumns(
        {"patterns": F.array_join("patterns", ", "), "top_paths": top_paths_text()}
    )


def nest_rollups(rollups: DataFrame, summaries: DataFrame, source: str) -> DataFrame:
    """Build one ``DOCUMENT_SCHEMA`` row per run, with its clusters in ascending ID order."""
    sorted_rollups = collect_in_order(
        "cluster_id", F.struct("cluster_id", *ROLLUP_COLUMNS)
    ).alias("ordered")
    status_totals_sql = ", ".join(
        f"'{status}', item.status_{status}" for status in TRACKED_STATUSES
    )
    clusters_sql = f"""
        transform(ordered, item -> struct(
            item.cluster_id AS cluster, item.cluster_label, item.severity, item.patterns, item.windows,
            item.avg_strength, map_from_entries(item.top_paths) AS top_paths, map({status_totals_sql}) AS status_totals))"""
    return join_locally_if_tiny(
        summaries, rollups.groupBy("run_id").agg(sorted_rollups), ["run_id"]
    ).select(
        F.col("run_id").alias("generated_at"),
        F.lit(source).alias("source"),
        F.struct("total_windows", "noise_windows", "noise_rate", "avg_strength").alias(
            "summary"
        ),
        F.expr(clusters_sql).alias("clusters"),
    )


def flatten_rollups(json_df: DataFrame) -> DataFrame:
    """Parse the JSON documents in ``value`` into ``build_cluster_rollups`` rows, with each run's source and summary.

    The JSON parser rejects very long keys, so a client could make a whole run unreadable with one long path. Such
    keys are swapped with their hit counts during parsing and marked with a leading space, which no path contains.
    """
    swapped_json = F.regexp_replace(
        "value", r'("(?:[^"\\]|\\.){10000,}+")\s*:\s*([0-9]+)', '" $2":$1'
    )
    documents = with_column_evaluated_once(
        json_df,
        "document",
        F.from_json(swapped_json, _DOCUMENT_SCHEMA_TEMPLATE.format(hits="string")),
    )
    sorted_paths_sql = """
        sort_array(transform(map_entries(item.top_paths), top -> struct(
            -bigint(if(startswith(top.key, ' '), top.key, top.value)) AS fewer,
            if(startswith(top.key, ' '), top.value, top.key) AS http_path)))"""
    return documents.select(
        "document.*", F.explode("document.clusters").alias("item")
    ).selectExpr(
        "generated_at AS run_id",
        "item.cluster AS cluster_id",
        "source",
        *[
            f"summary.{name}"
            for name in ("total_windows", "noise_windows", "noise_rate")
        ],
        "summary.avg_strength AS run_avg_strength",
        *[
            f"item.{name}"
            for name in (
                "cluster_label",
                "severity",
                "patterns",
                "windows",
                "avg_strength",
            )
        ],
        *[
            f"coalesce(item.status_totals['{status}'], 0) AS status_{status}"
            for status in TRACKED_STATUSES
        ],
        f"transform({sorted_paths_sql}, top -> struct(top.http_path, -top.fewer AS hits)) AS top_paths",
    )
