"""Build the context an analyst needs to triage a scoring run."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lurelens.operators.model import TrafficModel
from lurelens.operators.ordering import running_sum
from lurelens.operators.profiles import profile_clusters
from lurelens.operators.relational import collect_in_order, cross_join_items
from lurelens.operators.rollups import with_text_lists
from lurelens.operators.windows import (
    COUNT_COLUMNS,
    RATIO_COLUMNS,
    WINDOW_KEY,
    join_windows,
    drop_counters,
    with_texts,
)

TRIAGE_COLUMNS = [
    *WINDOW_KEY,
    *COUNT_COLUMNS,
    *RATIO_COLUMNS,
    "path_text",
    "agent_text",
    "cluster_id",
    "cluster_strength",
]


def to_json_column(columns: Sequence[str]) -> Column:
    return F.to_json(
        F.struct(*columns), {"ignoreNullFields": "false", "timeZone": "UTC"}
    )


def cluster_history(model: TrafficModel, paths: int = 3) -> DataFrame:
    """Return each cluster's statistics and top paths from training."""
    top_paths = (
        model.top_paths.filter(f"path_rank <= {paths}")
        .groupBy("cluster_id")
        .agg(
            collect_in_order("path_rank", F.struct("http_path", "hits")).alias(
                "top_paths"
            )
        )
    )
    profiles = profile_clusters(model.exemplars, ["request_count", "ratio_4xx"])
    return profiles.drop("share").join(top_paths, "cluster_id")


def build_analyst_context(
    predictions: DataFrame,
    slices: DataFrame,
    rollups: DataFrame,
    history: DataFrame,
    cluster_map: DataFrame,
    firewall_rules: DataFrame | None = None,
) -> DataFrame:
    """Build up to five context blocks per run, with one JSON item per row so that large runs are never truncated.

    The blocks are training history, rollup, predictions, severities and, if provided, the active firewall rules.
    The first column of ``firewall_rules`` must be a unique key.
    """
    runs = predictions.select("run_id").distinct()

    def to_items(
        df: DataFrame, key: str, content_cols: Sequence[str], *passthrough_cols: str
    ) -> DataFrame:
        return df.select(
            *passthrough_cols,
            F.col(key).alias("item_key"),
            to_json_column(content_cols).alias("content"),
        )

    def with_item_numbers(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "item_no",
            F.row_number().over(Window.partitionBy("run_id").orderBy("item_key")),
        )

    def replicate_per_run(df: DataFrame) -> DataFrame:
        return with_item_numbers(
            cross_join_items(runs, to_items(df, df.columns[0], df.columns))
        )

    numbered = running_sum(
        predictions.withColumn("one", F.lit(1)),
        ["run_id"],
        ["client_ip"],
        "one",
        "item_no",
    )
    windows = with_texts(join_windows(drop_counters(slices), numbered))
    blocks = {
        "history": replicate_per_run(history),
        "rollup": with_item_numbers(
            to_items(with_text_lists(rollups), "cluster_id", rollups.columns, "run_id")
        ),
        "predictions": to_items(
            windows, "client_ip", TRIAGE_COLUMNS, "run_id", "item_no"
        ),
        "severities": replicate_per_run(cluster_map.drop("embedding")),
    }
    if firewall_rules is not None:
        blocks["firewall_rules"] = replicate_per_run(firewall_rules)
    block_dfs = [
        df.selectExpr(
            "run_id",
            f"{block_no} AS block_no",
            "bigint(item_no) AS item_no",
            f"'{block_name}' AS block_name",
            "string(item_key) AS item_key",
            "content",
        )
        for block_no, (block_name, df) in enumerate(blocks.items(), 1)
    ]
    return reduce(DataFrame.union, block_dfs)
