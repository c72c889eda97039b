"""Readers for cluster labeling rules and operator annotations on deployed clusters."""

from __future__ import annotations

import tomllib
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurelens.functions.severity import TICKET_PRIORITIES
from lurelens.sources import filesystem
from lurelens.sources.tables import empty_table, is_parquet, create_local_df

RULE_SCHEMA = (
    "rule_order bigint, label string, patterns array<string>, min_hits int, severity string, "
    "ticket_priority string, description string"
)
CLUSTER_ENTRY_FIELDS = (
    "label string, severity string, patterns array<string>, ticket_priority string, "
    "firewall_action string, embedding array<float>"
)
CLUSTER_MAP_SCHEMA = f"cluster_id bigint, {CLUSTER_ENTRY_FIELDS}"


def default_rules(spark: SparkSession) -> DataFrame:
    """Load the built-in rules for common attacks on public web servers."""
    config = tomllib.loads(
        resources.files(__package__).joinpath("default_rules.toml").read_text()
    )
    rows = [
        (
            rule_order,
            rule["label"],
            rule["patterns"],
            rule["min_hits"],
            rule["severity"],
            TICKET_PRIORITIES[rule["severity"]],
            rule.get("description"),
        )
        for rule_order, rule in enumerate(config["rule"], 1)
    ]
    return create_local_df(spark, rows, RULE_SCHEMA)


def read_rules(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Read rules from a Parquet table or a JSON array, or return the built-in rules if no path is given."""
    if path is None:
        return default_rules(spark)
    reader = spark.read.schema(RULE_SCHEMA)
    return (
        reader.parquet(path)
        if is_parquet(path)
        else reader.json(path, multiLine=True, mode="FAILFAST")
    )


def read_cluster_map(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Read cluster annotations from a Parquet table or a JSON object keyed by cluster ID.

    Returns an empty DataFrame if ``path`` is omitted or does not exist.
    """
    if path is None or not filesystem.exists(spark, path):
        return empty_table(spark, CLUSTER_MAP_SCHEMA)
    if is_parquet(path):
        return spark.read.schema(CLUSTER_MAP_SCHEMA).parquet(path)
    parsed_map = F.from_json(
        "value", f"map<string,struct<{CLUSTER_ENTRY_FIELDS}>>", {"mode": "FAILFAST"}
    )
    entries = spark.read.text(path, wholetext=True).select(F.posexplode(parsed_map))
    by_cluster = entries.groupBy(F.expr("try_cast(key AS bigint) AS cluster_id"))
    latest_entries = by_cluster.agg(F.max_by("value", "pos").alias("entry")).filter(
        "cluster_id IS NOT NULL"
    )
    return latest_entries.select("cluster_id", "entry.*")
