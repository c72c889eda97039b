"""CSV archive of predictions, partitioned by scoring run so each run can be read or replaced independently::

    <root>/run_id=20260205T100500Z/revision=<write timestamp>~<token>/part-*.csv

Storing a run again adds a revision to its partition, and readers use the latest committed revision. Storing or
fetching a run never lists the whole archive or accesses another run's files.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lurelens.functions.periods import Period
from lurelens.functions.time import parse_run_id
from lurelens.operators.density import NOISE
from lurelens.operators.relational import is_tiny
from lurelens.sources import filesystem
from lurelens.sources.results import (
    CSV_OPTIONS,
    PREDICTION_FILE_TYPES,
    to_prediction_file_rows,
    parse_file_column,
)
from lurelens.sources.revisions import Revision, list_committed_revisions
from lurelens.sources.scratch import materialize
from lurelens.sources.tables import empty_table

_RUN_ID_PATTERN = re.compile("[0-9]{8}T[0-9]{6}Z")
_TEXT_SCHEMA = ", ".join(
    f"{name} string" for name in (*PREDICTION_FILE_TYPES, "run_id", "revision")
)


@dataclass(frozen=True)
class RunArchive:
    spark: SparkSession
    root: str

    @classmethod
    def beside(cls, spark: SparkSession, results_dir: str) -> RunArchive:
        """Return the archive located under the scoring results directory."""
        return cls(spark, f"{results_dir}/runs")

    def store(self, predictions: DataFrame, token: str = "") -> None:
        """Write complete runs, skipping the write if this idempotency ``token`` is already committed.

        ``predictions`` must include complete array columns. Each run is written as one file with a header,
        or as several if it is too large for a single task.
        """
        if Revision.under(self.spark, self.root, token):
            return
        df = to_prediction_file_rows(predictions, "run_id")
        revision = Revision.new(token)
        df = df.coalesce(1) if is_tiny(df) else df.hint("rebalance", "run_id")
        revision.writer(df, "run_id").options(**CSV_OPTIONS).csv(self.root)
        filesystem.publish_text(self.spark, revision.marker(self.root), "")

    def _scan(self, run_ids: Sequence[str]) -> DataFrame:
        committed = list_committed_revisions(
            self.spark, self.root, [f"run_id={run_id}" for run_id in run_ids]
        )
        latest_paths = {
            run: revision.folder(self.root, run)
            for revision, runs in committed.items()
            for run in runs
        }
        reader = self.spark.read.options(**CSV_OPTIONS, basePath=self.root)
        raw_df = (
            reader.csv(list(latest_paths.values()), _TEXT_SCHEMA)
            if latest_paths
            else empty_table(self.spark, _TEXT_SCHEMA)
        )
        typed_df = raw_df.withColumns(
            {name: parse_file_column(name) for name in PREDICTION_FILE_TYPES}
        )
        return typed_df.withColumnRenamed("cluster", "cluster_id")

    def fetch(self, *run_ids: str) -> DataFrame:
        """Read the given runs' windows with their ``run_id`` and ``cluster_id``. Missing runs return no rows."""
        if not all(map(_RUN_ID_PATTERN.fullmatch, run_ids)):
            raise ValueError(
                f"run ids look like 20260205T100500Z, unlike some of {run_ids}"
            )
        return self._scan(run_ids).drop("revision")

    def listing(self) -> DataFrame:
        """List each archived run with its ``location`` and summary statistics, using a single scan of the files.

        ``idle_slots`` counts the five-minute periods between a run and its ``previous_run``.
        Both are null for the first run.
        """
        window_expr = f"array(struct('' AS kind, '' AS item, request_count AS requests, cluster_id = {NOISE} AS noise))"
        items_template = "transform(array_distinct({0}), item -> struct('{0}' AS kind, item, 0L AS requests, false AS noise))"
        items = self._scan(["*"]).selectExpr(
            "run_id",
            "revision",
            f"inline(concat({window_expr}, {items_template.format('paths')}, {items_template.format('uas')}))",
        )
        agg_exprs = (
            F.count("*").alias("uses"),
            F.count_if("noise").alias("noise"),
            F.sum("requests").alias("requests"),
        )
        runs = (
            items.groupBy("run_id", "revision", "kind", "item")
            .agg(*agg_exprs)
            .groupBy("run_id", "revision")
        )
        runs = materialize(
            runs.agg(
                F.expr("sum(uses) FILTER (WHERE kind = '') AS windows"),
                F.sum("noise").alias("noise_windows"),
                F.sum("requests").alias("requests"),
                F.expr("count_if(kind = 'paths') AS distinct_paths"),
                F.expr("count_if(kind = 'uas') AS distinct_agents"),
            )
        )
        location = F.format_string("run_id=%s/revision=%s", "run_id", "revision").alias(
            "location"
        )
        previous_run = (
            F.lag("run_id").over(Window.orderBy("run_id")).alias("previous_run")
        )
        idle_slots = (
            Period.slot(parse_run_id("run_id"))
            - Period.slot(parse_run_id("previous_run"))
            - 1
        )
        return runs.select(
            "run_id", location, *runs.columns[2:], previous_run
        ).withColumn("idle_slots", idle_slots)
