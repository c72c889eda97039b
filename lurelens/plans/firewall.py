"""Store a copy of the firewall rule list and replay rules on historical traffic. The firewall is never called."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurelens.functions.periods import Period
from lurelens.operators.effectiveness import compute_stop_rates
from lurelens.operators.firewall import (
    BLOCK_EXPRESSION,
    IS_BLOCK,
    RULE_SCHEMA,
    TARGET,
    recommend_blocks,
    decide_blocks,
    select_firewall_targets,
    replay_rules,
)
from lurelens.operators.lookup import look_up
from lurelens.operators.model import TrafficModel
from lurelens.operators.ordering import number_rows
from lurelens.operators.relational import join_summary
from lurelens.operators.scoring import predict_by_run
from lurelens.operators.windows import MODEL_WINDOWS, WINDOW_KEY, build_window_slices
from lurelens.plans.ingest import read_requests
from lurelens.plans.triage import TriageDesk, read_scored_runs
from lurelens.sources.models import ModelStore
from lurelens.sources.results import ScoringResults
from lurelens.sources.revisions import RevisionTable
from lurelens.sources.rules import read_cluster_map
from lurelens.sources.scratch import materialize, materialize_with_count
from lurelens.sources.tables import Paths


class RuleList:
    """The latest operator-supplied rules (``given``) and the automatically created block rules.

    The two are stored separately, so a new operator list overwrites the old one without removing the blocks.
    """

    def __init__(
        self, spark: SparkSession, root: str, operator_rules: DataFrame | None = None
    ):
        operator_table = RevisionTable(spark, f"{root}/given", RULE_SCHEMA, key=())
        self.given = (
            operator_table.read()
            if operator_rules is None
            else operator_table.write(operator_rules).rows()
        )
        self._created = RevisionTable(
            spark,
            f"{root}/created",
            "target_kind string, target string, created_run string",
        )

    def created(self) -> DataFrame:
        """Return each blocked target with the run that triggered its block."""
        return self._created.read()

    def block(self, recommendations: DataFrame) -> None:
        """Create a block for each target that has none, attributed to the earliest ``run_id`` that recommends it."""
        first_runs = recommendations.groupBy(*TARGET).agg(
            F.min("run_id").alias("created_run")
        )
        new_blocks, count = materialize_with_count(
            first_runs.join(self.created(), TARGET, "left_anti")
        )
        if count:
            self._created.write(new_blocks)

    def rules(self) -> DataFrame:
        """Return the full rule list, with blocks numbered in creation order after the highest operator rule id."""
        blocks = number_rows(self.created(), ["created_run", *TARGET], "place")
        blocks = join_summary(
            blocks, self.given.selectExpr("coalesce(max(rule_id), 0) AS highest")
        )
        return self.given.union(
            blocks.selectExpr("highest + place", "'block'", "false", BLOCK_EXPRESSION)
        )


def _get_block_targets(
    results_path: str,
    context: TriageDesk,
    rules: DataFrame,
    period: Period | None = None,
) -> DataFrame:
    """Return the targets that triage recommends blocking, with the id and ``action`` of any matching rule."""
    spark = rules.sparkSession
    runs = read_scored_runs(spark, results_path, period=period)
    windows = ScoringResults(spark, results_path).matches.read(period)
    targets = select_firewall_targets(
        context.queue(runs).filter(IS_BLOCK), runs.predictions, windows, rules
    )
    return look_up(targets, rules.select("rule_id", "action"), "rule_id", "left")


def update_rules(
    spark: SparkSession,
    results_path: str,
    context: TriageDesk,
    logs: Paths,
    rule_list: RuleList,
) -> DataFrame:
    """Add the blocks recommended for the stored runs, and return each with the log traffic it would match."""
    blocks = materialize(
        recommend_blocks(
            _get_block_targets(results_path, context, rule_list.given),
            read_requests(spark, logs),
        )
    )
    rule_list.block(
        blocks.filter("operation = 'create'").withColumnRenamed("first_run", "run_id")
    )
    return blocks


def apply_blocks_for_runs(
    results_path: str,
    context: TriageDesk,
    rule_list: RuleList,
    period: Period | None = None,
) -> DataFrame:
    """Check a period's recommended blocks against the current operator rules, and store the new blocks.

    Call this for each period in order, with the rule list in effect at that time. Calls are idempotent.
    """
    targets = _get_block_targets(
        results_path, context, rule_list.given, period
    ).groupBy("run_id", *TARGET, "rule_id", "action")
    targets = materialize(targets.agg(F.sum("requests").alias("requests")))
    rule_list.block(targets.filter("rule_id IS NULL"))
    return decide_blocks(targets, rule_list.created())


def _assign_window_clusters(slices: DataFrame, model: TrafficModel) -> DataFrame:
    """Return each window's cluster: the training assignment for exemplars, otherwise the predicted cluster."""
    columns = [*WINDOW_KEY, "cluster_id"]
    return materialize(
        model.exemplars.select(*columns).union(
            predict_by_run(model.match(slices)).select(*columns)
        )
    )


def replay_on_windows(
    slices: DataFrame, model: TrafficModel, cluster_map: DataFrame, rules: DataFrame
) -> DataFrame:
    """Simulate the effect of each rule on the requests in the given windows."""
    return replay_rules(
        slices, _assign_window_clusters(slices, model), cluster_map, rules
    )


def replay_on_logs(
    spark: SparkSession,
    logs: Paths,
    models_path: str,
    rules: DataFrame,
    cluster_map_path: str | None = None,
) -> DataFrame:
    """Simulate the effect of each rule on access logs, classifying traffic with the latest saved model."""
    slices = build_window_slices(read_requests(spark, logs), MODEL_WINDOWS)
    return replay_on_windows(
        slices,
        ModelStore(spark, models_path).load(),
        read_cluster_map(spark, cluster_map_path),
        rules,
    )


def evaluate_defences(
    spark: SparkSession,
    logs: Paths,
    models_path: str,
    cluster_map_path: str | None = None,
) -> DataFrame:
    """Compute the stop rate per traffic type in access logs, classifying traffic with the latest saved model."""
    requests = read_requests(spark, logs)
    clusters = _assign_window_clusters(
        build_window_slices(requests, MODEL_WINDOWS),
        ModelStore(spark, models_path).load(),
    )
    return compute_stop_rates(
        requests, clusters, read_cluster_map(spark, cluster_map_path)
    )
