"""Build tickets and briefings from stored scoring results. This module calls no external services directly."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurelens.functions.periods import Period
from lurelens.functions.time import parse_run_id
from lurelens.operators.briefings import (
    BRIEFING_SCHEMA,
    TEMPLATE_WRITER,
    BriefingWriter,
    build_run_dossiers,
    write_briefings,
)
from lurelens.operators.context import cluster_history
from lurelens.operators.embedding import Encoder, embed_texts
from lurelens.operators.knowledge import EMBEDDING_DIMENSIONS
from lurelens.operators.model import TrafficModel
from lurelens.operators.rollups import summarize_runs
from lurelens.operators.tickets import TICKET_SCHEMA, build_tickets, with_citations
from lurelens.operators.triage import (
    detect_benign_anomalies,
    build_triage_queue,
    with_activity,
)
from lurelens.plans.knowledge import build_knowledge_index
from lurelens.plans.scoring import ScoredRuns
from lurelens.sources.models import ModelStore
from lurelens.sources.results import ScoringResults
from lurelens.sources.revisions import RevisionTable
from lurelens.sources.rules import read_cluster_map, read_rules
from lurelens.sources.scratch import materialize, materialize_with_metrics


@dataclass(frozen=True)
class TriageDesk:
    """Reference data for triage: the model's baselines, the rules, and the cluster map with citations.

    Cluster ids are specific to a model version, so runs scored by another version use that version from ``store``.
    """

    model: TrafficModel
    rules: DataFrame
    cluster_map: DataFrame
    store: ModelStore | None = None

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        models: str,
        cluster_map: str | None,
        knowledge: str,
        index: str,
        rules: str | None = None,
        rebuild_index: bool = False,
        encoder: Encoder | None = None,
        dimensions: int = EMBEDDING_DIMENSIONS,
    ) -> TriageDesk:
        """Load the latest model and look up each cluster in the knowledge index, rebuilding the index if stale.

        If given, ``encoder`` embeds any entries and cluster labels that have no embedding.
        """
        entries = build_knowledge_index(
            spark, knowledge, index, rebuild_index, encoder, dimensions
        )
        clusters = read_cluster_map(spark, cluster_map)
        if encoder:
            needs_embedding = F.expr("embedding IS NULL AND label IS NOT NULL")
            clusters = materialize(
                clusters.filter(~needs_embedding).union(
                    embed_texts(clusters.filter(needs_embedding), "label", encoder)
                )
            )
        clusters_with_citations = materialize(
            with_citations(clusters, entries, dimensions)
        )
        store = ModelStore(spark, models)
        return cls(
            store.load(), read_rules(spark, rules), clusters_with_citations, store
        )

    def _by_version(
        self, versions: Sequence[str], build_table: Callable[[TrafficModel], DataFrame]
    ) -> DataFrame:
        """Apply ``build_table`` to each model version and union the results, tagged with ``model_version``."""
        tables = []
        for version in versions or [self.model.version]:
            if version != self.model.version and self.store is None:
                raise ValueError(
                    f"these runs were scored by version {version}, not by {self.model.version}"
                )
            model = (
                self.model
                if version == self.model.version
                else self.store.load(version)
            )
            tables.append(
                build_table(model).withColumn(
                    "model_version", F.lit(version).cast("string")
                )
            )
        return reduce(DataFrame.union, tables)

    def queue(self, runs: ScoredRuns) -> DataFrame:
        activity = with_activity(
            runs.rollups,
            runs.predictions,
            F.max("model_version").alias("model_version"),
        )
        activity, versions = materialize_with_metrics(
            activity, F.collect_set("model_version")
        )

        def detect_anomalies(model: TrafficModel) -> DataFrame:
            return detect_benign_anomalies(
                activity.filter(F.col("model_version").eqNullSafe(model.version)),
                model,
                self.rules,
            )

        return build_triage_queue(
            activity, self._by_version(versions, detect_anomalies), self.cluster_map
        )

    def dossiers(
        self, runs: ScoredRuns, firewall_rules: DataFrame | None = None
    ) -> DataFrame:
        queue, versions = materialize_with_metrics(
            self.queue(runs), F.collect_set("model_version")
        )
        history = self._by_version(versions, cluster_history)
        return build_run_dossiers(
            queue, summarize_runs(runs.predictions), history, firewall_rules
        )


class TicketOutbox:
    """Tickets pending delivery. Re-triaging a run overwrites all its tickets, even if it now produces none."""

    def __init__(self, spark: SparkSession, root: str):
        self._table = RevisionTable(
            spark,
            root,
            f"{TICKET_SCHEMA}, run_start timestamp",
            ("run_id",),
            "run_start",
        )

    def replace_runs(
        self, runs: DataFrame, tickets: DataFrame, token: str = ""
    ) -> Period:
        """Overwrite the tickets of the given runs and return the period they cover.

        A run with no tickets gets a tombstone row (null ``cluster_id``) that supersedes its previous tickets.
        """
        rows = runs.select("run_id").distinct().join(tickets, "run_id", "left")
        write_result = self._table.write(
            rows.withColumn("run_start", parse_run_id("run_id")), token
        )
        return write_result.period if write_result else Period()

    def tickets(self, period: Period | None = None) -> DataFrame:
        return (
            self._table.read(period).filter("cluster_id IS NOT NULL").drop("run_start")
        )


def read_scored_runs(
    spark: SparkSession,
    results_path: str,
    first_run: str = "",
    period: Period | None = None,
) -> ScoredRuns:
    """Read scored runs from ``first_run`` onwards. A ``period`` filters the runs and prunes other days' files."""
    results = ScoringResults(spark, results_path)
    run_filter = F.col("run_id") >= first_run
    return ScoredRuns(
        results.prediction_rows.read(period).filter(run_filter),
        results.rollups(period).filter(run_filter),
    )


def triage_results(
    spark: SparkSession,
    results_path: str,
    context: TriageDesk,
    outbox_path: str,
    project_key: str | None = None,
    first_run: str = "",
) -> DataFrame:
    """Write a ticket to the outbox for every serious cluster in the stored runs, from ``first_run`` onwards."""
    runs = read_scored_runs(spark, results_path, first_run)
    outbox = TicketOutbox(spark, outbox_path)
    outbox.replace_runs(
        runs.predictions, build_tickets(context.queue(runs), project_key)
    )
    return outbox.tickets()


def brief_results(
    spark: SparkSession,
    results_path: str,
    context: TriageDesk,
    output_path: str,
    writer: BriefingWriter = TEMPLATE_WRITER,
    firewall_rules: DataFrame | None = None,
    first_run: str = "",
) -> DataFrame:
    """Generate briefings for the stored runs from ``first_run`` onwards, using ``writer`` (e.g. a language model)."""
    dossiers = context.dossiers(
        read_scored_runs(spark, results_path, first_run), firewall_rules
    )
    briefings = RevisionTable(spark, output_path, BRIEFING_SCHEMA, key=("run_id",))
    briefings.write(write_briefings(dossiers, writer))
    return briefings.read()
