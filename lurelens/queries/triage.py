"""Triage queries for scored traffic: queues, tickets, briefings and firewall rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurelens.operators import briefings, context, effectiveness, firewall, triage
from lurelens.operators.rollups import RUN_CLUSTER_KEY
from lurelens.plans.firewall import RuleList, replay_on_windows, update_rules
from lurelens.plans.tracker import TicketTracker
from lurelens.plans.triage import TriageDesk, brief_results, triage_results
from lurelens.queries.site import LOG_TABLE, Site
from lurelens.sources.scratch import materialize, scratch_path


def _build_cluster_activity(site: Site) -> DataFrame:
    return materialize(triage.with_activity(site.rollups, site.predictions))


def _build_triage_queue(site: Site) -> DataFrame:
    activity = _build_cluster_activity(site)
    return triage.build_triage_queue(
        activity,
        triage.detect_benign_anomalies(activity, site.model, site.rules),
        site.cluster_map,
    )


def benign_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag anomalies in each run's benign clusters: sensitive paths, errors, volume and new severe rule matches."""
    site = Site(spark, data_dir)
    return triage.detect_benign_anomalies(
        _build_cluster_activity(site), site.model, site.rules
    )


def triage_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each run's clusters by severity and assign one firewall action to each."""
    return _build_triage_queue(Site(spark, data_dir)).select(
        *RUN_CLUSTER_KEY,
        "queue_position",
        "cluster_label",
        "windows",
        "benign_anomaly",
        "severity",
        "severity_rank",
        "priority",
        "firewall_action",
    )


def client_action_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clients in new traffic by cluster, with each client's highest severity."""
    site = Site(spark, data_dir)
    return triage.client_action_levels(site.predictions, site.cluster_map)


def triage_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the triage outbox: one ticket per severe cluster and run, with activity, action and citations."""
    site = Site(spark, data_dir, with_agents=True)
    return triage_results(spark, *site.results_and_desk(), scratch_path(spark))


def upsert_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert tickets into the tracker and return the merge operations.

    Tickets opened by triage are identified by ``opened_run`` and have a null ``ticket_id`` in the result.
    """
    tracker = TicketTracker(
        spark, scratch_path(spark), Site(spark, data_dir).table("tracker_tickets")
    )
    operations = tracker.merge(triage_tickets(spark, data_dir))
    return operations.withColumn(
        "ticket_id", F.expr("if(opened_run IS NULL, ticket_id, NULL)")
    )


def analyst_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the analyst context for each run, with one JSON item per row."""
    site = Site(spark, data_dir, with_agents=True)
    history = context.cluster_history(site.model)
    return context.build_analyst_context(
        site.predictions, site.slices, site.rollups, history, site.cluster_map
    )


def write_threat_briefings(
    spark: SparkSession,
    data_dir: str,
    writer: briefings.BriefingWriter = briefings.TEMPLATE_WRITER,
) -> DataFrame:
    """Generate a threat summary, firewall recommendations and triage order per run.

    Uses a template unless a language model is passed as ``writer``.
    """
    site = Site(spark, data_dir, with_agents=True)
    return brief_results(spark, *site.results_and_desk(), scratch_path(spark), writer)


def firewall_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IP addresses or paths targeted by each run's firewall actions, with any existing matching rule."""
    site = Site(spark, data_dir)
    return firewall.select_firewall_targets(
        _build_triage_queue(site),
        site.predictions,
        site.slices,
        site.table("firewall_rules"),
    )


def update_firewall_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the blocks recommended by triage into a stored copy of the firewall rules.

    Returns each block with its merge outcome and the traffic it would match.
    """
    site = Site(spark, data_dir, with_agents=True)
    rule_list = RuleList(spark, scratch_path(spark), site.table("firewall_rules"))
    triage_context = TriageDesk(site.model_store.load(), site.rules, site.cluster_map)
    return update_rules(
        spark, site.results_folder, triage_context, site.path(LOG_TABLE), rule_list
    )


def replay_firewall_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the firewall rules on all traffic, reporting what each matches and decides and how much is benign."""
    site = Site(spark, data_dir)
    return replay_on_windows(
        site.slices,
        site.model_store.load(),
        site.cluster_map,
        site.table("firewall_rules"),
    )


def defence_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often the defences stop each attack type and benign traffic, per log and overall."""
    site = Site(spark, data_dir)
    assignments = site.labels.union(site.predictions.select(*site.labels.columns))
    return effectiveness.compute_stop_rates(
        site.requests, assignments, site.cluster_map
    )
