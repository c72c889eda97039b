"""Build tickets for clusters of medium or higher severity and merge them into an issue tracker."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lurelens.operators.knowledge import (
    DEFAULT_TOP_K,
    EMBEDDING_DIMENSIONS,
    build_knowledge_references,
    search_knowledge,
)
from lurelens.operators.rollups import RUN_CLUSTER_KEY, top_paths_text

TICKET_SCHEMA = (
    "run_id string, cluster_id bigint, severity string, priority string, firewall_action string, summary string, "
    "top_paths string, request_count bigint, ratio_4xx double, kb_ids string, description string, payload string"
)
TICKET_COLUMNS = [field.split()[0] for field in TICKET_SCHEMA.split(", ")]
TICKET_PATHS = 3

ACTION_REASONS = {
    "block_ip": "blocking the sending addresses stops the activity and affects no other visitor",
    "block_path": "the requests aim at a few paths, so a path rule holds even when the addresses change",
    "rate_limit": "the endpoints have honest users too, so slowing clients down is safer than a block",
    "challenge_all": "a success would be critical, which justifies challenging every visitor for a while",
}


def action_reason() -> Column:
    """Return the justification for the row's ``firewall_action``."""
    reasons = F.create_map(
        *[F.lit(text) for pair in ACTION_REASONS.items() for text in pair]
    )
    return F.coalesce(
        reasons[F.col("firewall_action")],
        F.lit("the operators' notes on this cluster ask for it"),
    )


def with_citations(
    cluster_map: DataFrame,
    kb_entries: DataFrame,
    dimensions: int = EMBEDDING_DIMENSIONS,
) -> DataFrame:
    """Add ``kb_ids`` and ``reference_text`` to the cluster map, so all tickets of a cluster share one lookup."""
    queries = cluster_map.selectExpr(
        "cluster_id AS question_id", "embedding", f"{DEFAULT_TOP_K} AS top_k"
    )
    citations = build_knowledge_references(
        queries, search_knowledge(queries, kb_entries, dimensions), kb_entries
    )
    return cluster_map.join(
        citations.selectExpr("question_id AS cluster_id", "kb_ids", "reference_text"),
        "cluster_id",
    )


def _format_description() -> Column:
    patterns = F.expr("coalesce(nullif(array_join(patterns, ', '), ''), 'none')")
    flag_reason = F.expr(
        "if(benign_anomaly, 'of known-good traffic show signs of an attack', 'fall into this cluster')"
    )
    return F.concat_ws(
        "\n",
        F.format_string("Threat: %s in run %s", "cluster_label", "run_id"),
        F.format_string("Severity %s, priority %s", "severity", "priority"),
        F.format_string(
            "Flagged because %d client window(s) %s.", "windows", flag_reason
        ),
        F.format_string(
            "Requests: %d, with a 4xx ratio of %.4f", "request_count", "ratio_4xx"
        ),
        F.format_string("Top paths: %s", "top_paths"),
        F.format_string("Patterns: %s", patterns),
        F.format_string(
            "Firewall action: %s, because %s.", "firewall_action", action_reason()
        ),
        F.expr(
            "concat('Knowledge base:\\n', coalesce(nullif(entry.reference_text, ''), 'nothing found'))"
        ),
    )


def build_tickets(triage_queue: DataFrame, project_key: str | None = None) -> DataFrame:
    """Build one ticket per triage queue row that has a priority and medium or higher severity.

    The queue's cluster map must have been enriched by ``with_citations``. ``payload`` is the request body for the
    tracker. Tickets never identify a client.
    """
    title_sql = "concat('[', severity, '] Cluster ', cluster_id, ' — ', cluster_label)"
    summary_columns = {
        "summary": F.expr(
            f"concat_ws(' ', {title_sql}, concat('(', get(patterns, 0), ')'))"
        ),
        "top_paths": top_paths_text(TICKET_PATHS),
        "kb_ids": F.expr("coalesce(entry.kb_ids, '')"),
    }
    payload_fields = F.struct(
        *(
            [F.struct(F.lit(project_key).alias("key")).alias("project")]
            if project_key
            else []
        ),
        "summary",
        "description",
        F.expr("struct('Bug' AS name) AS issuetype"),
        F.expr("struct(priority AS name) AS priority"),
    )
    return (
        triage_queue.filter(
            "severity IN ('MEDIUM', 'HIGH', 'CRITICAL') AND priority IS NOT NULL"
        )
        .withColumns(summary_columns)
        .withColumn("description", _format_description())
        .withColumn("payload", F.to_json(F.struct(payload_fields.alias("fields"))))
        .select(*TICKET_COLUMNS)
    )


def get_open_tickets(tracker: DataFrame) -> DataFrame:
    """Return the highest open ``ticket_id`` for each cluster."""
    open_tickets = tracker.filter("closed_at IS NULL AND cluster_id IS NOT NULL")
    return open_tickets.groupBy("cluster_id").agg(F.max("ticket_id").alias("ticket_id"))


def plan_ticket_operations(tickets: DataFrame, tracker: DataFrame) -> DataFrame:
    """Plan ticket upserts: a create for the earliest run of a cluster with no open ticket, otherwise an update."""
    cluster_window = Window.partitionBy("cluster_id").orderBy("run_id")
    is_new = F.col("ticket_id").isNull()
    sequence_columns = {
        "opened_run": F.when(is_new, F.first("run_id").over(cluster_window)),
        "update_no": F.row_number().over(cluster_window) - is_new.cast("bigint"),
    }
    return (
        tickets.join(get_open_tickets(tracker), "cluster_id", "left")
        .withColumns(sequence_columns)
        .withColumn("operation", F.expr("if(update_no = 0, 'create', 'update')"))
        .select(
            *RUN_CLUSTER_KEY,
            "operation",
            "ticket_id",
            "opened_run",
            "update_no",
            "summary",
            "priority",
        )
    )


def to_ticket_totals(tickets: DataFrame) -> DataFrame:
    """Convert each ticket to a single-run partial aggregate for ``merge_totals``."""
    return tickets.selectExpr(
        "*", "1L AS runs", "run_id AS first_run", "run_id AS last_run"
    )


def merge_totals(totals: DataFrame, *keys: str) -> DataFrame:
    """Aggregate ticket totals by key, keeping the latest run's text fields. The result can be merged again."""
    merged = totals.groupBy(*keys).agg(
        F.sum("runs").alias("runs"),
        F.min("first_run").alias("first_run"),
        F.max("last_run").alias("last_run"),
        F.sum("request_count").alias("request_count"),
        F.max_by(F.struct("summary", "priority", "firewall_action"), "last_run").alias(
            "latest"
        ),
    )
    return merged.select("*", "latest.*").drop("latest")


def build_current_tickets(totals: DataFrame, tracker: DataFrame) -> DataFrame:
    """Merge all ticket totals into one row per cluster.

    ``ticket_id`` is null if the tracker has no open ticket, in which case the row serves as the cluster's ticket.
    """
    merged = merge_totals(totals, "cluster_id")
    with_ticket_id = merged.join(get_open_tickets(tracker), "cluster_id", "left")
    return with_ticket_id.select("cluster_id", "ticket_id", *merged.columns[1:])
