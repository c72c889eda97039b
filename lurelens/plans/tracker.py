"""Merge triage tickets into a stored copy of the issue tracker."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurelens.functions.time import parse_run_id
from lurelens.operators.ordering import number_rows
from lurelens.operators.relational import join_summary
from lurelens.operators.rollups import RUN_CLUSTER_KEY
from lurelens.operators.tickets import plan_ticket_operations
from lurelens.sources.revisions import RevisionTable
from lurelens.sources.scratch import materialize

TRACKER_SCHEMA = "ticket_id bigint, cluster_id bigint, summary string, priority string, created_at timestamp, closed_at timestamp"
_OPERATION_SCHEMA = (
    "run_id string, cluster_id bigint, operation string, ticket_id bigint, opened_run string, update_no bigint, "
    "summary string, priority string"
)


def _assign_ticket_ids_and_update_numbers(
    new_ops: DataFrame, applied_ops: DataFrame, tickets: DataFrame
) -> DataFrame:
    """Assign unused ids to new tickets, and continue each existing ticket's update numbering."""
    create_ops = number_rows(
        new_ops.filter("operation = 'create'").select("cluster_id"),
        ["cluster_id"],
        "place",
    )
    new_ids = join_summary(
        create_ops, tickets.selectExpr("coalesce(max(ticket_id), 0) AS highest")
    )
    history = applied_ops.groupBy("ticket_id").agg(
        F.max("update_no").alias("updates"), F.max("opened_run").alias("opened")
    )
    updated_columns = {
        "ticket_id": F.expr("coalesce(ticket_id, highest + place)"),
        "opened_run": F.coalesce("opened_run", "opened"),
        "update_no": F.expr("update_no + coalesce(updates, 0)"),
    }
    return (
        new_ops.join(new_ids, "cluster_id", "left")
        .join(history, "ticket_id", "left")
        .withColumns(updated_columns)
    )


class TicketTracker:
    """A ``tickets`` table, seeded once from ``existing_tickets``, and its write-ahead log of ``operations``.

    The log is written first and tickets are derived from it, so an interrupted merge is completed by
    the next one. ``opened_run`` is set on operations for tickets that were opened by triage.
    """

    def __init__(
        self, spark: SparkSession, root: str, existing_tickets: DataFrame | None = None
    ):
        self.tickets = RevisionTable(
            spark, f"{root}/tickets", TRACKER_SCHEMA, key=("ticket_id",)
        )
        self.operations = RevisionTable(spark, f"{root}/operations", _OPERATION_SCHEMA)
        if existing_tickets is not None:
            self.tickets.write(existing_tickets, token="existing")

    def record(self, tickets: DataFrame) -> None:
        """Upsert tickets by id, for example after they are closed."""
        self.tickets.write(tickets)

    def merge(self, triage_tickets: DataFrame) -> DataFrame:
        """Merge tickets from runs not yet applied, and return the operations for all input tickets."""
        self._insert_created()
        applied_ops = self.operations.read()
        tickets = self.tickets.read()
        new_ops = materialize(
            plan_ticket_operations(
                triage_tickets.join(applied_ops, RUN_CLUSTER_KEY, "left_anti"), tickets
            )
        )
        if not new_ops.isEmpty():
            self.operations.write(
                _assign_ticket_ids_and_update_numbers(new_ops, applied_ops, tickets)
            )
            self._insert_created()
        return self.operations.read().join(triage_tickets, RUN_CLUSTER_KEY, "left_semi")

    def _insert_created(self) -> None:
        if latest_revisions := self.operations.newest():
            create_ops = self.operations.rows_of(latest_revisions).filter(
                "operation = 'create'"
            )
            timestamps = {
                "created_at": parse_run_id("run_id"),
                "closed_at": F.lit(None),
            }
            self.tickets.write(
                create_ops.withColumns(timestamps),
                token=f"operations{max(latest_revisions).instant}",
            )
