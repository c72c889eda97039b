"""The streaming scoring job and the end-to-end pipeline from incoming logs to live tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurelens.functions.time import DAY_SECONDS, floor_time, parse_run_id
from lurelens.operators.model import TrafficModel
from lurelens.operators.tickets import (
    to_ticket_totals,
    build_tickets,
    build_current_tickets,
    merge_totals,
)
from lurelens.plans.scoring import ScoredRuns, write_matches, write_runs
from lurelens.plans.triage import TicketOutbox, TriageDesk
from lurelens.sources.archive import RunArchive
from lurelens.sources.results import ScoringResults
from lurelens.sources.revisions import RevisionTable, WriteResult
from lurelens.sources.scratch import materialize
from lurelens.streaming.service import LogJob
from lurelens.streaming.windows import RequestHistory

_TOTALS_FIELDS = (
    "cluster_id bigint, runs bigint, first_run string, last_run string, request_count bigint, summary string, "
    "priority string, firewall_action string"
)
_LIVE_TICKET_SCHEMA = _TOTALS_FIELDS.replace(
    "runs bigint", "ticket_id bigint, runs bigint"
)


class ScoringStream(LogJob):
    """Incrementally updates the predictions and rollups in ``results``.

    Vectorization and nearest-neighbor search are rerun only for the windows a batch affects. Noise thresholds for
    their runs are then recomputed from the stored distances and reapplied, because one late window can shift a run's
    threshold. A run never mixes model versions: if an older version scored it, all its windows are rescored.

    A batch lists and reads only the partitions for the hours it affects, however long the job has been running.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        model: TrafficModel,
        cluster_map: DataFrame,
        source: str,
        csv_files: bool = True,
    ):
        super().__init__(spark, root)
        self.results = ScoringResults(spark, root)
        self.archive = RunArchive.beside(spark, root) if csv_files else None
        self._model = model.indexed()
        self._cluster_map = cluster_map
        self._source = source
        self._history = RequestHistory(spark, root)

    def add_requests(self, requests: DataFrame, token: str) -> ScoredRuns | None:
        window_slices = self._history.add(requests, token)
        commit = (
            None
            if window_slices is None
            else write_matches(window_slices, self._model, self.results, token)
        )
        if commit is None:
            return None
        matches = self._whole_runs(commit) if commit.earlier() else commit.rows()
        return write_runs(
            matches, self._cluster_map, self.results, self._source, token, self.archive
        )

    def _whole_runs(self, commit: WriteResult) -> DataFrame:
        """Return all matches for the runs a batch affects, rescoring any produced by a different model version."""
        matches = materialize(self.results.matches.read(commit.period))
        is_current = F.col("model_version").eqNullSafe(self._model.version)
        if matches.filter(~is_current).isEmpty():
            return matches
        stale_slices = matches.filter(~is_current).drop(
            "cluster_id", "distance", "model_version"
        )
        write_matches(
            stale_slices,
            self._model,
            self.results,
            f"{commit.revision.token}-rematched",
        )
        return materialize(self.results.matches.read(commit.period).filter(is_current))


class TicketStream(LogJob):
    """Scores and triages incoming logs, and maintains one live ticket per cluster.

    Late data can update or retract an earlier run's ticket. Totals are therefore stored per day and cluster, and a
    batch reads the outbox only for the days it affects.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        triage_context: TriageDesk,
        tracker: DataFrame,
        source: str,
    ):
        super().__init__(spark, root)
        self.scoring = ScoringStream(
            spark, root, triage_context.model, triage_context.cluster_map, source
        )
        self.outbox = TicketOutbox(spark, f"{root}/outbox")
        self._desk = triage_context
        self._tracker = tracker
        self._days = RevisionTable(
            spark, f"{root}/ticket_days", f"day timestamp, {_TOTALS_FIELDS}", key=()
        )
        self._live = RevisionTable(
            spark, f"{root}/tickets", _LIVE_TICKET_SCHEMA, key=()
        )

    def add_requests(self, requests: DataFrame, token: str) -> None:
        runs = self.scoring.add_requests(requests, token)
        if runs is None:
            return
        affected_period = self.outbox.replace_runs(
            runs.predictions, build_tickets(self._desk.queue(runs)), token
        )
        days = affected_period.rounded(DAY_SECONDS)
        updated_totals = to_ticket_totals(self.outbox.tickets(days)).withColumn(
            "day", floor_time(parse_run_id("run_id"), DAY_SECONDS)
        )
        unchanged_totals = self._days.read().filter(~days.holds("day"))
        self._days.write(
            unchanged_totals.unionByName(
                merge_totals(updated_totals, "day", "cluster_id")
            ),
            token,
        )
        self._live.write(build_current_tickets(self._days.read(), self._tracker), token)

    def tickets(self) -> DataFrame:
        return self._live.read()
