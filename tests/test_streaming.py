"""Test that streaming output converges to batch output despite late data, restarts and failures."""

from __future__ import annotations

import json
import random
import shutil
from pathlib import Path

import pytest

from lurelens.operators.rate_limits import (
    find_breaching_windows,
    compute_request_rates,
    with_streaks,
)
from lurelens.operators.rollups import with_text_lists
from lurelens.operators.windows import build_window_slices, with_texts
from lurelens.plans.tracker import TRACKER_SCHEMA
from lurelens.sources import filesystem
from lurelens.sources.results import ScoringResults, read_rollup_files
from lurelens.sources.revisions import Revision, RevisionTable
from lurelens.sources.tables import create_local_df
from lurelens.streaming.scoring import ScoringStream, TicketStream
from tests.scenario import GIT, RUN_IDS, TRAINING_LINES, make_visit_lines
from tests.support import (
    timestamp_at,
    make_requests_df,
    collect_sorted_tuples,
    write_lines,
)


def fail_before_committing(monkeypatch, table_name: str) -> None:
    original_publish = filesystem.publish_text

    def publish_or_fail(spark, path: str, text: str) -> None:
        if f"/{table_name}/_commits/" in path:
            raise OSError("storage is away")
        original_publish(spark, path, text)

    monkeypatch.setattr(filesystem, "publish_text", publish_or_fail)


def simulate_batch_files(root: Path, batch_ids: range) -> None:
    """Copy the backlog revision's files to the output location of each five-minute micro-batch."""
    for backlog_dir in root.glob("*/*/revision=*~backlog"):
        table_dir = backlog_dir.parents[1]
        for batch_id in batch_ids:
            revision = Revision.new(f"batch{batch_id}")
            start = timestamp_at(300 * batch_id)
            time_partition = (
                f"run_id={start:%Y%m%dT%H%M%SZ}"
                if table_dir.name == "runs"
                else f"period={start:%Y-%m-%dT%H}"
            )
            shutil.copytree(
                backlog_dir,
                revision.folder(
                    table_dir,
                    (
                        backlog_dir.parent.name
                        if table_dir.name == "documents"
                        else time_partition
                    ),
                ),
            )
            write_lines(Path(revision.marker(table_dir)), [])


def test_batch_io_does_not_grow_with_history_and_replay_is_idempotent(
    spark, desk, tmp_path, monkeypatch
):
    job = ScoringStream(spark, str(tmp_path), desk.model, desk.cluster_map, "web")
    accessed_paths = []

    def spy_on(target, name: str, get_paths=lambda result: result) -> None:
        original = getattr(target, name)
        monkeypatch.setattr(
            target,
            name,
            lambda *args: accessed_paths.extend(get_paths(result := original(*args)))
            or result,
        )

    def measure_batch_io(batch_id: int) -> int:
        accessed_paths.clear()
        job.add_requests(
            make_requests_df(spark, make_visit_lines("a", batch_id, GIT)),
            f"batch{batch_id}",
        )
        return len(accessed_paths)

    job.add_requests(
        make_requests_df(spark, make_visit_lines("a", -1000, GIT)), "backlog"
    )
    spy_on(filesystem, "_paths_of")
    spy_on(filesystem, "resolve", lambda result: [result])
    spy_on(RevisionTable, "rows_of", lambda df: df.inputFiles())
    simulate_batch_files(tmp_path, range(10))
    baseline_io = measure_batch_io(10)
    simulate_batch_files(tmp_path, range(11, 1000))
    assert 0 < measure_batch_io(1000) <= baseline_io
    simulate_batch_files(tmp_path, range(1001, 1006))
    assert measure_batch_io(1006) == baseline_io

    paths_before_replay = set(tmp_path.rglob("*"))
    measure_batch_io(1006)
    assert set(tmp_path.rglob("*")) == paths_before_replay
    assert collect_sorted_tuples(
        job.archive.fetch(f"{timestamp_at(300 * 1006):%Y%m%dT%H%M%SZ}"),
        "client_ip",
        "request_count",
    ) == [("a", 2)]


def test_tickets_from_other_days_are_retained_without_rescanning(
    spark, desk, tmp_path, monkeypatch
):
    job = TicketStream(
        spark, str(tmp_path), desk, create_local_df(spark, [], TRACKER_SCHEMA), "web"
    )
    job.add_requests(make_requests_df(spark, make_visit_lines("a", 1, GIT)), "batch0")
    scanned_dfs, read_tickets = [], job.outbox.tickets
    monkeypatch.setattr(
        job.outbox,
        "tickets",
        lambda period: scanned_dfs.append(read_tickets(period)) or scanned_dfs[-1],
    )
    job.add_requests(
        make_requests_df(spark, make_visit_lines("b", 1 + 3 * 288, GIT)), "batch1"
    )
    assert all("~batch1/" in path for df in scanned_dfs for path in df.inputFiles())
    totals = collect_sorted_tuples(
        job.tickets(), "runs", "first_run", "last_run", "request_count"
    )
    assert totals == [(2, RUN_IDS[1], "20260208T100500Z", 4)]
