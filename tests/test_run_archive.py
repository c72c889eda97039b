from __future__ import annotations

import csv
from pathlib import Path

import pytest

from lurelens.plans.scoring import score_logs
from lurelens.sources import filesystem
from lurelens.sources.archive import RunArchive
from lurelens.sources.results import PREDICTION_FILE_TYPES
from tests.scenario import GIT, RUN_IDS, RUN_LINES, VISITORS, make_visit_lines
from tests.support import collect_sorted_tuples, write_lines
from tests.test_scoring import EDGE_CASE_USER_AGENT, EDGE_CASE_PATHS
from tests.test_streaming import fail_before_committing

EDGE_CASE_RUN_LINES = make_visit_lines(
    '#"odd",', 3, GIT, EDGE_CASE_PATHS, EDGE_CASE_USER_AGENT
) + make_visit_lines("client_ip", 3, GIT, agent="")


@pytest.fixture(scope="module")
def scored(spark, models, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("archived")
    results = score_logs(
        spark,
        write_lines(output_dir / "access.log", RUN_LINES[1] + EDGE_CASE_RUN_LINES),
        models.root,
        str(output_dir),
    )
    return results.predictions(with_lists=True), RunArchive.beside(
        spark, str(output_dir)
    )


def test_scoring_writes_one_complete_file_per_run(scored):
    predictions, archive = scored
    for (location,), window_count in zip(
        collect_sorted_tuples(archive.listing(), "location"), [3, 2], strict=True
    ):
        (file,) = Path(archive.root, location).glob("*.csv")
        header, *lines = file.read_text().splitlines()
        assert (
            next(csv.reader([header])) == list(PREDICTION_FILE_TYPES)
            and len(lines) == window_count
        )
    fetched = archive.fetch(*RUN_IDS.values())
    assert len(fetched.columns) == 22 and collect_sorted_tuples(
        fetched
    ) == collect_sorted_tuples(predictions, *fetched.columns)


def test_listing_reports_exact_counts_and_gaps(scored):
    assert collect_sorted_tuples(scored[1].listing().drop("location")) == [
        (RUN_IDS[1], 3, 0, 9, 8, 1, None, None),
        (RUN_IDS[3], 2, 1, 11, 8, 2, RUN_IDS[1], 1),
    ]


def test_fetch_lists_and_reads_only_requested_run(scored, monkeypatch):
    listed_paths = []
    original_paths_of = filesystem._paths_of
    monkeypatch.setattr(
        filesystem,
        "_paths_of",
        lambda *args: listed_paths.extend(paths := original_paths_of(*args)) or paths,
    )
    fetched = scored[1].fetch(RUN_IDS[1])
    assert fetched.count() == 3 and [
        RUN_IDS[1] in path for path in (*listed_paths, *fetched.inputFiles())
    ] == [True, True]
    assert scored[1].fetch(RUN_IDS[2]).isEmpty()
    with pytest.raises(ValueError, match="run ids"):
        scored[1].fetch("*")


def test_store_atomically_overwrites_only_matching_run(
    spark, scored, tmp_path, monkeypatch
):
    predictions = scored[0]
    archive = RunArchive(spark, str(tmp_path / "runs"))
    assert archive.listing().isEmpty()
    archive.store(predictions)
    replacement = predictions.filter(
        f"run_id = '{RUN_IDS[1]}' AND cluster_id = {VISITORS}"
    )
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="storage is away"
    ):
        fail_before_committing(patch, "runs")
        archive.store(replacement)
    assert archive.fetch(RUN_IDS[1]).count() == 3
    archive.store(replacement)
    archive.store(predictions.limit(0))
    assert collect_sorted_tuples(archive.listing(), "run_id", "windows") == [
        (RUN_IDS[1], 1),
        (RUN_IDS[3], 2),
    ]
