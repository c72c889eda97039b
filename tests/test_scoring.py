from __future__ import annotations

import json
from datetime import datetime

import pytest

from lurelens.limits import BROADCAST_NUMBERS
from lurelens.operators.model import TrafficModel
from lurelens.operators.rollups import (
    describe_clusters,
    nest_rollups,
    summarize_runs,
    with_text_lists,
)
from lurelens.operators.windows import build_window_slices
from lurelens.plans.scoring import score_logs, score_windows
from lurelens.sources import results
from lurelens.sources.models import ModelStore
from lurelens.sources.rules import read_cluster_map
from lurelens.sources.tables import create_local_df
from tests import scenario
from tests.scenario import GIT, RUN_IDS, RUN_LINES, SECRETS, VISITORS, make_visit_lines
from tests.support import (
    assert_same_rows,
    make_requests_df,
    collect_sorted_tuples,
    write_lines,
)

# Synthetic values that exercise quoting and escaping.
EDGE_CASE_PATHS = (
    "?only-query",
    "/a,b\\",
    "/A,B\\",
    "/['é']\x00\U0001f41d",
    "/#x",
    "?",
    "/long\\" * 12_000,
)
EDGE_CASE_USER_AGENT = " it's, \\ [odd]\t"


@pytest.fixture(scope="module")
def scored(spark, models, tmp_path_factory) -> results.ScoringResults:
    base_dir = tmp_path_factory.mktemp("scored")
    edge_case_lines = make_visit_lines(
        '#"odd",', 2, GIT, EDGE_CASE_PATHS, EDGE_CASE_USER_AGENT
    ) + make_visit_lines("quiet", 2, GIT, agent="")
    log_path = write_lines(
        base_dir / "access.log",
        scenario.TRAINING_LINES + RUN_LINES[1] + edge_case_lines,
    )
    return score_logs(spark, log_path, models.root, str(base_dir / "results"))


def test_rerun_overwrites_only_matching_run_and_empty_input_writes_nothing(
    spark, models, tmp_path
):
    def score(name: str, lines: list[str]) -> results.ScoringResults:
        return score_logs(
            spark,
            write_lines(tmp_path / name, lines),
            models.root,
            str(tmp_path / "results"),
        )

    assert (
        score("0.log", ["junk"]).predictions().isEmpty()
        and not (tmp_path / "results").exists()
    )
    score("1.log", RUN_LINES[1] + RUN_LINES[2])
    scoring_results = score("2.log", make_visit_lines("z", 1, VISITORS))
    expected = [(RUN_IDS[1], VISITORS), (RUN_IDS[2], GIT)]
    assert (
        collect_sorted_tuples(scoring_results.predictions(), "run_id", "cluster_id")
        == expected
    )
    assert (
        collect_sorted_tuples(scoring_results.rollups(), "run_id", "cluster_id")
        == expected
    )
    assert (
        collect_sorted_tuples(
            results.read_rollup_files(spark, scoring_results.document_folders()),
            "run_id",
            "cluster_id",
        )
        == expected
    )
    assert [
        json.loads(text)["generated_at"]
        for (text,) in collect_sorted_tuples(scoring_results.documents())
    ] == [RUN_IDS[1], RUN_IDS[2]]


def test_small_run_has_bounded_spark_job_count(spark, models, tmp_path):
    log_path = write_lines(tmp_path / "access.log", RUN_LINES[1])
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "small run")
    try:
        score_logs(spark, log_path, models.root, str(tmp_path / "results"))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup("small run")) <= 25


def test_high_volume_windows_are_scored_and_stored_with_bounded_row_size(
    spark, tight, tmp_path
):
    def score(session, name: str) -> results.ScoringResults:
        slices = build_window_slices(make_requests_df(session, lines))
        scoring_results = results.ScoringResults(session, str(tmp_path / name))
        model = ModelStore(session, str(tmp_path)).publish(
            TrafficModel.from_labels(slices, scenario.labels(session))
        )
        score_windows(
            slices, model, scenario.cluster_map(session), scoring_results, "web"
        )
        return scoring_results

    tight.conf.unset(BROADCAST_NUMBERS.setting)
    high_volume_lines = (
        make_visit_lines("t13", 0, SECRETS) * 12
        + make_visit_lines("flood", 1, SECRETS, ("/x",)) * 20
    )
    lines = scenario.TRAINING_LINES + RUN_LINES[1] + high_volume_lines
    unsliced = score(spark, "whole")
    sliced = score(tight, "sliced")
    assert sliced.matches.read().selectExpr("max(size(paths))").first()[0] <= 20
    assert_same_rows(
        *(
            scoring_results.predictions(with_lists=True).drop("model_version")
            for scoring_results in (sliced, unsliced)
        )
    )
    assert_same_rows(
        with_text_lists(sliced.rollups()), with_text_lists(unsliced.rollups())
    )


def test_prediction_files_round_trip(spark, scored, tmp_path):
    predictions = scored.predictions(with_lists=True)
    output_dir = tmp_path / "with space"
    results.write_prediction_files(predictions, str(output_dir))
    reloaded = results.read_prediction_files(
        spark, str(output_dir), list(results.PREDICTION_FILE_TYPES)
    )
    assert len(reloaded.columns) == 21 and reloaded.count() == 5
    assert collect_sorted_tuples(reloaded) == collect_sorted_tuples(
        predictions, *reloaded.columns
    )


def test_reads_prediction_files_with_mixed_schemas_and_list_formats(spark, tmp_path):
    user_agents = ["it's", 'say "hi"', "\x16\\x41", "é", "", "\U000e0001", "'\""]
    escaped = repr(user_agents).replace('"', '""')
    write_lines(
        tmp_path / "a.csv",
        [
            "uas,client_ip,extra,window_start",
            f'"{escaped}",a,1,2026-03-08 15:15:00+00:00',
        ],
    )
    write_lines(tmp_path / "b.csv", ["cluster,client_ip", "17,b"])
    reloaded = results.read_prediction_files(spark, str(tmp_path))
    assert reloaded.columns == ["client_ip", "window_start", "uas", "cluster_id"]
    assert collect_sorted_tuples(reloaded) == [
        ("a", datetime(2026, 3, 8, 15, 15), user_agents, None),
        ("b", None, None, 17),
    ]


def test_rollup_files_round_trip_with_and_without_indentation(spark, scored, tmp_path):
    documents = nest_rollups(
        scored.rollups(), summarize_runs(scored.predictions()), "web"
    )
    results.write_rollup_files(documents, str(tmp_path / "lines"))
    results.write_rollup_files(documents, str(tmp_path / "files"), file_per_run=True)
    first, second = (
        file.read_text()
        for file in (tmp_path / "files").glob("*.json")
        if file.stat().st_size
    )
    write_lines(
        tmp_path / "mixed/1.json",
        [json.dumps(json.loads(first), indent=2, sort_keys=True)],
    )
    write_lines(tmp_path / "mixed/2.json", [second])
    for input_dirs in (
        str(tmp_path / "lines"),
        str(tmp_path / "mixed"),
        scored.document_folders(),
    ):
        reloaded = results.read_rollup_files(spark, input_dirs)
        assert collect_sorted_tuples(
            reloaded, *scored.rollups().columns
        ) == collect_sorted_tuples(scored.rollups())
        assert set(collect_sorted_tuples(reloaded, "run_id", "total_windows")) == {
            (RUN_IDS[1], 3),
            (RUN_IDS[2], 2),
        }


def test_unmapped_clusters_fall_back_to_noise_cluster_metadata(spark, tmp_path):
    cluster_metadata = {
        "-1": {"label": "Unplaced", "patterns": ["a", None, "b"]},
        "4": {"severity": "HIGH"},
        "comment": {},
    }
    path = write_lines(tmp_path / "map.json", [json.dumps(cluster_metadata, indent=1)])
    clusters = create_local_df(spark, [(4,), (9,)], "cluster_id bigint")
    assert collect_sorted_tuples(
        describe_clusters(clusters, read_cluster_map(spark, path))
    ) == [
        (4, "Unknown", "HIGH", []),
        (9, "Unplaced", "Investigate", ["a", "b"]),
    ]
    missing_map = read_cluster_map(spark, str(tmp_path / "absent.json"))
    assert collect_sorted_tuples(describe_clusters(clusters, missing_map)) == [
        (cluster_id, "Unknown", "Investigate", []) for cluster_id in (4, 9)
    ]


def test_model_without_labelled_windows_returns_no_matches(spark):
    slices = build_window_slices(make_requests_df(spark, RUN_LINES[1]))
    assert (
        TrafficModel.from_labels(slices, scenario.labels(spark)).match(slices).isEmpty()
    )
