"""Tests that results stay tied to the model version that produced them and incompatible versions are rejected."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from lurelens.operators.windows import STATUS_CLASS_WINDOWS, build_window_slices
from lurelens.plans.scoring import score_logs, score_windows
from lurelens.plans.triage import read_scored_runs
from lurelens.sources.models import ModelStore
from lurelens.sources.results import ScoringResults
from lurelens.streaming.scoring import ScoringStream
from tests.scenario import GIT, RUN_LINES, SECRETS, VISITORS, make_visit_lines
from tests.support import make_requests_df, collect_sorted_tuples, write_lines


@pytest.fixture
def store(spark, models, tmp_path) -> ModelStore:
    model_store = ModelStore(spark, str(tmp_path / "models"))
    model_store.publish(models.load())
    return model_store


def test_rejects_model_with_incompatible_window_spec(spark, store, tmp_path):
    store.publish(replace(store.load(), windows=STATUS_CLASS_WINDOWS.name))
    with pytest.raises(ValueError, match="one-minute"):
        score_logs(
            spark,
            write_lines(tmp_path / "access.log", RUN_LINES[1]),
            store.root,
            str(tmp_path / "results"),
        )


def test_triage_uses_the_model_version_that_scored_the_run(
    spark, store, desk, tmp_path
):
    old_model = store.load()
    results = str(tmp_path / "results")
    slices = build_window_slices(make_requests_df(spark, RUN_LINES[1]))
    score_windows(
        slices, old_model, desk.cluster_map, ScoringResults(spark, results), "web"
    )
    # Against this baseline, the run's benign visitor would look like a traffic spike.
    new_model = store.publish(
        replace(
            old_model,
            exemplars=old_model.exemplars.withColumn("request_count", F.lit(1)),
        )
    )
    runs = read_scored_runs(spark, results)
    queue = replace(desk, model=new_model, store=store).queue(runs)
    assert collect_sorted_tuples(queue, "cluster_id", "model_version") == [
        (SECRETS, old_model.version),
        (GIT, old_model.version),
    ]
    with pytest.raises(ValueError, match=old_model.version):
        replace(desk, model=new_model).queue(runs)


def test_stream_does_not_mix_model_versions_within_a_run(spark, store, desk, tmp_path):
    old_model = store.load()
    root = str(tmp_path / "job")
    new_model = store.publish(
        replace(
            old_model,
            exemplars=old_model.exemplars.withColumn(
                "cluster_id", F.col("cluster_id") + 10
            ),
        )
    )
    ScoringStream(spark, root, old_model, desk.cluster_map, "web").add_requests(
        make_requests_df(spark, make_visit_lines("a", 1, GIT)), "batch0"
    )
    job = ScoringStream(spark, root, new_model, desk.cluster_map, "web")
    job.add_requests(
        make_requests_df(spark, make_visit_lines("b", 1, VISITORS)), "batch1"
    )
    expected = [(VISITORS + 10, new_model.version), (GIT + 10, new_model.version)]
    assert (
        collect_sorted_tuples(job.results.predictions(), "cluster_id", "model_version")
        == expected
    )
