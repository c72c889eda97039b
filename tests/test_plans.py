"""Tests for the physical plans of the highest-volume queries."""

from __future__ import annotations

import subprocess
import sys
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from lurelens.limits import TINY_BYTES
from lurelens.operators.features import SCORING_FEATURES, FeatureSpace
from lurelens.operators.neighbours import best_hits
from lurelens.operators.profiles import cluster_path_hits, top_paths
from lurelens.operators.rate_limits import compute_request_rates
from lurelens.operators.requests import parse_log_lines
from lurelens.operators.windows import build_window_slices, with_texts
from lurelens.sources.scratch import scratch_path
from tests import scenario
from tests.support import data_dir, make_requests_df


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def slices(spark) -> DataFrame:
    """Return a few window slices that are planned as a large table."""
    session = spark.newSession()
    session.conf.set(TINY_BYTES.setting, 0)
    return build_window_slices(make_requests_df(session, scenario.TRAINING_LINES))


def test_parsing_matches_each_line_once_and_prunes_unused_columns(spark, plan_of):
    requests = parse_log_lines(
        spark.read.parquet(f"{data_dir('sf0.001')}/access_log.parquet")
    )
    plan = plan_of(requests)
    assert plan.count("regexp_replace(line") == plan.count("gettimestamp(") == 1
    assert "Exchange" not in plan and "Python" not in plan
    rates_plan = plan_of(compute_request_rates(requests))
    assert (
        "ReadSchema: struct<line:string>" in rates_plan
        and "regexp_replace(target" not in rates_plan
    )


def test_vectors_and_texts_of_single_slice_windows_need_no_shuffle(slices, plan_of):
    vectors_plan = plan_of(FeatureSpace.fit(slices, SCORING_FEATURES).transform(slices))
    assert (
        "Exchange" not in vectors_plan + plan_of(with_texts(slices))
        and "Python" not in vectors_plan
    )
    assert vectors_plan.count("UDF(") == 1 and "uas" not in vectors_plan


def test_top_paths_applies_partial_limit_before_shuffle(spark, slices, plan_of):
    plan = plan_of(top_paths(cluster_path_hits(slices, scenario.labels(spark))))
    assert "row_number(), 50, Partial" in plan


def test_kernels_unpickle_without_the_package_installed(tmp_path):
    script = "import pickle, sys; sys.modules['lurelens'] = None; pickle.loads(sys.stdin.buffer.read())"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(best_hits),
        cwd=tmp_path,
        check=True,
    )


def test_scratch_path_requires_shared_directory_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=context))
