"""Check that results are deterministic under stage retries."""

from __future__ import annotations

import corpus_pipeline
from lurelens.llm import queries
from tests.failures import losing_shuffle_output
from tests.llm.support import sort_rows
from tests.support import data_dir


def assert_same_after_failures(session, *jobs) -> None:
    def run_jobs() -> list:
        return [sort_rows(job(session, data_dir("sf0.001")).collect()) for job in jobs]

    expected = run_jobs()
    with losing_shuffle_output(session) as retried_stages:
        assert run_jobs() == expected
    assert all(expected) and retried_stages


def test_pipeline_recovers_from_lost_shuffle_output(spark):
    assert_same_after_failures(spark, corpus_pipeline.run)


def test_other_shuffle_operators_recover_from_lost_shuffle_output(tight):
    assert_same_after_failures(
        tight,
        queries.language_model_scores,
        queries.nearest_neighbours,
        queries.line_dedup,
    )
