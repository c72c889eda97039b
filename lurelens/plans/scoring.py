"""Score new traffic against a saved model."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurelens.functions.periods import Period
from lurelens.functions.time import parse_run_id
from lurelens.operators.model import TrafficModel
from lurelens.operators.rollups import (
    build_cluster_rollups,
    nest_rollups,
    summarize_runs,
)
from lurelens.operators.scoring import predict_by_run
from lurelens.operators.windows import (
    join_windows,
    drop_counters,
    build_window_slices,
    with_texts,
    without_lists,
)
from lurelens.plans.ingest import read_requests
from lurelens.session import run_concurrently
from lurelens.sources.archive import RunArchive
from lurelens.sources.models import ModelStore
from lurelens.sources.results import ScoringResults
from lurelens.sources.revisions import WriteResult
from lurelens.sources.rules import read_cluster_map
from lurelens.sources.tables import Paths, as_list


class ScoredRuns(NamedTuple):
    """Predictions and rollups for a set of complete runs."""

    predictions: DataFrame
    rollups: DataFrame


def write_matches(
    slices: DataFrame, model: TrafficModel, results: ScoringResults, token: str = ""
) -> WriteResult | None:
    """Write the windows not seen in training, with their nearest cluster. Writes nothing if there are none."""
    period = Period.of(slices, "window_start")
    if not period:
        return None
    matches = model.match(slices, during=period.holds("window_start")).drop(
        "vector", "fingerprint"
    )
    matches = matches.withColumn("model_version", F.lit(model.version).cast("string"))
    return results.matches.write(join_windows(drop_counters(slices), matches), token)


def write_runs(
    matches: DataFrame,
    cluster_map: DataFrame,
    results: ScoringResults,
    source: str,
    token: str = "",
    archive: RunArchive | None = None,
) -> ScoredRuns:
    """Apply the noise threshold to complete runs' matches, and write predictions, rollups, documents and CSV files.

    Each run's threshold is joined to its slices, which avoids shuffling their list columns to join the predictions.
    """
    scored_slices = predict_by_run(matches)
    predictions = results.prediction_rows.write(
        without_lists(scored_slices), token
    ).rows()

    def write_rollups() -> DataFrame:
        rollups = build_cluster_rollups(
            predictions, scored_slices, cluster_map
        ).withColumn("run_start", parse_run_id("run_id"))
        rollups = results.rollup_rows.write(rollups, token).rows().drop("run_start")
        results.write_documents(
            nest_rollups(rollups, summarize_runs(predictions), source), token
        )
        return rollups

    def write_csv_files() -> None:
        archive.store(with_texts(scored_slices), token)

    rollups = (
        run_concurrently(matches.sparkSession, [write_rollups, write_csv_files])[0]
        if archive
        else write_rollups()
    )
    return ScoredRuns(predictions, rollups)


def score_windows(
    slices: DataFrame,
    model: TrafficModel,
    cluster_map: DataFrame,
    results: ScoringResults,
    source: str,
    archive: RunArchive | None = None,
) -> None:
    """Score windows and write the results. The windows must cover complete runs."""
    if write_result := write_matches(slices, model, results):
        write_runs(write_result.rows(), cluster_map, results, source, archive=archive)


def score_logs(
    spark: SparkSession,
    logs: Paths,
    models_path: str,
    results_path: str,
    cluster_map_path: str | None = None,
    version: str | None = None,
    csv_files: bool = True,
) -> ScoringResults:
    """Score access logs with a saved model (the latest by default). The logs should cover complete runs.

    Each run is also written to a CSV file in ``RunArchive.beside(spark, results_path)``. Each line lists all of a
    window's requests, so disable ``csv_files`` if request floods can exceed the size limit of a single value.
    """
    results = ScoringResults(spark, results_path)
    model = ModelStore(spark, models_path).load(version)
    cluster_map = read_cluster_map(spark, cluster_map_path)
    archive = RunArchive.beside(spark, results_path) if csv_files else None
    score_windows(
        build_window_slices(read_requests(spark, logs)),
        model,
        cluster_map,
        results,
        ", ".join(as_list(logs)),
        archive,
    )
    return results
