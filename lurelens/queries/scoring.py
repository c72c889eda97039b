"""Queries that score new traffic against the deployed model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurelens.operators import rollups, scoring
from lurelens.operators.context import TRIAGE_COLUMNS
from lurelens.operators.windows import (
    WINDOW_KEY,
    join_windows,
    drop_counters,
    with_texts,
)
from lurelens.plans.scoring import score_windows
from lurelens.queries.site import LOG_TABLE, Site
from lurelens.sources import results
from lurelens.sources.archive import RunArchive
from lurelens.sources.scratch import materialize, scratch_path

PREDICTION_COLUMNS = [
    *WINDOW_KEY,
    "run_id",
    "request_count",
    "ratio_4xx",
    "cluster_id",
    "cluster_strength",
]

_MATCH_COLUMNS = [
    *WINDOW_KEY,
    "neighbour_ip",
    "neighbour_start",
    "cluster_id",
    "distance",
]


def nearest_training_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each new window's nearest labelled neighbour by exact cosine search."""
    return Site(spark, data_dir).matches.select(*_MATCH_COLUMNS)


def approx_nearest_training_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each new window's approximate nearest labelled neighbour by probing the closest index cells."""
    site = Site(spark, data_dir)
    index = scoring.ExemplarIndex(site.train, site.space.width, approximate=True)
    return index.nearest(site.new).select(*_MATCH_COLUMNS)


def approx_noise_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily 85th percentile of neighbour distances and report the windows above it."""
    return scoring.approximate_daily_thresholds(Site(spark, data_dir).matches)


def assign_nearest_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign new windows to the nearest centroid in the projected space, marking the farthest 15% as noise."""
    site = Site(spark, data_dir)
    projected = site.projection.transform(site.vectors)
    projected = materialize(
        projected.select(*WINDOW_KEY, "fingerprint", "origin", "cluster_id", "x", "y")
    )
    assignments = scoring.assign_nearest_centroid(
        projected.filter("origin = 'train'"), projected.filter("origin = 'new'")
    )
    return assignments.select(*WINDOW_KEY, "nearest_cluster", "distance", "cluster_id")


def score_new_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scoring job with the saved model and return the stored predictions."""
    scoring_results = results.ScoringResults(
        spark, Site(spark, data_dir, with_agents=True).results_folder
    )
    return scoring_results.predictions().select(*PREDICTION_COLUMNS)


def scoring_run_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scoring job's stored rollups: label, top paths and status totals per run and cluster."""
    scoring_results = results.ScoringResults(
        spark, Site(spark, data_dir, with_agents=True).results_folder
    )
    return rollups.with_text_lists(scoring_results.rollups()).select(
        *rollups.RUN_CLUSTER_KEY, *rollups.ROLLUP_COLUMNS
    )


def run_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise model health per scoring run: window count, noise rate and mean cluster strength."""
    return rollups.summarize_runs(Site(spark, data_dir).predictions)


def reload_prediction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write predictions to the CSV files consumed by triage and read them back."""
    site = Site(spark, data_dir, with_agents=True)
    output_dir = scratch_path(spark)
    results.write_prediction_files(
        with_texts(join_windows(drop_counters(site.slices), site.predictions)),
        output_dir,
    )
    reloaded = results.read_prediction_files(spark, output_dir)
    return reloaded.withColumn("agent_text", F.array_join("uas", "\n")).select(
        *TRIAGE_COLUMNS
    )


def archive_scoring_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive one CSV per scoring run and list each run's location, statistics and gap since the previous run."""
    site = Site(spark, data_dir, with_agents=True)
    output_dir = scratch_path(spark)
    scoring_results = results.ScoringResults(spark, output_dir)
    archive = RunArchive.beside(spark, output_dir)
    score_windows(
        site.slices,
        site.model_store.load(),
        site.cluster_map,
        scoring_results,
        LOG_TABLE,
        archive,
    )
    return archive.listing()


def reload_rollup_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rollups and run summaries as nested JSON documents and read them back."""
    site = Site(spark, data_dir)
    output_dir = scratch_path(spark)
    documents = rollups.nest_rollups(
        site.rollups, rollups.summarize_runs(site.predictions), LOG_TABLE
    )
    results.write_rollup_files(documents, output_dir)
    return rollups.with_text_lists(results.read_rollup_files(spark, output_dir))
