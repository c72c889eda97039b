"""Queries for clustering, model selection and training jobs."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurelens.operators import density, quality, reachability, tuning
from lurelens.operators.density import NOISE
from lurelens.operators.kmeans import compute_elbow_curve
from lurelens.operators.labelling import attach_labels
from lurelens.operators.model import TrafficModel
from lurelens.operators.points import deduplicate_vectors
from lurelens.operators.scoring import build_neighbour_graph
from lurelens.operators.windows import WINDOW_KEY
from lurelens.plans import training
from lurelens.queries.site import LOG_TABLE, Site
from lurelens.sources.models import ModelStore
from lurelens.sources.scratch import materialize, scratch_path
from lurelens.sources.tables import empty_table

_VERSION_SCHEMA = (
    "version string, is_latest boolean, exemplars bigint, noise_exemplars bigint, clusters bigint, terms bigint, "
    "idf_sum double, request_count_mean double, request_count_scale double"
)


def core_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each labelled window's cosine distance to its fifth-nearest neighbour, a measure of isolation."""
    site = Site(spark, data_dir)
    return reachability.core_distances(
        materialize(site.labelled_vectors), site.space.width
    )


def reachability_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the minimum spanning tree of the labelled windows using mutual reachability distance."""
    site = Site(spark, data_dir)
    return reachability.reachability_tree(
        materialize(site.labelled_vectors), site.space.width
    )


def density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recluster the labelled windows by density and return the assignments with each cluster's persistence."""
    site = Site(spark, data_dir)
    clustered = density.cluster_by_density(
        materialize(site.labelled_vectors.drop("cluster_id")), site.space.width
    )
    return clustered.select(*WINDOW_KEY, "cluster_id", "persistence")


def density_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate and rank 28 density clustering parameter combinations on the labelled windows."""
    site = Site(spark, data_dir)
    points = deduplicate_vectors(site.labelled_vectors, site.space.width)
    assignments = materialize(density.cluster_points(points, tuning.DEFAULT_GRID))
    return tuning.rank_settings(
        tuning.measure_settings(points, assignments, tuning.DEFAULT_GRID)
    )


def approx_neighbour_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours for each labelled window."""
    site = Site(spark, data_dir)
    return build_neighbour_graph(
        materialize(site.labelled_vectors), site.space.width, approximate=True
    )


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact Euclidean silhouette score per deployed cluster and overall."""
    site = Site(spark, data_dir)
    return quality.silhouette(
        *quality.as_clustering(site.labelled_vectors, site.space.width)
    ).drop("setting_no")


def approx_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the silhouette score of the deployed clusters from a weighted sample of each."""
    site = Site(spark, data_dir)
    clustering = quality.as_clustering(site.labelled_vectors, site.space.width)
    return quality.approximate_silhouette(*clustering).drop("setting_no")


def davies_bouldin_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Davies-Bouldin index (spread relative to separation) of the deployed clusters; lower is better."""
    site = Site(spark, data_dir)
    metrics = quality.davies_bouldin(
        *quality.as_clustering(site.labelled_vectors, site.space.width)
    )
    metric_exprs = [
        f"round({name}, 6) AS {name}"
        for name in ("spread", "worst_ratio", "overall_index")
    ]
    return metrics.selectExpr("cluster_id", "windows", *metric_exprs)


def kmeans_elbow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute k-means inertia on the CSV log's windows for k from 2 to 10."""
    space, vectors = Site(spark, data_dir).request_vectors()
    return compute_elbow_curve(vectors, space.width)


def _run_kmeans_training(
    spark: SparkSession, data_dir: str
) -> training.KMeansTrainingResult:
    return training.train_kmeans_model(spark, Site(spark, data_dir).path("csv_log"))


def train_kmeans_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CSV log's one-minute windows, with the training split assigned to five k-means clusters."""
    windows = _run_kmeans_training(spark, data_dir).windows()
    return windows.select(
        *WINDOW_KEY, "request_count", "split", "cluster_id", "distance"
    )


def kmeans_cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and mean feature values of the five k-means clusters."""
    return _run_kmeans_training(spark, data_dir).profiles()


def kmeans_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-weighted request terms in each k-means centroid."""
    return _run_kmeans_training(spark, data_dir).top_terms()


def _run_traffic_training(
    spark: SparkSession, data_dir: str
) -> training.TrainingResult:
    site = Site(spark, data_dir)
    return training.train_traffic_model(
        spark, site.path(LOG_TABLE), scratch_path(spark), site.path("label_rules")
    )


def train_traffic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, and return its training windows with cluster, label and severity."""
    model = _run_traffic_training(spark, data_dir).model
    return attach_labels(
        model.exemplars.select(*WINDOW_KEY, "request_count", "cluster_id"),
        model.clusters,
    )


def evaluate_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the most recent 20% of windows with a model trained on the rest."""
    windows = _run_traffic_training(spark, data_dir).evaluate().windows
    return windows.select(
        *WINDOW_KEY,
        "neighbour_ip",
        "neighbour_start",
        "cluster_strength",
        "gated",
        "cluster_id",
        "pred_label",
    )


def holdout_cluster_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and report each cluster's holdout window count and centroid shift."""
    return _run_traffic_training(spark, data_dir).evaluate().report()


def train_minute_density_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster, label and project the CSV log's one-minute windows, selecting hyperparameters by grid search."""
    site = Site(spark, data_dir)
    models_path = scratch_path(spark)
    result = training.train_minute_density_model(
        spark, site.path("csv_log"), models_path, site.path("label_rules")
    )
    return result.windows.select(
        *WINDOW_KEY,
        "request_count",
        "split",
        *density.DensityParams._fields,
        "x",
        "y",
        "cluster_id",
        "cluster_label",
    )


def publish_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one model version per day of labels, and summarize each version as reloaded from the store."""
    site = Site(spark, data_dir)
    store = ModelStore(spark, scratch_path(spark))
    models = training.publish_daily_models(site.slices, site.labels, store)
    latest_version = store.load().version if models else None

    def summarize_model(model: TrafficModel) -> DataFrame:
        request_count_stats = model.space.scaler[
            model.space.columns.index("request_count")
        ]
        return model.exemplars.agg(
            F.lit(model.version),
            F.lit(model.version == latest_version),
            F.count("*"),
            F.expr(f"count_if(cluster_id = {NOISE})"),
            F.expr(f"count(DISTINCT nullif(cluster_id, {NOISE}))"),
            F.lit(len(model.space.vocabulary)),
            F.lit(math.fsum(term.idf for term in model.space.vocabulary)),
            F.lit(request_count_stats.mean),
            F.lit(request_count_stats.scale),
        )

    return reduce(
        DataFrame.union,
        map(summarize_model, models),
        empty_table(spark, _VERSION_SCHEMA),
    )
