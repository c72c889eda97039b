"""Profiling and labelling queries for the deployed model's clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lurelens.operators import centroids, labelling, profiles
from lurelens.operators.windows import MODEL_WINDOWS, WINDOW_KEY, without_lists
from lurelens.queries.site import Site
from lurelens.sources.scratch import materialize


def _label_clusters_with_severity(top_paths: DataFrame, rules: DataFrame) -> DataFrame:
    return labelling.rate_severity(
        labelling.label_clusters(materialize(top_paths), rules), rules
    )


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, share and average metrics of each cluster."""
    return profiles.profile_clusters(
        materialize(Site(spark, data_dir).labelled_counters())
    )


def cluster_top_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most requested paths per cluster."""
    return profiles.top_paths(Site(spark, data_dir).cluster_hits())


def approx_top_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50 most requested paths per cluster using sketches."""
    site = Site(spark, data_dir)
    return profiles.approximate_top_paths(
        MODEL_WINDOWS.requests_in_windows(site.requests), site.labels
    )


def endpoint_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's top ten paths with their percentage of its requests."""
    return profiles.endpoint_shares(materialize(Site(spark, data_dir).cluster_hits()))


def endpoint_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heat-map counts and percentages by cluster for the 20 most requested paths."""
    return profiles.endpoint_matrix(materialize(Site(spark, data_dir).cluster_hits()))


def cluster_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 windows of each cluster with a preview of their paths."""
    return profiles.get_cluster_samples(Site(spark, data_dir).labelled_slices)


def cluster_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's centroid, with one row per vector component."""
    site = Site(spark, data_dir)
    return centroids.cluster_centroids(materialize(site.labelled_vectors), site.space)


def centroid_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-weighted path terms in each cluster's centroid."""
    return centroids.top_terms(cluster_centroids(spark, data_dir))


def rule_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every rule that matches a cluster's top paths."""
    return labelling.score_rules(
        materialize(cluster_top_paths(spark, data_dir)), Site(spark, data_dir).rules
    )


def label_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each cluster by its top-scoring rule, with a confidence score and up to two secondary labels."""
    return labelling.label_clusters(
        materialize(cluster_top_paths(spark, data_dir)), Site(spark, data_dir).rules
    )


def cluster_severities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled clusters with their severity, ticket priority and review order."""
    severities = _label_clusters_with_severity(
        cluster_top_paths(spark, data_dir), Site(spark, data_dir).rules
    )
    return labelling.with_review_order(severities).select(
        "cluster_id",
        "is_noise",
        "cluster_label",
        "label_conf",
        "severity",
        "severity_rank",
        "ticket_priority",
        "description",
        "review_order",
    )


def labelled_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deployed model's training windows with their cluster label and severity."""
    site = Site(spark, data_dir)
    windows = without_lists(site.labelled_slices).select(
        *WINDOW_KEY, "request_count", "cluster_id"
    )
    return labelling.attach_labels(
        windows, _label_clusters_with_severity(site.top_paths, site.rules)
    )


def predicted_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new windows by predicted cluster label."""
    site = Site(spark, data_dir)
    clusters = labelling.label_clusters(materialize(site.top_paths), site.rules)
    return labelling.count_predicted_labels(site.predictions, clusters)
