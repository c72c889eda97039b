"""Train clustering models on logs, label their clusters and publish them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurelens.functions.time import utc_day
from lurelens.operators.centroids import cluster_centroids, top_terms
from lurelens.operators.density import (
    DEFAULT_SETTING,
    DensityParams,
    cluster_points,
    cluster_by_density,
    with_clusters,
)
from lurelens.operators.drift import centre_shifts
from lurelens.operators.features import (
    KMEANS_FEATURES,
    MINUTE_FEATURES,
    SCORING_FEATURES,
    FeatureConfig,
    FeatureSpace,
)
from lurelens.operators.kmeans import cluster_by_kmeans
from lurelens.operators.labelling import (
    label_clusters,
    rate_severity,
    with_predicted_label,
)
from lurelens.operators.model import TrafficModel
from lurelens.operators.points import deduplicate_vectors
from lurelens.operators.profiles import cluster_path_hits, profile_clusters, top_paths
from lurelens.operators.projection import Projection
from lurelens.operators.scoring import assign_nearest_centroid, apply_noise_threshold
from lurelens.operators.splits import DEFAULT_SEED, random_split, temporal_split
from lurelens.operators.tuning import DEFAULT_GRID, measure_settings, rank_settings
from lurelens.operators.windows import (
    MODEL_WINDOWS,
    RAW_REQUEST_WINDOWS,
    STATUS_CLASS_WINDOWS,
    WINDOW_KEY,
    build_window_slices,
    without_lists,
)
from lurelens.plans.ingest import read_csv_requests, read_requests
from lurelens.session import run_concurrently
from lurelens.sources.models import ModelStore
from lurelens.sources.rules import read_rules
from lurelens.sources.scratch import materialize
from lurelens.sources.tables import Paths


def _vectorize_train_test(
    split_slices: DataFrame, config: FeatureConfig
) -> tuple[FeatureSpace, DataFrame, DataFrame]:
    """Fit a feature space on the training split only, and return it with the train and test vectors."""
    space = FeatureSpace.fit(split_slices.filter("split = 'train'"), config)
    vectors = materialize(space.transform(split_slices))
    return space, vectors.filter("split = 'train'"), vectors.filter("split = 'test'")


def _build_labelled_model(
    slices: DataFrame,
    space: FeatureSpace,
    clustered: DataFrame,
    rules: DataFrame,
    params: dict[str, Any],
) -> TrafficModel:
    exemplars = materialize(clustered.drop("split"))
    paths = materialize(top_paths(cluster_path_hits(slices, exemplars)))
    clusters = rate_severity(label_clusters(paths, rules), rules)
    return TrafficModel(
        space,
        exemplars,
        paths,
        clusters,
        {"clustering": "density", "metric": "cosine", **params},
    )


@dataclass(frozen=True)
class HoldoutEvaluation:
    """Holdout ``windows`` with their nearest neighbour, predicted cluster and label."""

    model: TrafficModel
    windows: DataFrame

    def report(self) -> DataFrame:
        """Return each cluster's label, test window count, distance threshold and projected centroid shift."""
        projection = Projection.fit(
            self.model.exemplars, self.model.space.width, 3, by_direction=True
        )
        shifts = centre_shifts(
            projection.transform(self.model.exemplars),
            projection.transform(self.windows),
        )
        counts = self.windows.groupBy("cluster_id", "pred_label", "threshold").agg(
            F.count("*").alias("windows")
        )
        return counts.join(shifts.drop("train_n", "new_n"), "cluster_id", "left")


@dataclass(frozen=True)
class TrainingResult:
    """A published model and the vectors of the most recent windows, which were held out from training."""

    model: TrafficModel
    holdout: DataFrame

    def evaluate(self) -> HoldoutEvaluation:
        """Score the holdout windows as a single batch, using the production scoring logic."""
        scored = with_predicted_label(
            apply_noise_threshold(self.model.index.nearest(self.holdout)),
            self.model.clusters,
        )
        return HoldoutEvaluation(
            self.model, scored.withColumn("cluster_strength", F.expr("1 - distance"))
        )


def train_on_windows(
    slices: DataFrame,
    rules: DataFrame,
    store: ModelStore,
    params: DensityParams = DEFAULT_SETTING,
    holdout_fraction: float = 0.2,
    verify: Callable[[TrafficModel], None] | None = None,
) -> TrainingResult:
    """Cluster the older windows by density, label the clusters using the rules, then verify and publish the model."""
    space, train, test = _vectorize_train_test(
        temporal_split(slices, holdout_fraction), SCORING_FEATURES
    )
    clustered = cluster_by_density(train, space.width, params)
    model = _build_labelled_model(
        slices,
        space,
        clustered,
        rules,
        {**params._asdict(), "holdout": holdout_fraction},
    )
    return TrainingResult(store.publish(model, verify=verify), test)


def train_traffic_model(
    spark: SparkSession,
    logs: Paths,
    models_path: str,
    rules_path: str | None = None,
    params: DensityParams = DEFAULT_SETTING,
) -> TrainingResult:
    """Train a model on access logs and publish it as the default version for scoring."""
    slices = build_window_slices(read_requests(spark, logs), MODEL_WINDOWS)
    return train_on_windows(
        slices, read_rules(spark, rules_path), ModelStore(spark, models_path), params
    )


def publish_daily_models(
    slices: DataFrame, labels: DataFrame, store: ModelStore
) -> list[TrafficModel]:
    """Backfill one version per UTC day, fitted on all labelled windows to date and timestamped with the latest one."""
    labels = labels.join(without_lists(slices), WINDOW_KEY, "left_semi")
    daily_cutoffs = (
        labels.groupBy(utc_day("window_start"))
        .agg(F.max(F.unix_seconds("window_start")))
        .collect()
    )

    def publish(cutoff: int) -> TrafficModel:
        model = TrafficModel.from_labels(
            slices, labels.filter(f"window_start <= timestamp_seconds({cutoff})")
        )
        return store.publish(model, datetime.fromtimestamp(cutoff, UTC))

    return run_concurrently(
        store.spark, [partial(publish, cutoff) for _, cutoff in sorted(daily_cutoffs)]
    )


class MinuteTrainingResult(NamedTuple):
    """The published model, the ranked grid search results, and every window with its coordinates, cluster and label."""

    model: TrafficModel
    settings: DataFrame
    windows: DataFrame


def _project_and_assign_clusters(model: TrafficModel, test: DataFrame) -> DataFrame:
    """Project the train and test windows to 2D, and assign each test window to the nearest centroid."""
    projection = Projection.fit(
        model.exemplars, model.space.width, 2, by_direction=True
    )
    all_windows = model.exemplars.withColumn("split", F.lit("train")).unionByName(
        test, allowMissingColumns=True
    )
    projected = materialize(projection.transform(all_windows).drop("vector"))
    train = projected.filter("split = 'train'")
    return train.union(
        assign_nearest_centroid(train, projected.filter("split = 'test'")).select(
            *train.columns
        )
    )


def train_minute_density_model(
    spark: SparkSession,
    logs: Paths,
    models_path: str,
    rules_path: str | None = None,
    param_grid: Sequence[DensityParams] = DEFAULT_GRID,
) -> MinuteTrainingResult:
    """Cluster the one-minute windows of CSV logs by density, selecting hyperparameters by grid search."""
    slices = build_window_slices(
        read_csv_requests(spark, logs), STATUS_CLASS_WINDOWS._replace(lists=["paths"])
    )
    space, train, test = _vectorize_train_test(random_split(slices), MINUTE_FEATURES)
    points = deduplicate_vectors(train, space.width)
    assignments = materialize(cluster_points(points, param_grid))
    ranked_settings = materialize(
        rank_settings(measure_settings(points, assignments, param_grid))
    )
    best_setting_no = next(
        (
            row.setting_no
            for row in ranked_settings.filter("setting_rank = 1").collect()
        ),
        1,
    )
    best_params = param_grid[best_setting_no - 1]._asdict()

    clustered = with_clusters(
        train, points, assignments.filter(f"setting_no = {best_setting_no}")
    )
    model = _build_labelled_model(
        slices, space, clustered, read_rules(spark, rules_path), best_params
    )
    model = ModelStore(spark, models_path).publish(
        replace(model, windows=STATUS_CLASS_WINDOWS.name)
    )
    windows = (
        with_predicted_label(_project_and_assign_clusters(model, test), model.clusters)
        .withColumnRenamed("pred_label", "cluster_label")
        .withColumns(
            {name: F.lit(value).cast("int") for name, value in best_params.items()}
        )
    )
    return MinuteTrainingResult(model, ranked_settings, windows)


@dataclass(frozen=True)
class KMeansTrainingResult:
    """The clustered ``train`` windows and the held-out ``test`` windows."""

    space: FeatureSpace
    train: DataFrame
    test: DataFrame

    def windows(self) -> DataFrame:
        """Return all windows. ``cluster_id`` and ``distance`` are null for the test split."""
        return self.train.unionByName(self.test, allowMissingColumns=True).drop(
            "vector", "fingerprint"
        )

    def profiles(self) -> DataFrame:
        return profile_clusters(self.train, KMEANS_FEATURES.columns)

    def top_terms(self) -> DataFrame:
        return top_terms(cluster_centroids(self.train, self.space))


def train_kmeans_model(
    spark: SparkSession, logs: Paths, k: int = 5, seed: int = DEFAULT_SEED
) -> KMeansTrainingResult:
    """Cluster the one-minute windows of CSV logs by k-means on their raw request lines and counters."""
    slices = build_window_slices(read_csv_requests(spark, logs), RAW_REQUEST_WINDOWS)
    space, train, test = _vectorize_train_test(
        random_split(slices, seed=seed), KMEANS_FEATURES
    )
    return KMeansTrainingResult(
        space, cluster_by_kmeans(train, space.width, k, seed), test
    )
