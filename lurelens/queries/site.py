"""A site's raw tables and the pipeline stages shared across queries."""

from __future__ import annotations

from functools import cached_property
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from lurelens.operators.features import KMEANS_FEATURES, SCORING_FEATURES, FeatureSpace
from lurelens.operators.knowledge import build_knowledge_entries
from lurelens.operators.model import TrafficModel
from lurelens.operators.profiles import (
    cluster_path_hits,
    count_cluster_paths,
    top_paths,
)
from lurelens.operators.projection import Projection
from lurelens.operators.rollups import build_cluster_rollups
from lurelens.operators.scoring import apply_noise_threshold, predict_by_run
from lurelens.operators.windows import (
    MODEL_WINDOWS,
    RAW_REQUEST_WINDOWS,
    SCORING_WINDOWS,
    WINDOW_KEY,
    compute_window_counters,
    join_windows,
    build_window_slices,
)
from lurelens.plans.ingest import read_csv_requests, read_requests
from lurelens.plans.scoring import score_windows
from lurelens.plans.triage import TriageDesk
from lurelens.session import run_concurrently
from lurelens.sources.gateway import read_gateway_events
from lurelens.sources.knowledge import read_knowledge_nodes
from lurelens.sources.models import ModelStore
from lurelens.sources.results import ScoringResults
from lurelens.sources.rules import read_cluster_map, read_rules
from lurelens.sources.scratch import materialize, scratch_path

LOG_TABLE = "access_log"
LABEL_SCHEMA = "client_ip string, window_start timestamp, cluster_id bigint"


class Site:
    """A site's pipeline stages, computed lazily and cached only for the lifetime of the instance.

    The ``window_labels`` table defines the deployed model: windows listed there are *labelled*, and
    all other access log windows are *new*. Windows include user agents only if ``with_agents`` is true.
    """

    def __init__(self, spark: SparkSession, data_dir: str, with_agents: bool = False):
        self.spark = spark
        self._kind = SCORING_WINDOWS if with_agents else MODEL_WINDOWS
        self._data_dir = data_dir.rstrip("/")
        self._saving, self._model_store = Lock(), None

    def path(self, table: str) -> str:
        return f"{self._data_dir}/{table}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    @cached_property
    def requests(self) -> DataFrame:
        return read_requests(self.spark, self.path(LOG_TABLE))

    @cached_property
    def csv_requests(self) -> DataFrame:
        return read_csv_requests(self.spark, self.path("csv_log"))

    @cached_property
    def events(self) -> DataFrame:
        return read_gateway_events(self.spark, self.path("gateway_events"))

    @cached_property
    def entries(self) -> DataFrame:
        return build_knowledge_entries(
            read_knowledge_nodes(self.spark, self.path("kb_nodes"))
        )

    @cached_property
    def labels(self) -> DataFrame:
        return self.spark.read.schema(LABEL_SCHEMA).parquet(self.path("window_labels"))

    @cached_property
    def rules(self) -> DataFrame:
        return read_rules(self.spark, self.path("label_rules"))

    @cached_property
    def cluster_map(self) -> DataFrame:
        return read_cluster_map(self.spark, self.path("cluster_map"))

    @cached_property
    def slices(self) -> DataFrame:
        return build_window_slices(self.requests, self._kind)

    @cached_property
    def labelled_slices(self) -> DataFrame:
        return join_windows(self.slices, self.labels)

    def labelled_counters(self) -> DataFrame:
        """Compute counters for the labelled windows, without array columns, in a single scan of the log."""
        return compute_window_counters(self.requests).join(self.labels, WINDOW_KEY)

    def cluster_hits(self) -> DataFrame:
        """Count requests per deployed cluster and path in a single scan of the log."""
        return count_cluster_paths(
            MODEL_WINDOWS.requests_in_windows(self.requests), self.labels
        )

    @cached_property
    def top_paths(self) -> DataFrame:
        return top_paths(cluster_path_hits(self.slices, self.labels))

    @cached_property
    def space(self) -> FeatureSpace:
        return FeatureSpace.fit(self.labelled_slices, SCORING_FEATURES)

    @cached_property
    def labelled_vectors(self) -> DataFrame:
        """Feature vectors for the labelled windows only, recomputed on every Spark action."""
        return self.space.transform(self.labelled_slices)

    @cached_property
    def vectors(self) -> DataFrame:
        """All windows with their feature vector, ``origin`` (train or new) and, if labelled, cluster ID."""
        vectors = self.space.transform(join_windows(self.slices, self.labels, "left"))
        origin_expr = "if(cluster_id IS NULL, 'new', 'train') AS origin"
        return materialize(
            vectors.selectExpr("* EXCEPT (cluster_id)", "cluster_id", origin_expr)
        )

    @cached_property
    def train(self) -> DataFrame:
        return self.vectors.filter("origin = 'train'").drop("origin")

    @cached_property
    def new(self) -> DataFrame:
        return self.vectors.filter("origin = 'new'").drop("origin", "cluster_id")

    @cached_property
    def model(self) -> TrafficModel:
        return TrafficModel(self.space, self.train, self.top_paths)

    def save_model(self) -> ModelStore:
        """Create a model store with the deployed model as its only version."""
        store = ModelStore(self.spark, scratch_path(self.spark))
        store.publish(TrafficModel.from_labels(self.slices, self.labels))
        return store

    @property
    def model_store(self) -> ModelStore:
        """The model store, created only once across threads because results reference the model version."""
        with self._saving:
            self._model_store = self._model_store or self.save_model()
            return self._model_store

    @cached_property
    def projection(self) -> Projection:
        return Projection.fit(self.train, self.space.width, 3, by_direction=True)

    @cached_property
    def matches(self) -> DataFrame:
        """New windows with their nearest labelled neighbour."""
        return self.model.index.nearest(self.new)

    @cached_property
    def assigned(self) -> DataFrame:
        """Cluster assignments for new windows with a global noise threshold, as used in monitoring."""
        return apply_noise_threshold(self.matches)

    @cached_property
    def predictions(self) -> DataFrame:
        """Cluster assignments for new windows with a per-run noise threshold, as used in scoring."""
        return materialize(predict_by_run(self.matches.drop("vector", "fingerprint")))

    @cached_property
    def rollups(self) -> DataFrame:
        return build_cluster_rollups(self.predictions, self.slices, self.cluster_map)

    @cached_property
    def results_folder(self) -> str:
        """The scoring output directory. The first access runs the scoring job with the saved model."""
        output_dir = scratch_path(self.spark)
        model = self.model_store.load()
        score_windows(
            self.slices,
            model,
            self.cluster_map,
            ScoringResults(self.spark, output_dir),
            LOG_TABLE,
        )
        return output_dir

    @cached_property
    def desk(self) -> TriageDesk:
        return TriageDesk.open(
            self.spark,
            models=self.model_store.root,
            cluster_map=self.path("cluster_map"),
            knowledge=self.path("kb_nodes"),
            index=scratch_path(self.spark),
            rules=self.path("label_rules"),
        )

    def results_and_desk(self) -> list:
        """Compute ``results_folder`` and the triage context (``desk``) concurrently once the model is saved."""
        self.model_store.load()
        return run_concurrently(
            self.spark, [lambda: self.results_folder, lambda: self.desk]
        )

    def request_vectors(self) -> tuple[FeatureSpace, DataFrame]:
        """Fit the k-means feature space on all one-minute CSV log windows and return it with their vectors."""
        slices = build_window_slices(self.csv_requests, RAW_REQUEST_WINDOWS)
        feature_space = FeatureSpace.fit(slices, KMEANS_FEATURES)
        return feature_space, feature_space.transform(slices)
