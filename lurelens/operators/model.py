"""The scoring model: a feature space and the clustered training windows that new windows are matched to."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame

from lurelens.operators.features import SCORING_FEATURES, FeatureSpace, OnMissing
from lurelens.operators.profiles import cluster_path_hits, top_paths
from lurelens.operators.relational import coalesce_if_tiny
from lurelens.operators.scoring import ExemplarIndex, SavedIndex
from lurelens.operators.windows import SCORING_WINDOWS, WINDOW_KEY, join_windows
from lurelens.session import run_concurrently
from lurelens.sources.scratch import materialize


@dataclass(frozen=True)
class TrafficModel:
    """The training artifacts used for scoring, monitoring and triage.

    ``exemplars`` are the training windows with counters, vector and ``cluster_id``. ``top_paths`` holds each
    cluster's most requested paths, and ``clusters`` holds cluster labels and severities if rules were applied.
    ``windows`` names the window type the model was fitted on; counters with the same name differ between types.
    """

    space: FeatureSpace
    exemplars: DataFrame
    top_paths: DataFrame
    clusters: DataFrame | None = None
    parameters: dict[str, Any] = field(default_factory=dict)
    windows: str = SCORING_WINDOWS.name
    version: str | None = None
    saved_index: SavedIndex | None = None

    @classmethod
    def from_labels(cls, slices: DataFrame, labels: DataFrame) -> TrafficModel:
        """Fit a model on the windows that have a ``cluster_id`` in ``labels``."""
        labelled = join_windows(slices, labels.select(*WINDOW_KEY, "cluster_id"))
        space = FeatureSpace.fit(labelled, SCORING_FEATURES)
        baseline_paths = top_paths(cluster_path_hits(slices, labels))
        return cls(
            space,
            space.transform(labelled),
            baseline_paths,
            parameters={"clustering": "given labels"},
        )

    @cached_property
    def index(self) -> ExemplarIndex:
        return ExemplarIndex(self.exemplars, self.space.width, saved=self.saved_index)

    def indexed(self) -> TrafficModel:
        """Build the search index eagerly, so that searches do not block on it and it persists across micro-batches."""
        self.index.prepare()
        return self

    def match(
        self,
        slices: DataFrame,
        on_missing: OnMissing = "raise",
        during: Column | None = None,
    ) -> DataFrame:
        """Return the scoring windows not seen in training, each with its vector and nearest exemplar.

        ``during`` is a predicate on ``window_start`` that all slices must satisfy; it prunes the exemplar scan.
        """
        if self.windows != SCORING_WINDOWS.name:
            raise ValueError(
                f"version {self.version} was fitted on {self.windows}, not on {SCORING_WINDOWS.name}"
            )

        def vectorize_unseen_windows() -> DataFrame:
            seen = self.exemplars if during is None else self.exemplars.filter(during)
            unseen = join_windows(slices, seen.select(*WINDOW_KEY), "left_anti")
            return coalesce_if_tiny(
                materialize(self.space.transform(unseen, on_missing))
            )

        _, vectors = run_concurrently(
            slices.sparkSession, [self.indexed, vectorize_unseen_windows]
        )
        return self.index.nearest(vectors)
