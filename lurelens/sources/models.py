"""Storage for timestamped versions of the scoring model.

A version's tables are written first and its manifest last, so readers never see a partially written version::

    <root>/tables/<version>-<random>/{exemplars,top_paths,clusters}, plus the search index tables
    <root>/versions/<version>.json      vocabulary, scaler, numeric columns, window type, parameters, table schemas
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lurelens.operators.features import FeatureSpace, ScalerParams, VocabularyTerm
from lurelens.operators.model import TrafficModel
from lurelens.operators.scoring import ExemplarIndex, SavedIndex
from lurelens.session import run_concurrently
from lurelens.sources import filesystem
from lurelens.sources.scratch import scratch_scope
from lurelens.sources.tables import write_table

VERSION_FORMAT = "%Y%m%d_%H%M%S"

_TABLES = ("exemplars", "top_paths", "clusters")


@dataclass(frozen=True)
class ModelStore:
    spark: SparkSession
    root: str

    def versions(self) -> list[str]:
        """List the published versions, oldest first."""
        return [
            name.removesuffix(".json")
            for name in filesystem.list_names(self.spark, f"{self.root}/versions")
        ]

    def publish(
        self,
        model: TrafficModel,
        timestamp: datetime | None = None,
        verify: Callable[[TrafficModel], None] | None = None,
    ) -> TrafficModel:
        """Save a new version and its search index, and return the reloaded model.

        If ``timestamp`` is omitted, the new version becomes the latest. ``verify`` is called with the reloaded model
        before it is visible to other readers. If it raises, nothing is published.
        """
        version = (timestamp or self._next_stamp()).strftime(VERSION_FORMAT)
        if version in self.versions():
            raise FileExistsError(f"model version {version} exists under {self.root}")
        tables_dir = f"tables/{version}-{uuid.uuid4().hex}"
        schemas = {}

        def write(name: str, df: DataFrame) -> DataFrame:
            schemas[name] = df.schema.jsonValue()
            return write_table(df, f"{self.root}/{tables_dir}/{name}")

        def write_exemplars_and_index() -> int:
            with scratch_scope(self.spark):
                index = ExemplarIndex(
                    write("exemplars", model.exemplars), model.space.width
                ).for_saving()
                run_concurrently(
                    self.spark, [partial(write, *item) for item in index.tables.items()]
                )
            return index.points

        other_writes = [
            partial(write, name, df)
            for name in _TABLES[1:]
            if (df := getattr(model, name)) is not None
        ]
        num_points, *_ = run_concurrently(
            self.spark, [write_exemplars_and_index, *other_writes]
        )
        manifest = {
            "parameters": model.parameters,
            "windows": model.windows,
            "tokeniser": model.space.tokeniser,
            "numeric_columns": model.space.columns,
            "scaler": [item._asdict() for item in model.space.scaler],
            "vocabulary": [item._asdict() for item in model.space.vocabulary],
            "folder": tables_dir,
            "tables": schemas,
            "points": num_points,
        }
        manifest_json = json.dumps(manifest, indent=1)
        loaded_model = self._model_of(version, manifest_json)
        if verify:
            verify(loaded_model)
        filesystem.publish_text(self.spark, self._manifest_path(version), manifest_json)
        return loaded_model

    def load(self, version: str | None = None) -> TrafficModel:
        """Load the given model version, defaulting to the latest."""
        versions = self.versions()
        version = version or max(versions, default=None)
        if version not in versions:
            raise FileNotFoundError(
                f"no model version {version or 'at all'} under {self.root}"
            )
        return self._model_of(
            version, filesystem.read_text(self.spark, self._manifest_path(version))
        )

    def _model_of(self, version: str, manifest_json: str) -> TrafficModel:
        manifest = json.loads(manifest_json)
        vocabulary = tuple(VocabularyTerm(**item) for item in manifest["vocabulary"])
        space = FeatureSpace(
            manifest["tokeniser"],
            vocabulary,
            tuple(ScalerParams(**item) for item in manifest["scaler"]),
        )
        tables_dir = f"{self.root}/{manifest['folder']}"
        tables = {
            name: self.spark.read.schema(StructType.fromJson(schema)).parquet(
                f"{tables_dir}/{name}"
            )
            for name, schema in manifest["tables"].items()
        }
        model_tables = [tables.pop(name, None) for name in _TABLES]
        index = SavedIndex(tables, manifest["points"])
        return TrafficModel(
            space,
            *model_tables,
            manifest["parameters"],
            manifest["windows"],
            version,
            index,
        )

    def _manifest_path(self, version: str) -> str:
        return f"{self.root}/versions/{version}.json"

    def _next_stamp(self) -> datetime:
        latest = [
            datetime.strptime(version, VERSION_FORMAT).replace(tzinfo=UTC)
            for version in self.versions()[-1:]
        ]
        return max(
            [
                datetime.now(UTC),
                *[timestamp + timedelta(seconds=1) for timestamp in latest],
            ]
        )
