"""Intermediate tables materialized in the cluster's shared checkpoint directory.

A materialized table truncates lineage, survives executor loss, supports column pruning and gives the optimizer
accurate size statistics, so Spark broadcasts it only when it is actually small.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from lurelens.sources import filesystem

CHECKPOINT_CONFIG_KEY = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_CONFIG_KEY} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lurelens-"))
    return spark.sparkContext.getCheckpointDir()


def _get_application_folder(spark: SparkSession) -> str:
    """Get or create this application's scratch directory, which is deleted on exit."""
    root = _get_scratch_root(spark)
    cache_key = (spark.sparkContext.applicationId, root)
    if cache_key not in _application_folders:
        app_dir = f"{root.rstrip('/')}/lurelens-{uuid.uuid4().hex}"
        fs, hadoop_path = filesystem.resolve(spark, app_dir)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        _application_folders[cache_key] = app_dir
    return _application_folders[cache_key]


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path in shared storage that is cleaned up when the current scope or the application ends."""
    return f"{_scope_folder.get() or _get_application_folder(spark)}/{uuid.uuid4().hex}"


def _create_writer(rows: DataFrame) -> DataFrameWriter:
    return rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )


def _store(rows: DataFrame, path: str, **options: int) -> DataFrame:
    _create_writer(rows).options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once, write them to scratch storage, and return a DataFrame that reads them back."""
    return _store(rows, scratch_path(rows.sparkSession))


def materialize_blocks(rows: DataFrame) -> DataFrame:
    """Materialize multi-megabyte rows one per file, since Parquet readers and writers buffer hundreds of rows."""
    return _store(rows, scratch_path(rows.sparkSession), maxRecordsPerFile=1)


def materialize_in_buckets(
    rows: DataFrame, keys: Sequence[str], num_buckets: int
) -> DataFrame:
    """Materialize ``rows`` bucketed by ``keys``, so a join on those keys shuffles only the other side.

    Spark reads bucketing metadata only from the catalog, so the table is registered until the scan is resolved.
    """
    spark = rows.sparkSession
    table_name = f"lurelens_{uuid.uuid4().hex}"
    _create_writer(rows).bucketBy(num_buckets, *keys).saveAsTable(
        table_name, "parquet", path=scratch_path(spark)
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def _write_with_metrics(
    rows: DataFrame,
    path: str,
    *metrics: Column,
    keep: Column | None = None,
    **options: int,
) -> tuple:
    observation = Observation()
    names = [f"measure_{i}" for i in range(len(metrics))]
    observed_df = rows.observe(
        observation, *(metric.alias(name) for metric, name in zip(metrics, names))
    )
    materialized_df = _store(
        observed_df if keep is None else observed_df.filter(keep), path, **options
    )
    metric_values = observation.get
    return materialized_df, *(metric_values[name] for name in names)


def materialize_with_metrics(
    rows: DataFrame, *metrics: Column, keep: Column | None = None
) -> tuple:
    """Return the materialized DataFrame followed by the aggregate ``metrics`` observed during the write.

    If ``keep`` is given, only rows matching that predicate are written, but the metrics still cover all rows.
    """
    return _write_with_metrics(
        rows, scratch_path(rows.sparkSession), *metrics, keep=keep
    )


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Return the materialized DataFrame and its row count."""
    return materialize_with_metrics(rows, F.count("*"))


def materialize_result(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and delete the intermediate tables it created."""
    path = scratch_path(spark)
    with scratch_scope(spark):
        return _store(build(), path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete intermediate tables created inside the block on exit, so long-running jobs do not accumulate them."""
    scope_dir = scratch_path(spark)
    fs, hadoop_path = filesystem.resolve(spark, scope_dir)
    fs.mkdirs(hadoop_path)
    token = _scope_folder.set(scope_dir)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        fs.delete(hadoop_path, True)


def _union_balanced(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames as a balanced tree, so Spark does not reanalyze the first plan for every additional input."""
    mid = len(dfs) // 2
    return (
        _union_balanced(dfs[:mid]).union(_union_balanced(dfs[mid:])) if mid else dfs[0]
    )


def _scan_one_file_per_task(df: DataFrame) -> DataFrame:
    """Read one file per task by scanning groups of one file per core, since Spark splits a scan evenly across cores."""
    spark = df.sparkSession
    files = sorted(map(unquote, df.inputFiles()))
    num_cores = spark.sparkContext.defaultParallelism
    reader = spark.read.schema(df.schema)
    return _union_balanced(
        [
            reader.parquet(*files[i : i + num_cores])
            for i in range(0, len(files), num_cores)
        ]
    )


@contextmanager
def passing_table(rows: DataFrame, task_rows: int) -> Iterator[tuple[DataFrame, int]]:
    """Materialize ``rows`` temporarily and yield the table and its row count. Only this table is deleted on exit.

    Each task reads at most about ``task_rows`` rows. Spark would otherwise split the table by its size on disk,
    which is far smaller than its decompressed size.
    """
    path = scratch_path(rows.sparkSession)
    fs, hadoop_path = filesystem.resolve(rows.sparkSession, path)
    try:
        materialized_df, row_count = _write_with_metrics(
            rows, path, F.count("*"), maxRecordsPerFile=task_rows
        )
        yield (
            _scan_one_file_per_task(materialized_df)
            if row_count > task_rows
            else materialized_df
        ), row_count
    finally:
        fs.delete(hadoop_path, True)
