"""Scoring outputs consumed by triage: predictions and rollups, as tables and as CSV or JSON exports."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lurelens.functions.json import parse_string_list
from lurelens.functions.periods import Period
from lurelens.operators.rollups import DOCUMENT_SCHEMA, ROLLUP_SCHEMA, flatten_rollups
from lurelens.operators.windows import (
    COUNT_COLUMNS,
    RATIO_COLUMNS,
    SIZE_COLUMNS,
    WINDOW_FIELDS,
    WINDOW_KEY,
    WINDOW_SLICE_FIELDS,
    drop_counters,
    with_texts,
)
from lurelens.sources.revisions import RevisionTable
from lurelens.sources.tables import Paths, as_list, empty_table

_LIST_TYPE = "array<string>"

# The 21 columns of a prediction file, in order, and the 18 of them that triage reads.
PREDICTION_FILE_TYPES = {
    "client_ip": "string",
    "window_start": "timestamp",
    **dict.fromkeys(COUNT_COLUMNS, "bigint"),
    **dict.fromkeys(SIZE_COLUMNS, "double"),
    "paths": _LIST_TYPE,
    "uas": _LIST_TYPE,
    **dict.fromkeys(RATIO_COLUMNS, "double"),
    "path_text": "string",
    "cluster": "bigint",
    "cluster_strength": "double",
}
TRIAGE_FILE_COLUMNS = tuple(
    name for name in PREDICTION_FILE_TYPES if name not in ("paths", *SIZE_COLUMNS)
)

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ssxxx",
}


class ScoringResults:
    """Stores predictions, rollups and one JSON document per run. Rewriting a run replaces only that run.

    Each window's path and user agent arrays are stored in ``matches``, with its nearest cluster and distance, so
    reapplying a run's noise threshold rewrites only narrow rows.
    """

    def __init__(self, spark: SparkSession, root: str):
        match_schema = f"{WINDOW_SLICE_FIELDS}, cluster_id bigint, distance double, model_version string"
        prediction_schema = f"{WINDOW_FIELDS}, run_id string, cluster_id bigint, cluster_strength double, model_version string"
        rollup_schema = f"{ROLLUP_SCHEMA}, run_start timestamp"
        self.matches = RevisionTable(
            spark,
            f"{root}/matches",
            match_schema,
            tuple(WINDOW_KEY),
            time="window_start",
        )
        self.prediction_rows = RevisionTable(
            spark, f"{root}/predictions", prediction_schema, ("run_id",), "window_start"
        )
        self.rollup_rows = RevisionTable(
            spark, f"{root}/rollups", rollup_schema, ("run_id",), "run_start"
        )
        self._documents = RevisionTable(
            spark, f"{root}/documents", DOCUMENT_SCHEMA, format="json"
        )

    def predictions(self, with_lists: bool = False) -> DataFrame:
        """Return one row per scored window, optionally with its full path and user agent arrays."""
        df = self.prediction_rows.read()
        return (
            df.join(with_texts(drop_counters(self.matches.read())), WINDOW_KEY)
            if with_lists
            else df
        )

    def rollups(self, period: Period | None = None) -> DataFrame:
        """Return one rollup row per run and cluster."""
        return self.rollup_rows.read(period).drop("run_start")

    def write_documents(self, documents: DataFrame, token: str = "") -> None:
        self._documents.write(documents, token)

    def document_folders(self) -> list[str]:
        """List the JSON document directories, from which ``read_rollup_files`` selects each run's latest document."""
        return self._documents.folders(self._documents.revisions())

    def documents(self) -> DataFrame:
        """Return the latest JSON document for each run, as a string in the ``value`` column."""
        return _read_latest_documents(self._documents.spark, self.document_folders())


def to_prediction_file_rows(predictions: DataFrame, *extra_columns: str) -> DataFrame:
    """Project predictions with full arrays to the prediction file columns, serializing the arrays as JSON."""
    encoded_columns = {
        "cluster": F.col("cluster_id"),
        "paths": F.to_json("paths"),
        "uas": F.to_json("uas"),
    }
    return predictions.withColumns(encoded_columns).select(
        *PREDICTION_FILE_TYPES, *extra_columns
    )


def write_prediction_files(predictions: DataFrame, path: str) -> None:
    """Write predictions with full arrays to a new directory of CSV files, without partitioning by run."""
    to_prediction_file_rows(predictions).write.options(**CSV_OPTIONS).csv(path)


def _group_files_by_header(spark: SparkSession, paths: Paths) -> list[list[str]]:
    """Group files by their header line, reading only the first split of each."""
    lines = spark.read.text(as_list(paths)).filter("_metadata.file_block_start = 0")
    lines = lines.selectExpr(
        "_metadata.file_path AS file",
        "value",
        "monotonically_increasing_id() AS line_no",
    )
    headers = lines.groupBy("file").agg(F.min_by("value", "line_no").alias("header"))
    return [
        list(map(unquote, files))
        for _, files in headers.groupBy("header").agg(F.collect_list("file")).collect()
    ]


def parse_file_column(name: str) -> Column:
    """Parse a prediction file's string column into its declared type."""
    data_type = PREDICTION_FILE_TYPES[name]
    if data_type == "string":
        return F.coalesce(name, F.lit(""))
    return (
        parse_string_list(F.col(name))
        if data_type == _LIST_TYPE
        else F.col(name).try_cast(data_type)
    )


def read_prediction_files(
    spark: SparkSession, paths: Paths, columns: Sequence[str] = TRIAGE_FILE_COLUMNS
) -> DataFrame:
    """Read ``columns`` from prediction files as their declared types, omitting columns absent from every file.

    Columns are matched by name, so headers may differ between files. ``cluster`` is renamed to ``cluster_id``.
    """
    dfs = [
        spark.read.options(**CSV_OPTIONS).csv(files)
        for files in _group_files_by_header(spark, paths)
    ]
    if not dfs:
        dfs = [empty_table(spark, ", ".join(f"{name} string" for name in columns))]
    raw_df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    typed_df = raw_df.select(
        *[
            parse_file_column(name).alias(name)
            for name in columns
            if name in raw_df.columns
        ]
    )
    return typed_df.withColumnRenamed("cluster", "cluster_id")


def write_rollup_files(
    documents: DataFrame, path: str, file_per_run: bool = False
) -> None:
    """Write rollup documents to a new directory as JSON Lines, optionally one document per file."""
    documents.write.option("maxRecordsPerFile", 1 if file_per_run else 0).json(path)


def _read_latest_documents(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read JSON Lines files or pretty-printed single-document files, dropping superseded revisions."""
    if not paths:
        return empty_table(spark, "value string")

    def read_text_files(files: list[str], **options: bool) -> DataFrame:
        return spark.read.text(files, **options).selectExpr(
            "value", "_metadata.file_path AS file"
        )

    lines = read_text_files(as_list(paths))
    is_jsonl = F.expr(
        "bool_or(startswith(value, '{') AND endswith(rtrim(value), '}')) AS by_line"
    )
    multiline_files = [
        unquote(file)
        for file, _ in lines.groupBy("file")
        .agg(is_jsonl)
        .filter("NOT by_line")
        .collect()
    ]
    documents = lines.filter("startswith(value, '{')")
    if multiline_files:
        documents = documents.union(read_text_files(multiline_files, wholetext=True))
    table, revision = (
        F.regexp_extract("file", "^(.*)/period=[^/]+/revision=([0-9]+)", group)
        for group in (1, 2)
    )
    run_key = F.when(
        revision != "", F.regexp_extract("value", '"generated_at":"([^"]*)"', 1)
    )
    latest_revision = F.max(revision).over(
        Window.partitionBy(table, F.coalesce(run_key, F.md5("value")))
    )
    return (
        documents.withColumn("current", revision == latest_revision)
        .filter("current")
        .select("value")
    )


def read_rollup_files(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read one row per run and cluster, using only the latest document for runs that scoring wrote more than once."""
    return flatten_rollups(_read_latest_documents(spark, paths))
