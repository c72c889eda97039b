"""Shared test helpers."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurelens.functions.vectors import VECTOR_TYPE, fingerprint
from lurelens.operators.requests import parse_log_lines
from lurelens.queries.sql import steps
from lurelens.sources.logs import LINE_SCHEMA
from lurelens.sources.scratch import materialize
from lurelens.sources.tables import create_local_df

Query = Callable[[SparkSession, str], DataFrame]

START = datetime(2026, 2, 5, 10, tzinfo=UTC)


def data_dir(name: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def timestamp_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def log_line(
    client: str,
    seconds: int,
    target: str = "/",
    status: int = 200,
    size: int = 100,
    agent: str = "probe",
):
    return f'{client} - - [{timestamp_at(seconds):%d/%b/%Y:%H:%M:%S} +0000] "GET {target} HTTP/1.1" {status} {size} "-" "{agent}"'


@cache
def _get_duckdb_connection(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect(config={"temp_directory": ""})
    for path in Path(folder).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def run_sql(folder: str, name: str) -> pa.Table:
    """Run a named SQL query in DuckDB against the tables in ``folder``, materializing each step only once."""
    for step, sql in steps(name).items():
        _get_duckdb_connection(folder).execute(
            f"CREATE TABLE IF NOT EXISTS {step} AS {sql}"
        )
    return _get_duckdb_connection(folder).table(name).to_arrow_table()


def to_sorted_pandas(table: DataFrame | pa.Table) -> pd.DataFrame:
    """Convert to pandas with naive UTC timestamps and a row order unaffected by floating-point noise."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    table = table.cast(pa.schema(zip(table.column_names, types)))
    sort_columns = [
        field.name
        for field in table.schema
        if not (pa.types.is_floating(field.type) or field.type.num_fields)
    ]
    return table.sort_by([(name, "ascending") for name in sort_columns]).to_pandas(
        integer_object_nulls=True
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and values match, with a small tolerance for floating-point columns only."""
    actual = to_sorted_pandas(actual)
    expected = to_sorted_pandas(expected)
    pd.testing.assert_frame_equal(actual, expected, rtol=1e-11, atol=2e-9)
    exact_columns = expected.select_dtypes(exclude="float").columns
    pd.testing.assert_frame_equal(
        actual[exact_columns], expected[exact_columns], check_exact=True
    )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted by those columns."""
    columns = columns or df.columns
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def make_requests_df(spark: SparkSession, lines: Sequence[str | None]) -> DataFrame:
    """Parse log lines into a DataFrame of requests, numbered in input order."""
    return parse_log_lines(
        create_local_df(
            spark, [(i, "web", line) for i, line in enumerate(lines)], LINE_SCHEMA
        )
    )


def write_lines(path: Path, lines: Iterable[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def make_vectors_df(
    spark: SparkSession, matrix: np.ndarray, cluster_ids: Sequence[int] | None = None
) -> DataFrame:
    """Build one window per matrix row, with ascending keys so that ``to_sorted_pandas`` preserves row order."""
    rows = [
        (
            f"{i:05d}",
            timestamp_at(300 * (i // 3)),
            {
                "indices": np.flatnonzero(row).tolist(),
                "weights": row[row != 0].tolist(),
            },
            None if cluster_ids is None else int(cluster_ids[i]),
        )
        for i, row in enumerate(matrix.astype(float))
    ]
    schema = f"client_ip string, window_start timestamp, vector {VECTOR_TYPE}, cluster_id bigint"
    df = create_local_df(spark, rows, schema).withColumn(
        "fingerprint", fingerprint(F.col("vector"))
    )
    return materialize(df.drop("cluster_id") if cluster_ids is None else df)


@contextmanager
def running(
    spark: SparkSession, folder: str, queries: Iterable[Query]
) -> Iterator[Callable[[Query], pa.Table]]:
    """Run the queries concurrently and yield a function that waits for and returns a given query's result."""
    pool = ThreadPoolExecutor(5)
    futures = {
        query: pool.submit(lambda query_fn: query_fn(spark, folder).toArrow(), query)
        for query in queries
    }
    try:
        yield lambda query: futures[query].result()
    finally:
        pool.shutdown(cancel_futures=True)
