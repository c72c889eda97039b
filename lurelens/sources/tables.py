"""Helpers for Parquet tables and small local DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Paths = str | Sequence[str]

_ROWS_PER_CHUNK = 512


def as_list(paths: Paths) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def is_parquet(paths: Paths) -> bool:
    """Return whether the paths are Parquet tables rather than raw files, based on the ``.parquet`` suffix."""
    parquet_flags = {path.rstrip("/").endswith(".parquet") for path in as_list(paths)}
    if len(parquet_flags) != 1:
        raise ValueError(f"expected either Parquet tables or raw files, got {paths!r}")
    return parquet_flags.pop()


def read_for_parsing(spark: SparkSession, paths: Paths, schema: str) -> DataFrame:
    """Read a Parquet table with enough parallelism for expensive row parsing.

    A table with fewer partitions than cores is repartitioned in chunks of consecutive rows, which keeps
    partial aggregation effective. Large tables are never shuffled.
    """
    df = spark.read.schema(schema).parquet(*as_list(paths))
    num_cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= num_cores:
        return df
    return df.repartition(
        num_cores, F.expr(f"_metadata.row_index div {_ROWS_PER_CHUNK}")
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads it back. Never overwrites an existing table."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame backed by a local relation, so reading it needs no Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    fields = StructType.fromDDL(schema).fields
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in fields
    ]
    return spark.range(1).select(*null_columns).limit(0)
