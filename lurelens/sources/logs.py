"""Readers for raw web server logs: text files, CSV exports, or Parquet tables of either."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lurelens.functions.text import drop_invalid_utf8
from lurelens.operators.lookup import look_up
from lurelens.operators.relational import coalesce_if_tiny
from lurelens.sources.scratch import materialize_with_metrics
from lurelens.sources.tables import Paths, as_list, is_parquet, read_for_parsing

LINE_SCHEMA = "line_id bigint, log_name string, line string"
CSV_FIELDS = (
    "source_and_ip string, identd string, auth_user string, ts string, request_line string, "
    "status string, response_size string, referer string, user_agent string"
)
_SPLIT_METADATA_COLUMNS = (
    "_metadata.file_path AS log_name",
    "_metadata.file_block_start AS split_start",
)


def assign_ids_in_file_order(
    df: DataFrame, id_column: str, first_id: int = 0
) -> DataFrame:
    """Assign sequential IDs ordered by ``log_name`` and position in the file, without shuffling the rows.

    The scan is materialized because rescanning may produce different split boundaries. Only the per-split row
    counts are sorted.
    """
    split_key = ["log_name", "split_start"]
    scanned = df.withColumn("scan_no", F.monotonically_increasing_id())
    single_split_expr = F.min(F.struct(*split_key)) == F.max(F.struct(*split_key))
    df, is_single_split, first_scan_no = materialize_with_metrics(
        scanned, single_split_expr, F.min("scan_no")
    )
    df = coalesce_if_tiny(df)
    if is_single_split:
        with_offsets = df.withColumn("shift", F.lit(first_id - first_scan_no))
    else:
        split_counts = df.groupBy(*split_key).agg(
            F.count("*").alias("size"), F.min("scan_no").alias("first_scan_no")
        )
        preceding_count = F.sum("size").over(Window.orderBy(*split_key)) - F.col("size")
        offsets = split_counts.select(
            *split_key,
            (preceding_count + first_id - F.col("first_scan_no")).alias("shift"),
        )
        with_offsets = look_up(df, offsets, split_key)
    return with_offsets.withColumn(id_column, F.expr("scan_no + shift")).drop(
        "split_start", "scan_no", "shift"
    )


def extract_text_lines(text_df: DataFrame) -> DataFrame:
    """Select lines and split metadata for ID assignment from a batch or streaming scan, stripping invalid UTF-8."""
    return text_df.select(
        *map(F.expr, _SPLIT_METADATA_COLUMNS),
        drop_invalid_utf8(F.col("value")).alias("line"),
    )


def read_log_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read unparsed lines as ``LINE_SCHEMA`` from Parquet tables or from plain or compressed text files."""
    if is_parquet(paths):
        return read_for_parsing(spark, paths, LINE_SCHEMA)
    lines = assign_ids_in_file_order(
        extract_text_lines(spark.read.text(as_list(paths))), "line_id"
    )
    return lines.select("line_id", "log_name", "line")


def read_csv_rows(spark: SparkSession, paths: Paths, header: bool = False) -> DataFrame:
    """Read the CSV export's nine positional string columns, plus a ``row_id``, from Parquet tables or CSV files."""
    if is_parquet(paths):
        return read_for_parsing(spark, paths, f"row_id bigint, {CSV_FIELDS}")
    raw_df = spark.read.csv(
        as_list(paths), schema=CSV_FIELDS, header=header, escape='"'
    )
    return assign_ids_in_file_order(
        raw_df.selectExpr("*", *_SPLIT_METADATA_COLUMNS), "row_id"
    ).drop("log_name")
