"""Parse raw log lines and CSV rows into typed requests without shuffling them."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurelens.functions.http import (
    FILE_PREFIX,
    LOG_FIELDS,
    normalize_endpoint,
    is_blank_line,
    parse_log_fields,
    split_request,
)
from lurelens.functions.time import is_valid_timestamp, parse_log_time
from lurelens.operators.relational import with_column_evaluated_once

REQUEST_FIELDS = (
    "client_ip string, ts timestamp, request_line string, http_method string, http_path string, "
    "status int, response_size bigint, user_agent string"
)
REQUEST_COLUMNS = [field.split()[0] for field in REQUEST_FIELDS.split(", ")]


def normalize_requests(df: DataFrame) -> DataFrame:
    """Add ``http_method`` and the normalised ``http_path`` of each ``request_line``."""
    return df.withColumns(normalize_endpoint(*split_request(F.col("request_line"))))


def _split_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into typed fields. ``status`` is null for malformed lines, ``ts`` for unparseable timestamps."""
    field_exprs = {
        name: f"get(fields, {index})" for index, name in enumerate(LOG_FIELDS)
    }
    parsed_df = with_column_evaluated_once(
        lines, "fields", parse_log_fields(F.col("line"))
    ).selectExpr(
        *lines.columns,
        f"{field_exprs['client']} AS client_ip",
        f"nullif({field_exprs['time']}, '') AS time_text",
        f"{field_exprs['request']} AS request_line",
        f"{field_exprs['method']} AS method",
        f"{field_exprs['target']} AS target",
        f"int(nullif({field_exprs['status']}, '')) AS status",
        f"coalesce(bigint(nullif({field_exprs['size']}, '')), 0) AS response_size",
        f"{field_exprs['agent']} AS user_agent",
    )
    return with_column_evaluated_once(
        parsed_df, "ts", parse_log_time(F.col("time_text"))
    )


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Parse each well-formed line, plain or file-prefixed, into a request. Supports batch and streaming input."""
    valid_df = _split_lines(lines).filter(is_valid_timestamp("ts"))
    normalized_df = valid_df.withColumns(
        normalize_endpoint(F.col("method"), F.col("target"))
    )
    return normalized_df.select("line_id", "log_name", *REQUEST_COLUMNS)


def _parse_integer(column: str, max_digits: int) -> Column:
    """Parse an integer, allowing the padding and trailing ``.0`` found in spreadsheet exports."""
    digits = F.regexp_extract(
        F.trim(column), rf"^([0-9]{{1,{max_digits}}})(?:\.0)?\z", 1
    )
    return F.nullif(digits, F.lit("")).cast("bigint")


def parse_csv_rows(df: DataFrame) -> DataFrame:
    """Parse CSV rows into requests, keeping those with a client IP, a valid UTC timestamp and a numeric status."""
    typed_df = df.select(
        "row_id",
        "request_line",
        F.trim(F.regexp_replace(F.trim("source_and_ip"), f"^{FILE_PREFIX}", "")).alias(
            "client_ip"
        ),
        F.expr("concat(btrim(ts, '[] '), ' +0000') AS time_text"),
        _parse_integer("status", 9).cast("int").alias("status"),
        F.coalesce(_parse_integer("response_size", 18), F.lit(0)).alias(
            "response_size"
        ),
        F.expr("coalesce(user_agent, '') AS user_agent"),
    )
    parsed_df = with_column_evaluated_once(
        typed_df, "ts", parse_log_time(F.col("time_text"))
    )
    valid_df = parsed_df.filter("client_ip != '' AND status IS NOT NULL").filter(
        is_valid_timestamp("ts")
    )
    return normalize_requests(valid_df).select("row_id", *REQUEST_COLUMNS)


def with_sequence(requests: DataFrame) -> DataFrame:
    """Rename ``line_id`` or ``row_id`` to ``seq``, the tiebreaker for requests within the same second."""
    return requests.withColumnsRenamed({"line_id": "seq", "row_id": "seq"})


def union_requests(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Union parsed sources, tagging each row with its ``origin``. Duplicate requests are kept."""
    aligned_dfs = []
    for origin, requests in sources.items():
        log_name_col = (
            "log_name"
            if "log_name" in requests.columns
            else F.expr("string(NULL) AS log_name")
        )
        origin_col = F.lit(origin).alias("origin")
        aligned_dfs.append(
            with_sequence(requests).select(
                origin_col, "seq", log_name_col, *REQUEST_COLUMNS
            )
        )
    return reduce(DataFrame.unionByName, aligned_dfs)


def compute_line_statistics(lines: DataFrame) -> DataFrame:
    """Count lines by parse status (blank, malformed, invalid timestamp or parsed), per log and overall."""
    parse_status = (
        F.when(is_valid_timestamp("ts"), "rows_parsed")
        .when(F.col("status").isNotNull(), "bad_time_lines")
        .when(is_blank_line(F.col("line")), "blank_lines")
        .otherwise("malformed_lines")
    )
    parse_statuses = ["blank_lines", "malformed_lines", "bad_time_lines", "rows_parsed"]
    per_log_stats = (
        with_column_evaluated_once(_split_lines(lines), "verdict", parse_status)
        .groupBy("log_name")
        .agg(
            F.count("*").alias("lines_read"),
            *[
                F.expr(f"count_if(verdict = '{name}') AS {name}")
                for name in parse_statuses
            ],
            F.expr("min(ts) FILTER (WHERE verdict = 'rows_parsed') AS first_ts"),
            F.expr("max(ts) FILTER (WHERE verdict = 'rows_parsed') AS last_ts"),
        )
    )
    overall_stats = per_log_stats.selectExpr(
        "'all' AS scope",
        "'' AS log_name",
        *[
            f"coalesce(sum({name}), 0) AS {name}"
            for name in ["lines_read", *parse_statuses]
        ],
        "min(first_ts) AS first_ts",
        "max(last_ts) AS last_ts",
    )
    return overall_stats.unionByName(per_log_stats.withColumn("scope", F.lit("log")))
