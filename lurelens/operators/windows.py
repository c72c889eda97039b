"""Aggregate requests per client and tumbling time window.

One shuffle turns requests into *window slices*: rows with a window's counters and ordered arrays of its
requests. An ordinary window is a single slice, so all downstream work on it is row-local. A skewed window
(a request flood) is flagged ``sliced`` and split across rows numbered by ``slice``; it is merged into one row
only when a caller needs the complete arrays. Large sets of ordinary windows are bucketed by window key, so
joining labels or predictions to them does not shuffle their arrays.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import nullcontext
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurelens.functions.time import floor_time
from lurelens.limits import LIST_REQUESTS, SORT_ROWS
from lurelens.operators.lookup import SizedTable, look_up
from lurelens.operators.ordering import UNSLICED, split_skewed_groups
from lurelens.operators.relational import (
    choose_bucket_count,
    join_locally_if_tiny,
    coalesce_if_tiny,
)
from lurelens.operators.requests import with_sequence
from lurelens.sources.scratch import materialize, materialize_in_buckets, passing_table

WINDOW_KEY = ["client_ip", "window_start"]
WINDOW_ORDER = ["window_start", "client_ip"]
REQUEST_ORDER = ["ts", "seq", "http_path"]

TRACKED_STATUSES = (200, 401, 403, 404, 429, 500)
STATUS_COLUMNS = [f"status_{status}" for status in TRACKED_STATUSES]
COUNT_COLUMNS = ["request_count", "unique_paths", "unique_methods", *STATUS_COLUMNS]
SIZE_COLUMNS = ["avg_response_size", "std_response_size"]
RATIO_COLUMNS = ["ratio_4xx", "ratio_429", "ratio_5xx"]
COUNTER_COLUMNS = [*COUNT_COLUMNS, *SIZE_COLUMNS, *RATIO_COLUMNS]

# Maps each array column that a window can collect to its source request column.
LISTS = {
    "paths": "http_path",
    "uas": "user_agent",
    "methods": "http_method",
    "request_lines": "request_line",
    "statuses": "status",
}

WINDOW_FIELDS = ", ".join(
    [
        "client_ip string, window_start timestamp",
        *[f"{name} bigint" for name in COUNT_COLUMNS],
        *[f"{name} double" for name in SIZE_COLUMNS + RATIO_COLUMNS],
    ]
)
WINDOW_SLICE_FIELDS = f"{WINDOW_FIELDS}, paths array<string>, uas array<string>, slice int, sliced boolean"


def _size_deviation() -> str:
    """Build SQL for the sample standard deviation of response sizes; the result is null for a single request.

    Exact sums make it independent of request order, so equal windows get identical vectors. Sizes and their products
    are split into high and low parts at 10^9 so that these sums fit in 64 bits. The terms are rounded before adding
    only if their total overflows a decimal.
    """
    high = "nullif(response_size div 1000000000, 0)"
    low = "(response_size % 1000000000)"

    def scaled_covariance(left: str, right: str) -> str:
        quotient_sum, remainder_sum = (
            f"sum({left} * {right} {operator} 1000000000)" for operator in ("div", "%")
        )
        product_sum = f"coalesce(CAST({quotient_sum} AS decimal(19)) * 1000000000 + {remainder_sum}, 0)"
        return f"(count(*) * {product_sum} - coalesce(CAST(sum({left}) AS decimal(20)) * sum({right}), 0))"

    terms = {
        10**18: scaled_covariance(high, high),
        2 * 10**9: scaled_covariance(high, low),
    }
    exact = rounded = scaled_covariance(low, low)
    for factor, term in terms.items():
        exact = f"try_add(try_multiply({term}, {factor}), {exact})"
        rounded = f"{term} * {factor}D + {rounded}"
    return f"sqrt(try_divide(coalesce(double({exact}), {rounded}), double(count(*)) * (count(*) - 1)))"


_SIZE_DEVIATION = _size_deviation()
_SIZE_MEAN = "avg(response_size) AS avg_response_size"


def _status_counts(statuses: Iterable[int]) -> list[str]:
    return [f"count_if(status = {status}) AS status_{status}" for status in statuses]


class WindowConfig(NamedTuple):
    """A window's duration and its aggregations, defined as SQL over its requests."""

    name: str
    seconds: int
    request_count: str
    distinct_counts: Mapping[str, str]
    aggregates: Sequence[str]
    ratios: Sequence[str]
    lists: Sequence[str]

    def counters(self, count_distinct: Callable[[str], str]) -> list[Column]:
        distinct_exprs = [
            f"{count_distinct(column)} AS {name}"
            for name, column in self.distinct_counts.items()
        ]
        return [
            F.expr(sql)
            for sql in (
                f"{self.request_count} AS request_count",
                *distinct_exprs,
                *self.aggregates,
            )
        ]

    def requests_in_windows(self, requests: DataFrame) -> DataFrame:
        """Select the request columns this config needs and add each request's ``window_start``."""
        required_columns = [
            *REQUEST_ORDER,
            "status",
            "response_size",
            *self.distinct_counts.values(),
        ]
        required_columns += [
            column
            for name, column in LISTS.items()
            if name in self.lists or column in self.request_count
        ]
        window_start = floor_time("ts", self.seconds).alias("window_start")
        return with_sequence(requests).select(
            "client_ip", window_start, *dict.fromkeys(required_columns)
        )


# The scoring model's windows: ratio_4xx covers only 401, 403 and 404, and ratio_5xx only 500.
SCORING_WINDOWS = WindowConfig(
    name="five-minute scoring windows",
    seconds=300,
    request_count="count(*)",
    distinct_counts={"unique_paths": "http_path", "unique_methods": "http_method"},
    aggregates=[
        *_status_counts(TRACKED_STATUSES),
        _SIZE_MEAN,
        f"coalesce({_SIZE_DEVIATION}, 0) AS std_response_size",
    ],
    ratios=[
        "(status_401 + status_403 + status_404) / request_count AS ratio_4xx",
        "status_429 / request_count AS ratio_429",
        "status_500 / request_count AS ratio_5xx",
    ],
    lists=["paths", "uas"],
)

# Scoring windows without user agents, which are only needed in the prediction output.
MODEL_WINDOWS = SCORING_WINDOWS._replace(lists=["paths"])

# Counted by status class: ratio_4xx covers 400 to 499, as a share of the rows that have a request line.
STATUS_CLASS_WINDOWS = WindowConfig(
    name="one-minute status class windows",
    seconds=60,
    request_count="count(request_line)",
    distinct_counts=SCORING_WINDOWS.distinct_counts,
    aggregates=[
        *[
            f"count_if(status div 100 = {status_class}) AS status_{status_class}xx"
            for status_class in (2, 3, 4, 5)
        ],
        *_status_counts((401, 403, 404, 429)),
        _SIZE_MEAN,
        f"coalesce({_SIZE_DEVIATION}, 0) AS std_response_size",
    ],
    ratios=[
        "status_4xx / greatest(request_count, 1) AS ratio_4xx",
        "status_429 / greatest(request_count, 1) AS ratio_429",
    ],
    lists=["paths", "methods", "uas"],
)

# Counted over raw request lines; std_response_size stays null for a single request.
RAW_REQUEST_WINDOWS = WindowConfig(
    name="one-minute raw request windows",
    seconds=60,
    request_count="count(request_line)",
    distinct_counts={
        "unique_requests": "request_line",
        "unique_status_codes": "status",
    },
    aggregates=[
        *_status_counts((200, 301, 401, 403, 404, 429)),
        _SIZE_MEAN,
        f"{_SIZE_DEVIATION} AS std_response_size",
    ],
    ratios=[],
    lists=["request_lines", "statuses"],
)


def compute_window_counters(
    requests: DataFrame, kind: WindowConfig = SCORING_WINDOWS
) -> DataFrame:
    """Compute only the counters, in one pass. They are partially aggregated before the shuffle at any window size."""
    counters = (
        kind.requests_in_windows(requests)
        .groupBy(*WINDOW_KEY)
        .agg(*kind.counters("count(DISTINCT {})".format))
    )
    return counters.selectExpr("*", *kind.ratios)


def build_window_slices(
    requests: DataFrame,
    kind: WindowConfig = SCORING_WINDOWS,
    is_materialized: bool = False,
) -> DataFrame:
    """Aggregate the requests into window slices and materialize them.

    Detecting skewed windows takes an extra pass, so the requests are staged until the slices are written. Set
    ``is_materialized`` to skip staging if they have already been parsed into a table.
    """
    requests = kind.requests_in_windows(requests)
    staging_table = (
        nullcontext((requests, math.inf))
        if is_materialized
        else passing_table(requests, SORT_ROWS.of(requests))
    )
    with staging_table as (staged_requests, row_count):
        staged_requests = coalesce_if_tiny(staged_requests)
        if row_count <= LIST_REQUESTS.of(staged_requests):
            return _slices_of(staged_requests, None, kind)
        return _slices_of(
            *split_skewed_groups(
                staged_requests, WINDOW_KEY, REQUEST_ORDER, LIST_REQUESTS
            ),
            kind,
        )


def _slices_of(
    ordinary: DataFrame, floods: DataFrame | None, kind: WindowConfig
) -> DataFrame:
    fields = dict.fromkeys([*REQUEST_ORDER, *[LISTS[name] for name in kind.lists]])
    collect_sql = f"collect_list(struct({', '.join(fields)}))"
    sorted_requests = F.expr(f"sort_array({collect_sql}) AS ordered")

    def count_distinct(column: str) -> str:
        """Build distinct count SQL, reusing the collected array if possible to avoid shuffling values twice."""
        values = (
            f"array_compact(array_distinct({collect_sql}.{column}))"
            if column in fields
            else f"collect_set({column})"
        )
        return f"bigint(size({values}))"

    def materialize_slices(
        windows: DataFrame, *extra_exprs: str, num_buckets: int = 0
    ) -> DataFrame:
        array_exprs = [f"ordered.{LISTS[name]} AS {name}" for name in kind.lists]
        df = windows.selectExpr("*", *extra_exprs, *array_exprs).drop("ordered")
        return coalesce_if_tiny(
            materialize_in_buckets(df, WINDOW_KEY, num_buckets)
            if num_buckets
            else materialize(df)
        )

    # Store ordinary and skewed windows separately with literal flags, so a filter on ``sliced`` prunes a union branch.
    unsliced_windows = ordinary.groupBy(*WINDOW_KEY).agg(
        *kind.counters(count_distinct), sorted_requests
    )
    slices = materialize_slices(
        unsliced_windows,
        *kind.ratios,
        num_buckets=choose_bucket_count(unsliced_windows),
    ).selectExpr("*", *UNSLICED)
    if floods is None:
        return slices
    skewed_slices = look_up(
        floods.groupBy(*WINDOW_KEY, "slice").agg(sorted_requests),
        compute_window_counters(floods, kind),
        WINDOW_KEY,
    )
    return slices.unionByName(
        materialize_slices(skewed_slices).withColumn("sliced", F.lit(True))
    )


def has_sliced_windows(slices: DataFrame) -> bool:
    """Return whether any window is sliced. No Spark job runs if ``build_window_slices`` found none."""
    return not slices.filter("sliced").isEmpty()


def join_windows(slices: DataFrame, facts: DataFrame, how: str = "inner") -> DataFrame:
    """Join slices to a table with one row per window, preserving the partitioning of skewed windows.

    A shuffle on the window key would send all slices of a window to one task, so the few ``facts`` rows for
    skewed windows are broadcast instead.
    """
    if not has_sliced_windows(slices):
        return join_locally_if_tiny(slices, facts, WINDOW_KEY, how)
    skewed_slices = slices.filter("sliced")
    skewed_keys = SizedTable.of(without_lists(skewed_slices).select(*WINDOW_KEY))
    skewed_facts = SizedTable.of(
        facts.join(skewed_keys.for_join, WINDOW_KEY, "left_semi")
    )
    unsliced_joined = slices.filter("NOT sliced").join(facts, WINDOW_KEY, how)
    return unsliced_joined.union(
        skewed_slices.join(skewed_facts.for_join, WINDOW_KEY, how)
    )


def drop_counters(slices: DataFrame) -> DataFrame:
    """Drop the counter columns so the slices can be joined to other per-window tables."""
    return slices.select(
        *WINDOW_KEY,
        *[name for name in slices.columns if name in LISTS],
        "slice",
        "sliced",
    )


def without_lists(slices: DataFrame) -> DataFrame:
    """Return one row of counters per window, without the array columns."""
    return slices.filter("slice = 0").drop("slice", "sliced", *LISTS)


def merge_slice_lists(slices: DataFrame) -> DataFrame:
    """Merge slices into one row per window with complete arrays. Only slices of skewed windows are shuffled."""
    array_columns = [name for name in slices.columns if name in LISTS]
    group_columns = slices.drop("slice", "sliced", *array_columns).columns
    merged_windows = (
        slices.filter("sliced")
        .groupBy(*group_columns)
        .agg(
            F.sort_array(F.collect_list(F.struct("slice", *array_columns))).alias(
                "ordered"
            )
        )
        .selectExpr(
            *group_columns,
            *[f"flatten(ordered.{name}) AS {name}" for name in array_columns],
        )
    )
    return (
        slices.filter("NOT sliced").drop("slice", "sliced").unionByName(merged_windows)
    )


def with_texts(slices: DataFrame) -> DataFrame:
    """Return one row per window, adding a concatenated string for each array column, such as ``path_text``."""
    text_exprs = {
        "paths": "array_join(paths, ' ') AS path_text",
        "methods": "array_join(methods, ' ') AS method_text",
        "uas": r"array_join(uas, '\n') AS agent_text",
        "request_lines": "array_join(request_lines, ' ') AS request_text",
        "statuses": "array_join(CAST(statuses AS array<string>), ' ') AS status_text",
    }
    return merge_slice_lists(slices).selectExpr(
        "*", *[sql for name, sql in text_exprs.items() if name in slices.columns]
    )
