"""Rate limit analysis and simulation on recorded client requests."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lurelens.functions.time import floor_time
from lurelens.operators.ordering import running_sum
from lurelens.operators.requests import with_sequence
from lurelens.sources.scratch import materialize
from lurelens.sources.tables import create_local_df


class RateLimit(NamedTuple):
    """A fixed-window rate limit, breached by more than ``requests`` in an epoch-aligned window of ``seconds``."""

    seconds: int
    requests: int


BURST_LIMIT = RateLimit(seconds=10, requests=100)
DEFAULT_LIMITS = (BURST_LIMIT, RateLimit(seconds=60, requests=300))
ESCALATION_STREAK = 5
BLOCK_SECONDS = 3600

OUTCOME_STATUSES = {"limited": 429, "blocked": 403, "rejected": 401, "served": 200}

# Expected response statuses for protected endpoints, keyed by method and path.
EXPECTED_STATUSES = {("POST", "/api/auth/login"): (429, 403, 401), ("GET", "/"): (200,)}


def count_requests_before_limit(requests: DataFrame) -> DataFrame:
    """Count requests per client and cycle. Each cycle runs up to and including a 429, after which the count resets."""
    flagged_df = materialize(
        with_sequence(requests).selectExpr(
            "client_ip", "ts", "seq", "int(status = 429) AS limited"
        )
    )
    return (
        running_sum(flagged_df, ["client_ip"], ["ts", "seq"], "limited", "limits")
        .groupBy("client_ip", F.expr("limits - limited + 1 AS cycle_no"))
        .agg(
            F.count("*").alias("requests"),
            F.min("ts").alias("started_at"),
            F.expr("max(ts) FILTER (WHERE limited = 1) AS limited_at"),
        )
        .filter("limited_at IS NOT NULL")
    )


def count_response_outcomes(
    requests: DataFrame,
    expected_statuses: Mapping[tuple[str, str], Sequence[int]] = EXPECTED_STATUSES,
) -> DataFrame:
    """Return outcome counts and shares per endpoint. ``unexpected`` is null if no expected statuses are defined."""
    endpoint_keys = ["http_method", "http_path"]
    expected_df = create_local_df(
        requests.sparkSession,
        [
            (*endpoint, list(statuses))
            for endpoint, statuses in expected_statuses.items()
        ],
        "http_method string, http_path string, expected array<int>",
    )
    return (
        requests.join(F.broadcast(expected_df), endpoint_keys, "left")
        .groupBy(*endpoint_keys)
        .agg(
            F.count("*").alias("requests"),
            *[
                F.expr(f"count_if(status = {status}) AS {name}")
                for name, status in OUTCOME_STATUSES.items()
            ],
            F.count_if(~F.col("status").isin(*OUTCOME_STATUSES.values())).alias(
                "other"
            ),
            F.expr("sum(int(NOT array_contains(expected, status))) AS unexpected"),
        )
        .selectExpr(
            "*",
            *[
                f"{name} / requests AS {name}_share"
                for name in (*OUTCOME_STATUSES, "unexpected")
            ],
        )
    )


def compute_request_rates(
    requests: DataFrame, limits: Sequence[RateLimit] = DEFAULT_LIMITS
) -> DataFrame:
    """Count requests per client in tumbling windows whose duration is the GCD of all limit durations.

    The result has at most one row per client and window, regardless of request volume.
    """
    window_start = floor_time(
        "ts", math.gcd(*[limit.seconds for limit in limits])
    ).alias("window_start")
    return requests.groupBy("client_ip", window_start).agg(
        F.count("*").alias("requests")
    )


def find_breaching_windows(
    rates: DataFrame, limits: Sequence[RateLimit] = DEFAULT_LIMITS
) -> DataFrame:
    """For each limit, return the windows in which a client exceeded it. ``rates`` may contain partial counts."""
    stack_args = ", ".join(f"{limit.seconds}, {limit.requests}" for limit in limits)
    window_start = floor_time("window_start", F.col("width_seconds")).alias(
        "window_start"
    )
    return (
        rates.selectExpr(
            "*", f"stack({len(limits)}, {stack_args}) AS (width_seconds, allowed)"
        )
        .groupBy("width_seconds", "allowed", "client_ip", window_start)
        .agg(F.sum("requests").alias("requests"))
        .filter("requests > allowed")
        .drop("allowed")
    )


def with_streaks(breaches: DataFrame) -> DataFrame:
    """Assign breaches to streaks of consecutive windows (gaps and islands), setting ``escalate`` from the fifth on."""
    partition_cols = ["width_seconds", "client_ip"]
    breach_no = (
        F.row_number()
        .over(Window.partitionBy(*partition_cols).orderBy("window_start"))
        .cast("bigint")
    )
    streak_window = Window.partitionBy(*partition_cols, "streak")
    return (
        breaches.withColumn(
            "streak",
            F.unix_seconds("window_start") - breach_no * F.col("width_seconds"),
        )
        .select(
            *breaches.columns,
            F.min("window_start").over(streak_window).alias("streak_start"),
            F.count("*").over(streak_window).alias("streak_length"),
            F.row_number()
            .over(streak_window.orderBy("window_start"))
            .cast("bigint")
            .alias("streak_position"),
        )
        .withColumn("escalate", F.col("streak_position") >= ESCALATION_STREAK)
    )


def _compute_block_starts(
    breaches: DataFrame, window_seconds: int, block_seconds: int
) -> DataFrame:
    """Compute each client's block start times, in epoch seconds, from streaks that reach the escalation threshold.

    Each such streak and the gap after it span at least six windows, so the number of streaks collected is
    bounded by elapsed time rather than request volume.
    """
    escalation_seconds = ESCALATION_STREAK * window_seconds
    streaks = with_streaks(breaches).filter(f"streak_position = {ESCALATION_STREAK}")
    streaks = streaks.selectExpr(
        "client_ip",
        "unix_seconds(streak_start) AS since",
        f"since + streak_length * {window_seconds} AS until",
    )
    next_start = f"greatest(streak.since, try_element_at(starts, -1) + {block_seconds}) + {escalation_seconds}"
    starts_sql = f"""
        aggregate(
            sort_array(collect_list(struct(since, until))),
            CAST(array() AS array<bigint>),
            (starts, streak) -> if({next_start} > streak.until, starts,
                                   concat(starts, sequence({next_start}, streak.until, {block_seconds + escalation_seconds}))))"""
    block_starts = streaks.groupBy("client_ip").agg(F.expr(f"{starts_sql} AS starts"))
    return block_starts.selectExpr("client_ip", "posexplode(starts) AS (place, since)")


def simulate_escalating_blocks(
    requests: DataFrame,
    limit: RateLimit = BURST_LIMIT,
    block_seconds: int = BLOCK_SECONDS,
) -> DataFrame:
    """Simulate blocks triggered by five consecutive breaches and count the requests each would have stopped.

    Breaches during a block neither extend it nor count towards the next.
    """
    if block_seconds % limit.seconds:
        raise ValueError("a block must last a whole number of rate windows")
    rates = materialize(compute_request_rates(requests, [limit]))
    blocks = _compute_block_starts(
        find_breaching_windows(rates, [limit]), limit.seconds, block_seconds
    )

    # A block overlaps at most two time buckets of its own duration, which turns the range join into an equi-join.
    first_bucket = f"floor(since / {block_seconds})"
    bucketed_blocks = blocks.selectExpr(
        "*", f"explode(array({first_bucket}, {first_bucket} + 1)) AS period"
    )
    bucketed_rates = rates.selectExpr(
        "client_ip",
        "requests",
        "unix_seconds(window_start) AS tick",
        f"floor(tick / {block_seconds}) AS period",
    )
    return (
        bucketed_blocks.join(bucketed_rates, ["client_ip", "period"], "left")
        .groupBy("client_ip", "place", "since")
        .agg(
            F.expr(
                f"sum(if(tick >= since AND tick < since + {block_seconds}, requests, 0)) AS blocked_requests"
            )
        )
        .selectExpr(
            "client_ip",
            "place + 1L AS block_no",
            "timestamp_seconds(since) AS blocked_from",
            f"timestamp_seconds(since + {block_seconds}) AS blocked_until",
            "blocked_requests",
        )
    )
