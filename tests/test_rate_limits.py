from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

from lurelens.operators.rate_limits import (
    RateLimit,
    find_breaching_windows,
    simulate_escalating_blocks,
    compute_request_rates,
    count_requests_before_limit,
    with_streaks,
)
from lurelens.sources.tables import create_local_df
from tests.support import (
    START,
    timestamp_at,
    log_line,
    make_requests_df,
    collect_sorted_tuples,
)

LIMIT = RateLimit(seconds=10, requests=2)


def test_each_429_ends_a_cycle(any_session):
    lengths = [3, 1, 45, 1, 1, 20, 2]
    statuses = [
        status for length in lengths for status in [401] * (length - 1) + [429]
    ] + [401] * 30
    lines = [
        log_line("a", i // 10, status=status) for i, status in enumerate(statuses)
    ] + [log_line("never", 0)]
    cycles = collect_sorted_tuples(
        count_requests_before_limit(make_requests_df(any_session, lines)),
        "client_ip",
        "cycle_no",
        "requests",
    )
    assert cycles == [
        ("a", cycle_no, length) for cycle_no, length in enumerate(lengths, 1)
    ]


def make_request_times_df(
    spark: SparkSession, counts: dict[str, list[int]]
) -> DataFrame:
    rows = [
        (ip, timestamp_at(10 * window_idx + n))
        for ip in counts
        for window_idx, count in enumerate(counts[ip])
        for n in range(count)
    ]
    return create_local_df(spark, rows, "client_ip string, ts timestamp")


def test_window_within_rate_limit_resets_streak(spark):
    rates = compute_request_rates(
        make_request_times_df(spark, {"a": [3, 3, 2, 3, 3, 3, 3, 3, 3, 0, 3]}), [LIMIT]
    )
    streaks = with_streaks(find_breaching_windows(rates, [LIMIT]))
    actual = [
        row[1:]
        for row in collect_sorted_tuples(
            streaks, "window_start", "streak_length", "streak_position", "escalate"
        )
    ]
    assert actual == [
        (length, position, position >= 5)
        for length in (2, 6, 1)
        for position in range(1, length + 1)
    ]


def test_escalating_blocks_match_sequential_simulation(spark):
    rng = random.Random(3)
    counts = {
        f"c{i}": rng.choices([0, 2, 4], [1, 1, 3 + 4 * i], k=200) for i in range(6)
    } | {"steady": [3] * 56}
    expected = []
    for client, window_counts in counts.items():
        streak, blocked_until, block_starts = 0, 0, []
        for window_idx, count in enumerate(window_counts):
            streak = (
                streak + 1
                if count > LIMIT.requests and window_idx >= blocked_until
                else 0
            )
            if streak == 5:
                block_starts.append(window_idx + 1)
                blocked_until = window_idx + 13
        expected += [
            (client, block_no, 10 * start, sum(window_counts[start : start + 12]))
            for block_no, start in enumerate(block_starts, 1)
        ]
    offset_expr = f"unix_seconds(blocked_from) - {int(START.timestamp())} AS since"
    blocks = simulate_escalating_blocks(
        make_request_times_df(spark, counts), LIMIT, block_seconds=120
    )
    assert (
        collect_sorted_tuples(
            blocks.selectExpr("client_ip", "block_no", offset_expr, "blocked_requests")
        )
        == expected
    )
