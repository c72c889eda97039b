"""Synthetic traffic for a small site: five minutes of labelled traffic, followed by three runs of new traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lurelens.sources.rules import CLUSTER_MAP_SCHEMA
from lurelens.sources.tables import create_local_df
from tests.support import timestamp_at, log_line

VISITORS, SECRETS, GIT = 0, 1, 2
CLUSTER_BEHAVIOURS = {
    VISITORS: (["/", "/assets/app.js", "/assets/logo.png"], 200, 5000),
    SECRETS: (["/.env", "/api/.env", "/app/.env", "/.env"], 403, 150),
    GIT: (["/.git/config", "/.git/HEAD"], 404, 160),
}


def make_visit_lines(
    client: str,
    run: int,
    cluster: int,
    extra_paths: tuple[str, ...] = (),
    agent: str = "probe",
) -> list[str]:
    paths, status, size = CLUSTER_BEHAVIOURS[cluster]
    return [
        log_line(client, 300 * run + i, path, status, size, agent)
        for i, path in enumerate([*paths, *extra_paths])
    ]


TRAINING_LINES = [
    line
    for cluster in CLUSTER_BEHAVIOURS
    for i in range(3)
    for line in make_visit_lines(f"t{cluster}{i}", 0, cluster)
]
RUN_LINES = {
    1: [
        *make_visit_lines("a", 1, SECRETS),
        *make_visit_lines("b", 1, GIT),
        *make_visit_lines("c", 1, VISITORS),
    ],
    2: make_visit_lines("d", 2, GIT, ("/other",)),
    3: make_visit_lines("e", 3, VISITORS, ("/.ENV",)),
}
RUN_IDS = {1: "20260205T100500Z", 2: "20260205T101000Z", 3: "20260205T101500Z"}


def labels(spark: SparkSession) -> DataFrame:
    rows = [
        (f"t{cluster}{i}", timestamp_at(0), cluster)
        for cluster in CLUSTER_BEHAVIOURS
        for i in range(4)
    ]
    return create_local_df(
        spark, rows, "client_ip string, window_start timestamp, cluster_id bigint"
    )


def cluster_map(spark: SparkSession) -> DataFrame:
    rows = [
        (-1, "Unplaced", "LOW", None, "Low", None, None),
        (VISITORS, "Visitors", "INFO", ["/assets/"], None, "challenge_all", None),
        (SECRETS, "Key grab", "HIGH", [None, ".env"], "High", "rate_limit", None),
        (GIT, "Source peeking", "CRITICAL", [], "Highest", "rate_limit", None),
    ]
    return create_local_df(spark, rows, CLUSTER_MAP_SCHEMA)
