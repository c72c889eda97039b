"""Tests that task memory and shuffle volume stay proportionate once tables are too large to broadcast."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurelens.functions.time import format_run_id
from lurelens.limits import BROADCAST_ROWS, LIST_REQUESTS, TASK_NUMBERS, TINY_BYTES
from lurelens.operators import blocks, firewall, novelty, windows
from lurelens.operators.knowledge import build_knowledge_entries
from lurelens.operators.rollups import build_cluster_rollups
from lurelens.operators.scoring import predict_by_run
from lurelens.operators.windows import WINDOW_KEY, build_window_slices, without_lists
from lurelens.plans.scoring import write_runs
from lurelens.sources.archive import RunArchive
from lurelens.sources.results import ScoringResults
from lurelens.sources.rules import default_rules
from lurelens.sources.scratch import materialize
from lurelens.sources.tables import empty_table, create_local_df
from tests import scenario
from tests.support import (
    log_line,
    make_requests_df,
    collect_sorted_tuples,
    make_vectors_df,
)


@pytest.fixture
def session(spark):
    """Return a session with small-table optimizations and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set(TINY_BYTES.setting, 0)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def get_query_plan(df: DataFrame, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_parsing_knowledge_nodes_uses_one_python_worker_per_task(session, capsys):
    padded_template = '{"padding": %s, "@value": "%s"}'
    labels = [
        '"plain"',
        padded_template % ("9" * 1001, "long"),
        f'[[{padded_template % ("1.50", "listed")}], 1]',
        padded_template % (1, "short"),
    ]
    texts = [
        f'{{"rdfs:label": {label}, "d3f:definition": {label}, "@id": {label}}}'
        for label in labels
    ]
    nodes = [(node_no, text, None) for node_no, text in enumerate(texts)]
    nodes = materialize(
        create_local_df(
            session, nodes, "node_no long, node_json string, embedding array<float>"
        )
    )
    entries = build_knowledge_entries(nodes)
    expected = [
        ("plain plain", "plain"),
        ("long long", ""),
        ("listed listed", ""),
        ("short short", ""),
    ]
    assert [
        row[1:]
        for row in collect_sorted_tuples(entries, "node_no", "entry_text", "kb_id")
    ] == expected
    assert (
        get_query_plan(build_knowledge_entries(nodes), capsys).count(
            ") ArrowEvalPython"
        )
        == 1
    )


def shuffles_paths_column(df: DataFrame, capsys) -> bool:
    return bool(re.search(r"\) Exchange\nInput .*\bpaths#", get_query_plan(df, capsys)))


def make_matched_slices(session, clients: str) -> DataFrame:
    """Build slices from one request per letter in `clients`, all in cluster 0, with distance increasing alphabetically."""
    slices = build_window_slices(
        make_requests_df(
            session,
            [
                log_line(client, second, f"/{client}")
                for second, client in enumerate(clients)
            ],
        )
    )
    return slices.selectExpr(
        "*",
        "0L AS cluster_id",
        "ascii(client_ip) / 200 AS distance",
        "'v' AS model_version",
    )


def test_archiving_does_not_shuffle_array_columns(
    session, tmp_path, monkeypatch, capsys
):
    archived_dfs = []
    monkeypatch.setattr(
        RunArchive, "store", lambda _, df, token: archived_dfs.append(df)
    )
    results = ScoringResults(session, str(tmp_path))
    archive = RunArchive.beside(session, str(tmp_path))
    write_runs(
        make_matched_slices(session, "aabc"),
        scenario.cluster_map(session),
        results,
        "log",
        archive=archive,
    )
    assert collect_sorted_tuples(archived_dfs[0], "path_text", "cluster_id") == [
        ("/a /a", 0),
        ("/b", 0),
        ("/c", -1),
    ]
    assert not shuffles_paths_column(archived_dfs[0], capsys)


def test_multi_slice_window_counts_once_in_run_noise_threshold(session):
    session.conf.set(LIST_REQUESTS.setting, 2)
    predictions = predict_by_run(make_matched_slices(session, "ab" + "c" * 12))
    assert collect_sorted_tuples(
        predictions.select("client_ip", "cluster_id").distinct()
    ) == [("a", 0), ("b", 0), ("c", -1)]


def test_query_block_size_accounts_for_requested_hits(session):
    session.conf.set(TASK_NUMBERS.setting, 3000)
    vectors = make_vectors_df(
        session, np.random.default_rng(1).normal(size=(100, 2))
    ).coalesce(1)
    queries = vectors.selectExpr(
        "fingerprint",
        "vector",
        "if(client_ip < '00050', 1, 100) AS k",
        "array(0) AS cells",
    )

    def count_hits(_, query_blocks):
        return ({"hits": [sum(block["k"].to_pylist())]} for block in query_blocks)

    targets = vectors.selectExpr("fingerprint", "vector", "0 AS cell")
    hits_per_block = [
        hits
        for (hits,) in blocks.block_nested_loop_join(
            queries, targets, count_hits, "hits bigint"
        ).collect()
    ]
    assert sum(hits_per_block) == 50 * 101 and max(hits_per_block) <= 1100


def test_cluster_rollups_do_not_shuffle_array_columns(session, capsys):
    slices = make_matched_slices(session, "aab").selectExpr(
        "*", "'run' AS run_id", "1D AS cluster_strength"
    )
    rollups = build_cluster_rollups(
        without_lists(slices), slices, scenario.cluster_map(session)
    )
    assert not shuffles_paths_column(rollups, capsys)
    assert collect_sorted_tuples(rollups, "windows", "top_paths") == [
        (2, [("/a", 2), ("/b", 1)])
    ]


def test_sort_partition_size_stays_bounded_as_log_grows(session, monkeypatch):
    session.conf.set("spark.lurelens.sortRows", 20)
    max_partition_sizes = []
    original_slices_of = windows._slices_of

    def slices_spy(requests, *args):
        max_partition_sizes.append(
            max(
                size
                for _, size in requests.groupBy(F.spark_partition_id())
                .count()
                .collect()
            )
        )
        return original_slices_of(requests, *args)

    monkeypatch.setattr(windows, "_slices_of", slices_spy)
    for count in (100, 400):
        slices = build_window_slices(
            make_requests_df(
                session, [log_line(f"c{i % 4}", i // 4) for i in range(count)]
            )
        )
        assert collect_sorted_tuples(slices, "request_count") == [(count // 4,)] * 4
    assert max(max_partition_sizes) <= 2 * 20


def track_lookup_row_counts(monkeypatch, module) -> list[int]:
    """Patch `module.look_up` and return a list that records the input row count of each call."""
    counts, original_look_up = [], module.look_up
    monkeypatch.setattr(
        module,
        "look_up",
        lambda df, *args: counts.append(df.count()) or original_look_up(df, *args),
    )
    return counts


def test_requests_are_aggregated_before_joining_a_large_blocklist(session, monkeypatch):
    session.conf.set(BROADCAST_ROWS.setting, 1)
    counts = track_lookup_row_counts(monkeypatch, firewall)
    lines = [
        log_line(client, second, "/x")
        for client in "ab"
        for second in (0, 299, 300, 301, 599, 600)
    ]
    requests = materialize(make_requests_df(session, lines))
    first_run = requests.filter("line_id = 0").select(
        format_run_id("ts").alias("run_id")
    )
    targets = first_run.selectExpr(
        "*",
        "stack(2, 'ip', 'a', 'path', '/x') AS (target_kind, target)",
        "'block_ip' AS firewall_action",
    ).selectExpr(
        "*", "1L AS requests", "bigint(NULL) AS rule_id", "string(NULL) AS action"
    )
    assert collect_sorted_tuples(
        firewall.recommend_blocks(targets, requests), "target", "later_requests"
    ) == [("/x", 8), ("a", 4)]
    assert max(counts) <= 3 * 3


def test_only_slices_of_queued_clusters_are_joined(session, monkeypatch):
    row_counts = []
    original_join = firewall.join_windows
    monkeypatch.setattr(
        firewall,
        "join_windows",
        lambda left, right: row_counts.append(left.count())
        or original_join(left, right),
    )
    slices = make_matched_slices(session, "aabcdef")
    predictions = slices.selectExpr(
        *WINDOW_KEY, "'run' AS run_id", "if(client_ip = 'a', 1L, 0L) AS cluster_id"
    )
    queue = session.sql(
        """SELECT 'run' AS run_id, 1L AS cluster_id, 'HIGH' AS severity, 'block_ip' AS firewall_action,
        array('') AS patterns, array(struct('/a' AS http_path)) AS top_paths"""
    )
    targets = firewall.select_firewall_targets(
        queue, predictions, slices, empty_table(session, firewall.RULE_SCHEMA)
    )
    assert collect_sorted_tuples(targets, "target", "requests") == [("a", 2)]
    assert row_counts == [1]


@pytest.mark.parametrize("broadcast_rows", [1, 1000])
def test_requests_for_known_paths_are_not_joined(session, monkeypatch, broadcast_rows):
    session.conf.set(BROADCAST_ROWS.setting, broadcast_rows)
    counts = track_lookup_row_counts(monkeypatch, novelty)
    known_path_lines = [
        log_line(client, 0, "/" + "k" * length)
        for client in "ab"
        for length in range(1, 200)
    ]
    requests = materialize(
        make_requests_df(
            session,
            [*known_path_lines, log_line("b", 1, "/new"), log_line("b", 2, "/new")],
        )
    )
    slices = build_window_slices(requests)
    predictions = slices.filter("client_ip = 'b'").selectExpr(
        *WINDOW_KEY, "'run' AS run_id", "-1L AS cluster_id"
    )
    novel_paths = novelty.find_novel_paths(
        requests,
        slices,
        slices.filter("client_ip = 'a'"),
        predictions,
        default_rules(session),
    )
    assert collect_sorted_tuples(
        novel_paths, "http_path", "requests", "noise_requests"
    ) == [("/new", 2, 2)]
    assert max(counts) <= 40
