"""Test that results are independent of value size and input partitioning."""

from __future__ import annotations

import json
import statistics

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lurelens.functions.json_scanner import object_fields
from lurelens.limits import BLOCK_VECTORS, MAX_CELLS
from lurelens.operators import kmeans
from lurelens.operators.captures import decode_bodies, login_fields
from lurelens.operators.knowledge import build_knowledge_entries
from lurelens.operators.labelling import match_rules
from lurelens.operators.points import deduplicate_vectors
from lurelens.operators.windows import compute_window_counters
from lurelens.plans.ingest import read_csv_requests, read_requests
from lurelens.sources.tables import create_local_df
from tests.support import (
    log_line,
    make_requests_df,
    collect_sorted_tuples,
    make_vectors_df,
    write_lines,
)
from tests.test_captures import events, parse_strict_json

DEEPLY_NESTED_JSON = "[" * 1500 + "]" * 1500
JSON_FRAGMENTS = [
    *'{}[],: "\\',
    '{"a":',
    '"b"',
    ',"c":',
    "1",
    "0",
    "-",
    "null",
    "true",
    '"\\u00e9"',
    "[]",
    "{}",
]


@pytest.mark.parametrize(
    "read, line",
    [
        (read_requests, log_line("a", 0)),
        (
            read_csv_requests,
            "a,-,-,[05/Feb/2026:10:00:00],GET / HTTP/1.1,200,5,-,probe",
        ),
    ],
)
def test_preserves_all_lines_when_split_size_changes_after_planning(
    spark, tmp_path, read, line
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    requests = read(session, write_lines(tmp_path / "access.log", [line] * 2000))
    session.conf.set("spark.sql.files.maxPartitionBytes", "17000")
    assert collect_sorted_tuples(requests, requests.columns[0]) == [
        (line_id,) for line_id in range(2000)
    ]


def test_extracts_credentials_from_padded_json(spark):
    # The credentials are synthetic.
    paddings = [
        f'"n": {"9" * 1001}',
        f'"n": {DEEPLY_NESTED_JSON}',
        f'"{"k" * 50_001}": 1',
    ]
    bodies = [
        f'{{"username": "u", "password": "p", {padding}}}' for padding in paddings
    ]
    credentials = collect_sorted_tuples(
        login_fields(events(spark, [*bodies, json.dumps(bodies[1])])),
        "origin",
        "username",
        "password",
    )
    assert credentials == [("json", "u", "p")] * 3 + [("wrapped_json", "u", "p")]


def test_decoding_preserves_numeric_literals(spark):
    numbers = [
        "12345678.5",
        "1e999",
        "-0",
        "0.12345678901234567890123",
        "[1.50,2E+1]",
        "12",
    ]
    decoded = decode_bodies(
        events(spark, [f'{{"text": "1.5", "n": {number}}}' for number in numbers])
    )
    assert collect_sorted_tuples(
        decoded.filter("field_name = 'n'"), "event_id", "field_value"
    ) == list(enumerate(numbers))


@settings(deadline=None, database=None, max_examples=1000)
@given(st.lists(st.sampled_from(JSON_FRAGMENTS), max_size=7).map("".join))
def test_json_scanner_agrees_with_strict_parser(fragment):
    text = f'{{"a":{fragment}}}'
    fields = object_fields(text)
    expected = parse_strict_json(text)
    assert (fields and set(dict(fields))) == (expected and set(expected))


def test_deeply_nested_knowledge_nodes_are_retained(spark):
    labels = [
        "[" * 1500 + '"title"' + "]" * 1500,
        f'[{{"other": {DEEPLY_NESTED_JSON}, "@value": "title"}}, 1]',
    ]
    nodes = [
        (node_no, f'{{"rdfs:label": {label}, "d3f:definition": "text"}}', None)
        for node_no, label in enumerate(labels)
    ]
    entries = build_knowledge_entries(
        create_local_df(
            spark, nodes, "node_no long, node_json string, embedding array<float>"
        )
    )
    assert collect_sorted_tuples(entries, "entry_text") == [("title text",)] * 2


def test_timestamp_day_accepts_at_most_two_digits(spark):
    lines = [log_line("a", 0).replace("[05/", f"[{day}/") for day in ("5", "05", "005")]
    assert collect_sorted_tuples(make_requests_df(spark, lines), "line_id") == [
        (0,),
        (1,),
    ]


def test_rule_matching_supports_large_pattern_counts(spark):
    rules = [
        (order, [f"^/{order}/{pattern_index}$" for pattern_index in range(9)])
        for order in range(1200)
    ]
    rules = create_local_df(spark, rules, "rule_order bigint, patterns array<string>")
    matched = match_rules(
        create_local_df(spark, [("/0/0",), ("/1199/8",), ("/",)], "http_path string"),
        rules,
    )
    assert collect_sorted_tuples(matched) == [
        ("/0/0", 0, "^/0/0$"),
        ("/1199/8", 1199, "^/1199/8$"),
    ]


def test_response_size_stddev_is_independent_of_request_order(spark):
    rng = np.random.default_rng(0)
    ranges = [(0, 10**4), (10**8, 10**9), (10**9 - 3, 10**9 + 3), (0, 10**18)]
    samples = [rng.integers(low, high, 40).tolist() for low, high in ranges]
    lines = [
        log_line(client, 300 * window, size=size)
        for window, sizes in enumerate(samples)
        for client in "abcd"
        for size in rng.permutation(sizes)
    ]
    stddevs = collect_sorted_tuples(
        compute_window_counters(make_requests_df(spark, lines))
        .select("window_start", "std_response_size")
        .distinct()
    )
    assert [value for _, value in stddevs] == pytest.approx(
        list(map(statistics.stdev, samples)), rel=1e-13
    )


def test_kmeans_warns_when_fit_does_not_converge(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "_MAX_ITERATIONS", 1)
    points = deduplicate_vectors(
        make_vectors_df(spark, np.random.default_rng(2).normal(size=(100, 2))), 2
    )
    with pytest.warns(UserWarning, match="not converged"):
        assert not kmeans.KMeans(points).fit([2])[0].settled
