from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from lurelens.operators.briefings import BriefingWriter
from lurelens.operators.context import build_analyst_context, cluster_history
from lurelens.operators.firewall import RULE_SCHEMA
from lurelens.operators.triage import detect_benign_anomalies, with_activity
from lurelens.operators.windows import build_window_slices
from lurelens.plans.scoring import score_windows
from lurelens.plans.tracker import TRACKER_SCHEMA, TicketTracker
from lurelens.plans.triage import brief_results, triage_results
from lurelens.sources.results import ScoringResults
from lurelens.sources.tables import create_local_df
from tests.scenario import GIT, RUN_IDS, RUN_LINES, SECRETS, VISITORS
from tests.support import timestamp_at, make_requests_df, collect_sorted_tuples


@pytest.fixture(scope="module")
def results(spark, desk, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("results"))
    slices = build_window_slices(
        make_requests_df(
            spark, [line for lines in RUN_LINES.values() for line in lines]
        )
    )
    score_windows(
        slices, desk.model, desk.cluster_map, ScoringResults(spark, output_dir), "web"
    )
    return output_dir


@pytest.fixture
def firewall_rules(spark):
    return create_local_df(
        spark, [(1, "block", False, "path contains /.git")], RULE_SCHEMA
    )


def test_flags_attack_in_benign_cluster(spark, desk, results):
    scoring_results = ScoringResults(spark, results)
    anomalies = detect_benign_anomalies(
        with_activity(scoring_results.rollups(), scoring_results.predictions()),
        desk.model,
        desk.rules,
    )
    assert collect_sorted_tuples(anomalies) == [
        (RUN_IDS[1], VISITORS, 3, 0, 3, False, False, False, False, False),
        (RUN_IDS[3], VISITORS, 4, 0, 3, True, False, False, True, True),
    ]


def test_tickets_respect_firewall_limits(spark, desk, results, tmp_path):
    tickets = triage_results(spark, results, desk, str(tmp_path), project_key="SEC")
    assert collect_sorted_tuples(tickets, "run_id", "summary", "firewall_action") == [
        (RUN_IDS[1], f"[CRITICAL] Cluster {GIT} — Source peeking", "rate_limit"),
        (RUN_IDS[1], f"[HIGH] Cluster {SECRETS} — Key grab (.env)", "block_ip"),
        (RUN_IDS[2], f"[CRITICAL] Cluster {GIT} — Source peeking", "rate_limit"),
        (RUN_IDS[3], f"[HIGH] Cluster {VISITORS} — Visitors (/assets/)", "block_ip"),
    ]
    assert json.loads(tickets.first().payload)["fields"]["project"] == {"key": "SEC"}


def test_custom_briefing_writer_receives_one_payload_per_run(
    spark, desk, results, firewall_rules, tmp_path
):
    echo_writer = BriefingWriter("echo", lambda messages: messages[-1]["content"])
    briefings = collect_sorted_tuples(
        brief_results(spark, results, desk, str(tmp_path), echo_writer, firewall_rules),
        "run_id",
        "briefing",
    )
    payload = json.loads(briefings[0][1])
    assert [run_id for run_id, _ in briefings] == list(RUN_IDS.values())
    assert [
        (cluster["cluster_id"], cluster["in_training"]["windows"])
        for cluster in payload["clusters"]
    ] == [(2, 3), (1, 3)]
    assert payload["firewall_rules"] == [
        {"rule_id": 1, "action": "block", "expression": "path contains /.git"}
    ]
    assert "client_ip" not in briefings[0][1]


def test_firewall_rules_form_the_fifth_context_block(
    spark, desk, results, firewall_rules
):
    scoring_results = ScoringResults(spark, results)
    history = cluster_history(desk.model)
    slices = scoring_results.matches.read()
    context = build_analyst_context(
        scoring_results.predictions(),
        slices,
        scoring_results.rollups(),
        history,
        desk.cluster_map,
        firewall_rules,
    )
    firewall_block = collect_sorted_tuples(
        context.filter("block_no = 5"), "run_id", "block_name", "item_no", "item_key"
    )
    assert firewall_block == [
        (run_id, "firewall_rules", 1, "1") for run_id in RUN_IDS.values()
    ]


def test_merge_upserts_one_ticket_per_cluster_and_is_idempotent(spark, tmp_path):
    def merge(*runs: int) -> list[tuple]:
        rows = [
            (RUN_IDS[run], cluster_id, "found", "High")
            for run in runs
            for cluster_id in (1, 2)
        ]
        tickets = create_local_df(
            spark,
            rows,
            "run_id string, cluster_id bigint, summary string, priority string",
        )
        return collect_sorted_tuples(
            tracker.merge(tickets), "cluster_id", "ticket_id", "update_no", "operation"
        )

    existing_tickets = [
        (5, 1, None),
        (6, 1, None),
        (7, 2, timestamp_at(1)),
        (8, None, None),
    ]
    rows = [
        (ticket_id, cluster_id, "old", "Low", timestamp_at(0), closed_at)
        for ticket_id, cluster_id, closed_at in existing_tickets
    ]
    tracker = TicketTracker(
        spark, str(tmp_path), create_local_df(spark, rows, TRACKER_SCHEMA)
    )
    initial_rows = collect_sorted_tuples(tracker.tickets.read())
    assert merge(1) == merge(1) == [(1, 6, 1, "update"), (2, 9, 0, "create")]
    assert merge(1, 2) == [
        (1, 6, 1, "update"),
        (1, 6, 2, "update"),
        (2, 9, 0, "create"),
        (2, 9, 1, "update"),
    ]
    assert collect_sorted_tuples(tracker.tickets.read()) == [
        *initial_rows,
        (9, 2, "found", "High", timestamp_at(300).replace(tzinfo=None), None),
    ]

    tracker.record(
        tracker.tickets.read()
        .filter("ticket_id = 9")
        .withColumn("closed_at", F.col("created_at"))
    )
    assert merge(3) == [(1, 6, 3, "update"), (2, 10, 0, "create")]
