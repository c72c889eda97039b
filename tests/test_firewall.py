from __future__ import annotations

from dataclasses import replace

from lurelens.functions.periods import Period
from lurelens.operators.firewall import RULE_SCHEMA, find_matching_rules
from lurelens.plans.firewall import (
    RuleList,
    apply_blocks_for_runs,
    evaluate_defences,
    replay_on_logs,
    update_rules,
)
from lurelens.plans.scoring import score_logs
from lurelens.sources.tables import create_local_df, write_table
from tests import scenario
from tests.scenario import GIT, RUN_IDS, RUN_LINES, SECRETS, make_visit_lines
from tests.support import timestamp_at, log_line, collect_sorted_tuples, write_lines


def make_rules_df(spark, *rules: tuple):
    return create_local_df(
        spark, [(rule_id, *rule) for rule_id, rule in enumerate(rules, 1)], RULE_SCHEMA
    )


def test_contains_rules_match_literal_substrings_of_any_length(spark):
    values = [
        "/",
        ".*",
        "%",
        "é😀",
        "/wp-admin",
        "/wp-admin/a",
        "/WP-admin",
        "a/end",
        " /",
    ]
    paths = ["", "/wp-admin/b", "/x.*y", "/é😀", "/wp-admi", "/a" * 20_000 + "/end"]
    rules = make_rules_df(
        spark, *(("block", None, f"path contains {value}") for value in values)
    )
    rows = [*(("path", path) for path in paths), ("ip", "/")]
    targets = create_local_df(spark, rows, "target_kind string, target string")
    expected = sorted(
        (path, rule_id)
        for path in paths
        for rule_id, value in enumerate(values, 1)
        if value in path
    )
    assert (
        collect_sorted_tuples(find_matching_rules(targets, rules), "target", "rule_id")
        == expected
    )


def test_replay_reports_shadowed_inactive_and_malformed_rules(spark, models, tmp_path):
    cluster_map_path = str(tmp_path / "notes.parquet")
    write_table(scenario.cluster_map(spark), cluster_map_path)
    active = [
        ("allow", False, "ip eq a"),
        ("block", None, "path contains ."),
        ("challenge", False, "path eq /.env"),
    ]
    inactive = [
        ("block", True, "ip eq a"),
        ("log", False, "ip eq b"),
        ("block", False, "ip eq "),
        (None, None, None),
    ]
    logs = write_lines(tmp_path / "access.log", RUN_LINES[1])
    replayed = replay_on_logs(
        spark,
        logs,
        models.root,
        make_rules_df(spark, *active, *inactive),
        cluster_map_path,
    )
    expected = [
        (True, 4, 4, 1, 0),
        (True, 8, 4, 2, 2),
        (True, 2, 0, 0, 0),
        *[(False, 0, 0, 0, 0)] * 4,
    ]
    assert [row[2:] for row in collect_sorted_tuples(replayed)] == expected


def test_update_rules_is_idempotent_and_preserves_existing_rules(
    spark, models, desk, tmp_path
):
    lines = [
        *make_visit_lines("a", 1, SECRETS),
        *make_visit_lines("b", 1, GIT),
        *make_visit_lines("c", 1, GIT),
        *make_visit_lines("c", 2, GIT),
    ]
    logs = write_lines(tmp_path / "access.log", lines)
    results = str(tmp_path / "results")
    score_logs(spark, logs, models.root, results)
    desk = replace(desk, cluster_map=desk.cluster_map.filter("firewall_action IS NULL"))
    base_rules = make_rules_df(
        spark,
        ("allow", False, "ip eq a"),
        ("block", False, "ip eq b"),
        ("block", True, "ip eq c"),
    )
    for _ in range(2):
        rule_list = RuleList(spark, str(tmp_path / "rules"), base_rules)
        blocks = collect_sorted_tuples(
            update_rules(spark, results, desk, logs, rule_list),
            "target",
            "operation",
            "later_requests",
        )
        assert blocks == [("a", "exempt", 0), ("b", "covered", 0), ("c", "create", 2)]
        assert collect_sorted_tuples(rule_list.rules()) == [
            *collect_sorted_tuples(base_rules),
            (4, "block", False, "ip eq c"),
        ]


def test_rule_list_changes_apply_immediately_and_preserve_created_blocks(
    spark, models, desk, tmp_path
):
    lines = [
        line
        for run in (1, 2, 3)
        for client in "abc"
        for line in make_visit_lines(client, run, GIT)
    ]
    logs = write_lines(tmp_path / "web.log", lines)
    results = str(tmp_path / "results")
    root = str(tmp_path / "rules")
    score_logs(spark, logs, models.root, results, csv_files=False)
    desk = replace(desk, cluster_map=desk.cluster_map.replace("rate_limit", "block_ip"))
    initial_rules = [("block", False, "ip eq b")]
    updated_rules = [("block", True, "ip eq b"), ("allow", False, "ip eq c")]

    def apply_blocks(run: int, base_rules: list[tuple]) -> list[tuple]:
        period = Period([int(timestamp_at(300 * run).timestamp()) // 300])
        rule_list = RuleList(spark, root, make_rules_df(spark, *base_rules))
        return collect_sorted_tuples(
            apply_blocks_for_runs(results, desk, rule_list, period),
            "target",
            "rule_id",
            "operation",
            "created_run",
        )

    first_run, second_run = RUN_IDS[1], RUN_IDS[2]
    assert apply_blocks(1, initial_rules) == [
        ("a", None, "create", first_run),
        ("b", 1, "covered", None),
        ("c", None, "create", first_run),
    ]
    for _ in range(2):
        assert apply_blocks(2, updated_rules) == [
            ("a", None, "kept", first_run),
            ("b", None, "create", second_run),
            ("c", 2, "exempt", first_run),
        ]
    created_rules = [("block", False, f"ip eq {client}") for client in "acb"]
    assert collect_sorted_tuples(
        RuleList(spark, root).rules()
    ) == collect_sorted_tuples(make_rules_df(spark, *updated_rules, *created_rules))

    blocks = update_rules(
        spark,
        results,
        desk,
        logs,
        RuleList(spark, root, make_rules_df(spark, *updated_rules)),
    )
    assert collect_sorted_tuples(blocks, "target", "operation") == [
        ("a", "create"),
        ("b", "create"),
        ("c", "exempt"),
    ]
    assert collect_sorted_tuples(
        RuleList(spark, root, make_rules_df(spark)).rules()
    ) == collect_sorted_tuples(make_rules_df(spark, *created_rules))


def test_stop_rates_count_a_window_in_every_log_it_spans(spark, models, tmp_path):
    cluster_map_path = str(tmp_path / "notes.parquet")
    write_table(scenario.cluster_map(spark), cluster_map_path)
    secrets_lines = make_visit_lines("a", 1, SECRETS)
    write_lines(
        tmp_path / "logs/1.log", [*secrets_lines[:3], *make_visit_lines("b", 1, GIT)]
    )
    write_lines(
        tmp_path / "logs/2.log",
        [secrets_lines[3], log_line("t10", 0, status=429), log_line("t11", 0)],
    )
    rates = evaluate_defences(
        spark, str(tmp_path / "logs"), models.root, cluster_map_path
    ).filter("category = 'Key grab'")
    assert [
        row[2:] for row in collect_sorted_tuples(rates.drop("category", "severity"))
    ] == [
        (6, 4, 1, 1, 5 / 6, 3, 1),
        (3, 3, 0, 0, 1, 1, 0),
        (3, 1, 1, 1, 2 / 3, 3, 1),
    ]
