from __future__ import annotations

import json
from functools import partial

import pytest

from lurelens import cli
from lurelens.plans.firewall import RuleList
from lurelens.plans.triage import TicketOutbox
from lurelens.sources.tables import write_table
from tests import scenario
from tests.scenario import CLUSTER_BEHAVIOURS, GIT, RUN_IDS, make_visit_lines
from tests.support import collect_sorted_tuples, write_lines
from tests.test_firewall import make_rules_df


def run_in(spark, folder, command: str, *options: str, **names: str) -> None:
    cli.main(
        [
            command,
            *options,
            *(
                f"--{key.replace('_', '-')}={folder / name}"
                for key, name in names.items()
            ),
        ],
        spark,
    )


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command.__name__.replace("_", "-"), "--help"])
    assert command.__doc__.split()[0] in capsys.readouterr().out


def test_pipeline_creates_tickets_from_text_logs_and_json_knowledge_base(
    spark, tmp_path, monkeypatch
):
    def dossiers_spy(context, runs, firewall_rules):
        active_rules.extend(
            collect_sorted_tuples(
                (result := original_dossiers(context, runs, firewall_rules)),
                "firewall_rules",
            )
        )
        return result

    run = partial(run_in, spark, tmp_path)
    original_dossiers = cli.TriageDesk.dossiers
    active_rules = []
    monkeypatch.setattr(cli.TriageDesk, "dossiers", dossiers_spy)
    write_table(
        make_rules_df(spark, ("block", False, "path contains .git")),
        str(tmp_path / "rules.parquet"),
    )
    history = [
        line
        for run in range(70)
        for cluster in CLUSTER_BEHAVIOURS
        for line in make_visit_lines(f"client{cluster}", run, cluster)
    ]
    nodes = [
        ("kb:git", "Git exposure", "Hide the source code from a scan"),
        ("kb:mail", "Mail filter", "Drop spam"),
    ]
    graph = [dict(zip(("@id", "rdfs:label", "d3f:definition"), node)) for node in nodes]
    write_lines(tmp_path / "old.log", history)
    write_lines(tmp_path / "new.log", make_visit_lines("newcomer", 100, GIT))
    write_lines(tmp_path / "kb.json", [json.dumps({"@graph": graph})])

    common_paths = {
        "models": "models",
        "results": "results",
        "cluster_map": "training/cluster_map.parquet",
    }
    run("train", logs="old.log", models="models", output="training")
    run("score", logs="new.log", **common_paths)
    run(
        "triage",
        knowledge="kb.json",
        output="triage",
        firewall="rules.parquet",
        **common_paths,
    )
    assert active_rules == [([(1, "block", "path contains .git")],)]
    assert collect_sorted_tuples(
        TicketOutbox(spark, str(tmp_path / "triage/outbox")).tickets(),
        "summary",
        "kb_ids",
    ) == [
        (
            r"[HIGH] Cluster 2 — Git / source code exposure scan (\.git/HEAD)",
            "kb:git, kb:mail",
        )
    ]


def test_daily_operations_commands(spark, models, tmp_path):
    def read_output(name: str, *columns: str) -> list[tuple]:
        return collect_sorted_tuples(spark.read.parquet(str(tmp_path / name)), *columns)

    run = partial(run_in, spark, tmp_path)
    common_paths = {"models": models.root, "cluster_map": "notes.parquet"}
    write_table(
        scenario.cluster_map(spark).replace("rate_limit", "block_ip"),
        str(tmp_path / "notes.parquet"),
    )
    write_table(make_rules_df(spark), str(tmp_path / "rules.parquet"))
    write_lines(
        tmp_path / "new.log",
        [*make_visit_lines("today", 1, GIT), *make_visit_lines("tomorrow", 289, GIT)],
    )

    run("score", logs="new.log", results="results", **common_paths)
    run("list-runs", results="results", output="runs")
    assert read_output("runs", "previous_run", "idle_slots") == [
        (None, None),
        (RUN_IDS[1], 287),
    ]
    run(
        "defend-day",
        "--day=2026-02-05",
        results="results",
        firewall="rules.parquet",
        output="firewall",
        **common_paths,
    )
    assert collect_sorted_tuples(
        RuleList(spark, str(tmp_path / "firewall")).rules()
    ) == [(1, "block", False, "ip eq today")]
    run("evaluate", logs="new.log", output="rates", **common_paths)
    assert read_output("rates", "scope", "requests", "stop_rate") == [
        ("all", 4, 0),
        ("log", 4, 0),
    ]
    run(
        "hand-over",
        f"--deployed={models.load().version}",
        output="handover",
        **common_paths,
    )
    assert read_output("handover/lineage.parquet", "relation") == [("kept",)] * 3
