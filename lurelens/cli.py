"""Run a job from the command line. Input paths ending in .parquet are read as tables, all others as raw files."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from lurelens.functions.periods import Period
from lurelens.functions.time import DAY_SECONDS
from lurelens.operators.embedding import HASHED_WORDS, WORD_DIGESTS
from lurelens.operators.labelling import draft_cluster_map
from lurelens.plans import handover, ingest, monitoring, training
from lurelens.plans.accounts import AccountStore
from lurelens.plans.firewall import (
    RuleList,
    apply_blocks_for_runs,
    evaluate_defences,
    replay_on_logs,
    update_rules,
)
from lurelens.plans.knowledge import search_by_text
from lurelens.plans.scoring import score_logs
from lurelens.plans.tracker import TicketTracker
from lurelens.plans.triage import (
    TicketOutbox,
    TriageDesk,
    brief_results,
    triage_results,
)
from lurelens.session import build_session
from lurelens.sources.archive import RunArchive
from lurelens.sources.models import ModelStore
from lurelens.sources.rules import read_cluster_map, read_rules
from lurelens.sources.tables import is_parquet, write_table
from lurelens.streaming.closed_windows import (
    DEFAULT_HORIZON,
    DEFAULT_LATENESS,
    ClosedWindowStream,
)
from lurelens.streaming.ingest import CaptureStream, RequestStream
from lurelens.streaming.rate_limits import BreachStream
from lurelens.streaming.scoring import ScoringStream, TicketStream
from lurelens.streaming.service import SCORING_INTERVAL, StandingJob
from lurelens.streaming.sources import stream_gateway_events, stream_log_lines
from lurelens.streaming.windows import WindowStream

TRIGGER_ONCE = "once"

OPTION_HELP = {
    "logs": "access logs: a file, folder or pattern",
    "events": "gateway events",
    "requests": "table of calls to the account service",
    "accounts": "table of the accounts to start from",
    "output": "folder for what the job writes",
    "models": "folder of model versions",
    "version": "model version (default: the newest)",
    "results": "folder of predictions and rollups",
    "rules": "rule table or JSON list (default: the built-in rules)",
    "cluster_map": "notes on the deployed clusters, as a table or JSON object",
    "knowledge": "knowledge base: a table of embedded nodes, or a JSON-LD file to embed by its words",
    "first_run": "earliest run to triage, such as 20260202T100500Z (default: all)",
    "outbox": "folder of triage tickets",
    "tracker": "table of the issue tracker's tickets",
    "firewall": "table of the firewall's rules",
    "day": "UTC day of the runs to decide, such as 2026-02-02",
    "deployed": "model version that the cluster map was kept for",
    "lateness": f"seconds to wait for a window's stragglers (default: {DEFAULT_LATENESS})",
    "horizon": f"seconds into the future beyond which a line is set aside (default: {DEFAULT_HORIZON})",
    "questions": "table of question_id, question and top_k",
    "cache": "folder in which the entries' embeddings are kept",
    "every": f"time between batches, or '{TRIGGER_ONCE}' to stop after what is waiting (default: {SCORING_INTERVAL})",
}


def ingest_logs(spark: SparkSession, logs: str, output: str) -> None:
    """Parse access logs into a table of requests."""
    ingest.ingest_access_logs(spark, logs, output)


def ingest_csv(spark: SparkSession, logs: str, output: str) -> None:
    """Parse the CSV export of access logs into a table of requests."""
    ingest.ingest_csv_logs(spark, logs, output)


def capture(spark: SparkSession, events: str, output: str) -> None:
    """Extract and store login attempts from gateway events."""
    ingest.capture_login_attempts(spark, events, output)


def register(spark: SparkSession, requests: str, accounts: str, output: str) -> None:
    """Apply registrations to a stored copy of the accounts table."""
    store = AccountStore(spark, output, spark.read.parquet(accounts))
    store.register(spark.read.parquet(requests)).groupBy("outcome").count().orderBy(
        "outcome"
    ).show()


def train(
    spark: SparkSession, logs: str, models: str, output: str, rules: str | None = None
) -> None:
    """Train and publish a density model, and write its holdout report and a draft cluster map."""
    trained = training.train_traffic_model(spark, logs, models, rules)
    write_table(
        draft_cluster_map(trained.model.clusters), f"{output}/cluster_map.parquet"
    )
    write_table(trained.evaluate().report(), f"{output}/holdout.parquet").orderBy(
        "cluster_id"
    ).show(truncate=False)
    print(f"published version {trained.model.version}")


def train_minutes(
    spark: SparkSession, logs: str, models: str, output: str, rules: str | None = None
) -> None:
    """Train and publish an auto-tuned density model on one-minute windows of CSV logs."""
    trained = training.train_minute_density_model(spark, logs, models, rules)
    write_table(trained.windows, f"{output}/windows.parquet")
    write_table(trained.settings, f"{output}/settings.parquet").orderBy(
        "setting_rank"
    ).show()


def train_kmeans(spark: SparkSession, logs: str, output: str) -> None:
    """Cluster one-minute windows of CSV logs with k-means."""
    trained = training.train_kmeans_model(spark, logs)
    write_table(trained.windows(), f"{output}/windows.parquet")
    write_table(trained.top_terms(), f"{output}/top_terms.parquet")
    write_table(trained.profiles(), f"{output}/profiles.parquet").orderBy(
        "cluster_id"
    ).show()


def score(
    spark: SparkSession,
    logs: str,
    models: str,
    results: str,
    cluster_map: str | None = None,
    version: str | None = None,
) -> None:
    """Score new access logs and write predictions, rollups and one CSV per run."""
    score_logs(spark, logs, models, results, cluster_map, version)


def list_runs(spark: SparkSession, results: str, output: str) -> None:
    """Write a table of the archived scoring runs and the gaps between them."""
    write_table(RunArchive.beside(spark, results).listing(), output).filter(
        "idle_slots > 0"
    ).orderBy("run_id").show()


def drift(
    spark: SparkSession,
    logs: str,
    models: str,
    output: str,
    cluster_map: str | None = None,
) -> None:
    """Report drift in new access logs relative to the latest model."""
    report = monitoring.check_drift(spark, logs, models, cluster_map)
    tables = {
        name: write_table(df, f"{output}/{name}.parquet")
        for name, df in report._asdict().items()
    }
    tables["summary"].show(truncate=False, vertical=True)


def retrain(
    spark: SparkSession, logs: str, models: str, rules: str | None = None
) -> None:
    """Retrain and publish a new version if the latest model has drifted."""
    result = monitoring.retrain_on_drift(spark, logs, models, rules)
    print(
        f"{result.high_drift_clusters} cluster(s) drifted far; scoring loads version {result.model.version}"
    )


def hand_over(
    spark: SparkSession,
    models: str,
    deployed: str,
    cluster_map: str,
    output: str,
    version: str | None = None,
) -> None:
    """Migrate the operator-maintained cluster map to the cluster ids of a newer model version."""
    store = ModelStore(spark, models)
    cluster_map_df = read_cluster_map(spark, cluster_map)
    handover.hand_over(store, deployed, version, cluster_map_df, output).gaps.orderBy(
        "gap", "cluster_id"
    ).show(truncate=False)


def _desk(
    spark: SparkSession,
    models: str,
    cluster_map: str,
    knowledge: str,
    output_dir: str,
    rules: str | None,
) -> TriageDesk:
    encoder = None if is_parquet(knowledge) else HASHED_WORDS
    return TriageDesk.open(
        spark,
        models,
        cluster_map,
        knowledge,
        f"{output_dir}/index",
        rules,
        encoder=encoder,
    )


def triage(
    spark: SparkSession,
    results: str,
    models: str,
    cluster_map: str,
    knowledge: str,
    output: str,
    rules: str | None = None,
    first_run: str = "",
    firewall: str | None = None,
) -> None:
    """Write tickets and templated briefings for the stored runs. Briefings list the active firewall rules."""
    context = _desk(spark, models, cluster_map, knowledge, output, rules)
    triage_results(spark, results, context, f"{output}/outbox", first_run=first_run)
    firewall_df = spark.read.parquet(firewall) if firewall else None
    brief_results(
        spark,
        results,
        context,
        f"{output}/briefings",
        firewall_rules=firewall_df,
        first_run=first_run,
    )


def merge_tickets(spark: SparkSession, outbox: str, tracker: str, output: str) -> None:
    """Merge triage tickets into a stored copy of the issue tracker."""
    store = TicketTracker(spark, output, spark.read.parquet(tracker))
    store.merge(TicketOutbox(spark, outbox).tickets()).groupBy(
        "operation"
    ).count().orderBy("operation").show()


def _build_triage_without_citations(
    spark: SparkSession, models: str, cluster_map: str, rules: str | None
) -> TriageDesk:
    store = ModelStore(spark, models)
    return TriageDesk(
        store.load(),
        read_rules(spark, rules),
        read_cluster_map(spark, cluster_map),
        store,
    )


def defend(
    spark: SparkSession,
    results: str,
    models: str,
    cluster_map: str,
    logs: str,
    firewall: str,
    output: str,
    rules: str | None = None,
) -> None:
    """Add the blocks recommended by triage to a stored copy of the firewall rules."""
    context = _build_triage_without_citations(spark, models, cluster_map, rules)
    blocks_df = update_rules(
        spark,
        results,
        context,
        logs,
        RuleList(spark, output, spark.read.parquet(firewall)),
    )
    blocks_df.groupBy("operation").count().orderBy("operation").show()


def defend_day(
    spark: SparkSession,
    results: str,
    models: str,
    cluster_map: str,
    day: str,
    firewall: str,
    output: str,
    rules: str | None = None,
) -> None:
    """Apply one day's block decisions to the current firewall rules, preserving blocks from earlier days."""
    day_start = int(datetime.strptime(day, "%Y-%m-%d").replace(tzinfo=UTC).timestamp())
    context = _build_triage_without_citations(spark, models, cluster_map, rules)
    period = Period.between(day_start, day_start + DAY_SECONDS - 1)
    blocks_df = apply_blocks_for_runs(
        results, context, RuleList(spark, output, spark.read.parquet(firewall)), period
    )
    blocks_df.groupBy("operation").count().orderBy("operation").show()


def evaluate(
    spark: SparkSession,
    logs: str,
    models: str,
    output: str,
    cluster_map: str | None = None,
) -> None:
    """Report how much traffic of each type the defences blocked."""
    write_table(evaluate_defences(spark, logs, models, cluster_map), output)


def replay(
    spark: SparkSession,
    logs: str,
    models: str,
    firewall: str,
    output: str,
    cluster_map: str | None = None,
) -> None:
    """Replay access logs against the firewall rules and report the effect each rule would have had."""
    write_table(
        replay_on_logs(spark, logs, models, spark.read.parquet(firewall), cluster_map),
        output,
    )


def ask(
    spark: SparkSession, questions: str, knowledge: str, cache: str, output: str
) -> None:
    """Answer plain-text questions by searching the knowledge base for entries with overlapping words."""
    answers = search_by_text(
        spark.read.parquet(questions), knowledge, cache, WORD_DIGESTS
    )
    write_table(answers.titled_hits(), f"{output}/hits.parquet")
    write_table(answers.citations(), f"{output}/citations.parquet")


def _run_streaming_job(job: StandingJob, source_path: str, every: str) -> None:
    read_stream = (
        stream_gateway_events if isinstance(job, CaptureStream) else stream_log_lines
    )
    job.start(
        read_stream(job.spark, source_path), None if every == TRIGGER_ONCE else every
    ).awaitTermination()


def stream_requests(
    spark: SparkSession, logs: str, output: str, every: str = SCORING_INTERVAL
) -> None:
    """Append requests from incoming log chunks to a table."""
    _run_streaming_job(RequestStream(spark, output), logs, every)


def stream_windows(
    spark: SparkSession, logs: str, output: str, every: str = SCORING_INTERVAL
) -> None:
    """Incrementally update per-client features over five-minute windows."""
    _run_streaming_job(WindowStream(spark, output), logs, every)


def stream_closed(
    spark: SparkSession,
    logs: str,
    output: str,
    lateness: int = DEFAULT_LATENESS,
    horizon: int = DEFAULT_HORIZON,
    every: str = SCORING_INTERVAL,
) -> None:
    """Append each client window once, when it closes, and quarantine late or future-dated lines."""
    _run_streaming_job(
        ClosedWindowStream(spark, output, int(lateness), int(horizon)), logs, every
    )


def repair_windows(spark: SparkSession, output: str) -> None:
    """Correct the closed windows that have quarantined lines."""
    ClosedWindowStream(spark, output).repair()


def stream_alerts(
    spark: SparkSession, logs: str, output: str, every: str = SCORING_INTERVAL
) -> None:
    """Raise rate-limit alerts from incoming log chunks."""
    _run_streaming_job(BreachStream(spark, output), logs, every)


def stream_logins(
    spark: SparkSession, events: str, output: str, every: str = SCORING_INTERVAL
) -> None:
    """Record login attempts from incoming gateway events."""
    _run_streaming_job(CaptureStream(spark, output), events, every)


def stream_scores(
    spark: SparkSession,
    logs: str,
    models: str,
    results: str,
    cluster_map: str | None = None,
    every: str = SCORING_INTERVAL,
) -> None:
    """Incrementally update predictions and rollups."""
    model = ModelStore(spark, models).load()
    cluster_map_df = read_cluster_map(spark, cluster_map)
    _run_streaming_job(
        ScoringStream(spark, results, model, cluster_map_df, logs), logs, every
    )


def stream_tickets(
    spark: SparkSession,
    logs: str,
    models: str,
    cluster_map: str,
    knowledge: str,
    tracker: str,
    results: str,
    rules: str | None = None,
    every: str = SCORING_INTERVAL,
) -> None:
    """Score and triage incoming logs, maintaining one active ticket per cluster."""
    context = _desk(spark, models, cluster_map, knowledge, results, rules)
    _run_streaming_job(
        TicketStream(spark, results, context, spark.read.parquet(tracker), logs),
        logs,
        every,
    )


COMMANDS = (
    ingest_logs,
    ingest_csv,
    capture,
    register,
    train,
    train_minutes,
    train_kmeans,
    score,
    list_runs,
    drift,
    retrain,
    hand_over,
    triage,
    merge_tickets,
    defend,
    defend_day,
    evaluate,
    replay,
    ask,
    stream_requests,
    stream_windows,
    stream_closed,
    repair_windows,
    stream_alerts,
    stream_logins,
    stream_scores,
    stream_tickets,
)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function and one option per parameter other than ``spark``."""
    parser = argparse.ArgumentParser(prog="lurelens", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        description = command.__doc__
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=parameter.default is parameter.empty,
                default=parameter.default,
                help=OPTION_HELP[parameter.name],
            )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    options.pop("command")(spark or build_session(), **options)
