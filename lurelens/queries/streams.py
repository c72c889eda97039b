"""Queries that run the streaming jobs until all available data in the site's tables is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lurelens.operators.captures import CAPTURE_COLUMNS
from lurelens.queries.logins import get_password_salt
from lurelens.queries.scoring import PREDICTION_COLUMNS
from lurelens.queries.site import LOG_TABLE, Site
from lurelens.sources.scratch import scratch_path
from lurelens.streaming.ingest import CaptureStream, RequestStream
from lurelens.streaming.rate_limits import BreachStream
from lurelens.streaming.scoring import ScoringStream, TicketStream
from lurelens.streaming.sources import stream_gateway_events, stream_log_lines
from lurelens.streaming.windows import WindowStream


def _read_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_log_lines(spark, Site(spark, data_dir).path(LOG_TABLE))


def stream_ingest_access_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of log chunks and return the resulting requests table."""
    job = RequestStream(spark, scratch_path(spark))
    job.catch_up(_read_log_stream(spark, data_dir))
    return job.requests()


def stream_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate the log stream into five-minute client windows."""
    job = WindowStream(spark, scratch_path(spark))
    job.catch_up(_read_log_stream(spark, data_dir))
    return job.windows(with_lists=True).drop("paths", "uas")


def stream_rate_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rate-limit alerts raised from the log stream."""
    job = BreachStream(spark, scratch_path(spark))
    job.catch_up(_read_log_stream(spark, data_dir))
    return job.alerts()


def stream_score_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the log stream with the saved model and return the stored predictions."""
    site = Site(spark, data_dir)
    job = ScoringStream(
        spark, scratch_path(spark), site.model_store.load(), site.cluster_map, LOG_TABLE
    )
    job.catch_up(_read_log_stream(spark, data_dir))
    return job.results.predictions().select(*PREDICTION_COLUMNS)


def stream_logs_to_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score, roll up and triage the log stream, then return each cluster's active ticket."""
    site = Site(spark, data_dir)
    job = TicketStream(
        spark, scratch_path(spark), site.desk, site.table("tracker_tickets"), LOG_TABLE
    )
    job.catch_up(_read_log_stream(spark, data_dir))
    return job.tickets()


def stream_capture_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated login attempts captured from the gateway event stream."""
    job = CaptureStream(spark, scratch_path(spark), get_password_salt(spark))
    job.catch_up(
        stream_gateway_events(spark, Site(spark, data_dir).path("gateway_events"))
    )
    return job.captures().select(*CAPTURE_COLUMNS)
