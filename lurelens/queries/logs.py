"""Queries for log ingestion, client window features and rate limits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lurelens.operators import rate_limits, splits, windows
from lurelens.operators.requests import compute_line_statistics, union_requests
from lurelens.operators.windows import WINDOW_KEY
from lurelens.plans import ingest
from lurelens.queries.site import LOG_TABLE, Site
from lurelens.sources.logs import read_log_lines
from lurelens.sources.scratch import materialize, scratch_path


def ingest_access_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the access log and return one request per well-formed line, with a normalised path."""
    return ingest.ingest_access_logs(
        spark, Site(spark, data_dir).path(LOG_TABLE), scratch_path(spark)
    )


def ingest_csv_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV export and return one request per row that has a client, timestamp and status."""
    return ingest.ingest_csv_logs(
        spark, Site(spark, data_dir).path("csv_log"), scratch_path(spark)
    )


def ingest_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return read, dropped and parsed line counts and the time range covered, per log and overall."""
    return compute_line_statistics(
        read_log_lines(spark, Site(spark, data_dir).path(LOG_TABLE))
    )


def union_log_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union requests from the text and CSV logs, tagging each row with its source."""
    site = Site(spark, data_dir)
    return union_requests({"text": site.requests, "csv": site.csv_requests})


def _build_window_features(
    requests: DataFrame, config: windows.WindowConfig
) -> DataFrame:
    return windows.with_texts(windows.build_window_slices(requests, config)).drop(
        *config.lists
    )


def window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counters, error ratios, and ordered paths and user agents per five-minute client window."""
    return _build_window_features(
        Site(spark, data_dir).requests, windows.SCORING_WINDOWS
    )


def status_class_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return status class counts, paths, methods and user agents per one-minute client window in the CSV log."""
    return _build_window_features(
        Site(spark, data_dir).csv_requests, windows.STATUS_CLASS_WINDOWS
    )


def request_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ordered raw request lines and statuses per one-minute client window in the CSV log."""
    return _build_window_features(
        Site(spark, data_dir).csv_requests, windows.RAW_REQUEST_WINDOWS
    )


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the five-minute windows chronologically: the oldest 80% for training and the rest for testing."""
    keys = materialize(
        windows.compute_window_counters(Site(spark, data_dir).requests).select(
            *WINDOW_KEY
        )
    )
    return splits.with_cutoff_time(splits.temporal_split(keys))


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible 70/30 random split of the CSV log's one-minute windows."""
    window_counters = windows.compute_window_counters(
        Site(spark, data_dir).csv_requests, windows.STATUS_CLASS_WINDOWS
    )
    return splits.random_split(
        materialize(window_counters.select(*WINDOW_KEY, "request_count"))
    )


def requests_before_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests each client sent up to each of its rate-limit responses."""
    return rate_limits.count_requests_before_limit(Site(spark, data_dir).requests)


def response_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per endpoint by outcome: rate-limited, blocked, rejected, served or unexpected."""
    return rate_limits.count_response_outcomes(Site(spark, data_dir).requests)


def rate_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clients exceeding 100 requests in 10 seconds or 300 in a minute, with their breach streaks."""
    rates = rate_limits.compute_request_rates(Site(spark, data_dir).requests)
    return rate_limits.with_streaks(rate_limits.find_breaching_windows(rates))


def escalating_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate one-hour blocks after five consecutive breaches and report the requests they would stop."""
    return rate_limits.simulate_escalating_blocks(Site(spark, data_dir).requests)
