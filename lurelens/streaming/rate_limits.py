"""Rate-limit alerts from the live log stream."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lurelens.operators.rate_limits import (
    DEFAULT_LIMITS,
    ESCALATION_STREAK,
    RateLimit,
    find_breaching_windows,
    compute_request_rates,
    with_streaks,
)
from lurelens.sources.revisions import RevisionTable
from lurelens.streaming.service import LogJob

_ALERT_KEY = ("width_seconds", "client_ip", "window_start")
_RATE_SCHEMA = "client_ip string, window_start timestamp, requests bigint"


class BreachStream(LogJob):
    """Maintains one alert per client and window that breaches a rate limit. Stores only counts, never raw requests."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        limits: Sequence[RateLimit] = DEFAULT_LIMITS,
    ):
        super().__init__(spark, root)
        self._limits = limits
        self._rates = RevisionTable(
            spark, f"{root}/rates", _RATE_SCHEMA, time="window_start"
        )
        schema = f"width_seconds int, {_RATE_SCHEMA}, escalate boolean"
        self._alerts = RevisionTable(
            spark, f"{root}/alerts", schema, _ALERT_KEY, "window_start"
        )

    def add_requests(self, requests: DataFrame, token: str) -> None:
        """Append request counts and upsert alerts.

        Late data can complete a streak of breaches, so the windows following the batch are also re-evaluated.
        """
        commit = self._rates.write(compute_request_rates(requests, self._limits), token)
        if commit is None:
            return
        max_window_seconds = max(limit.seconds for limit in self._limits)
        batch_period = commit.period
        affected_period = batch_period.widened(
            max_window_seconds, ESCALATION_STREAK * max_window_seconds
        )
        scan_period = affected_period.widened(
            ESCALATION_STREAK * max_window_seconds, max_window_seconds
        )
        clients = commit.rows().select("client_ip").distinct()
        breaches = find_breaching_windows(
            self._rates.read(scan_period).join(clients, "client_ip", "left_semi"),
            self._limits,
        )
        recomputed = with_streaks(breaches).filter(
            affected_period.holds("window_start")
        )
        existing = self._alerts.read(affected_period)
        self._alerts.write(
            recomputed.join(existing, existing.columns, "left_anti"), token
        )

    def alerts(self) -> DataFrame:
        return self._alerts.read()
