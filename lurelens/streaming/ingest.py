"""Append incoming requests and login attempts to their tables exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lurelens.operators.relational import repartition_if_small
from lurelens.operators.requests import REQUEST_FIELDS
from lurelens.plans.ingest import CaptureStore
from lurelens.sources.revisions import RevisionTable
from lurelens.streaming.service import LogJob, StandingJob, batch_token


class RequestStream(LogJob):
    """Appends all incoming requests to a table."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        schema = f"line_id bigint, log_name string, {REQUEST_FIELDS}"
        self._table = RevisionTable(spark, f"{root}/requests", schema, time="ts")

    def add_requests(self, requests: DataFrame, token: str) -> None:
        self._table.write(requests, token)

    def requests(self) -> DataFrame:
        return self._table.read()


class CaptureStream(StandingJob):
    """Ingests login attempts from ``stream_gateway_events``, dropping duplicate events however late they arrive."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        salt: str | None = None,
        keep_passwords: bool = False,
    ):
        super().__init__(spark, root)
        self._store = CaptureStore(spark, root, salt, keep_passwords)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._store.add(repartition_if_small(batch, "event_id"), batch_token(batch_id))

    def captures(self) -> DataFrame:
        return self._store.table.read()
