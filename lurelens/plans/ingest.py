"""Load raw logs and gateway events into typed tables."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from lurelens.functions.periods import Period
from lurelens.operators.captures import CAPTURE_SCHEMA, build_capture_records
from lurelens.operators.requests import parse_csv_rows, parse_log_lines
from lurelens.sources import filesystem
from lurelens.sources.gateway import read_gateway_events
from lurelens.sources.logs import read_csv_rows, read_log_lines
from lurelens.sources.revisions import RevisionTable
from lurelens.sources.tables import Paths, write_table


def read_requests(spark: SparkSession, logs: Paths) -> DataFrame:
    return parse_log_lines(read_log_lines(spark, logs))


def read_csv_requests(
    spark: SparkSession, logs: Paths, header: bool = False
) -> DataFrame:
    return parse_csv_rows(read_csv_rows(spark, logs, header))


def ingest_access_logs(spark: SparkSession, logs: Paths, output_path: str) -> DataFrame:
    """Parse access logs into a new table of requests."""
    return write_table(read_requests(spark, logs), output_path)


def ingest_csv_logs(
    spark: SparkSession, logs: Paths, output_path: str, header: bool = False
) -> DataFrame:
    """Parse the CSV export of access logs into a new table of requests."""
    return write_table(read_csv_requests(spark, logs, header), output_path)


class CaptureStore:
    """A store of captured login attempts, deduplicated by event id.

    If no ``salt`` is given, a random one is persisted next to the table so that digests stay comparable across runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        salt: str | None = None,
        keep_passwords: bool = False,
    ):
        self.table = RevisionTable(spark, f"{root}/captures", CAPTURE_SCHEMA, time="ts")
        self._keep_passwords = keep_passwords
        if salt is None and not filesystem.exists(spark, f"{root}/salt"):
            filesystem.publish_text(spark, f"{root}/salt", secrets.token_hex(16))
        self._salt = (
            filesystem.read_text(spark, f"{root}/salt") if salt is None else salt
        )

    def add(self, events: DataFrame, token: str = "") -> None:
        """Append the events that are not already stored.

        Redelivered events keep their original timestamp, so deduplication only scans the batch's time range.
        """
        records = build_capture_records(events, self._salt, self._keep_passwords)
        if filesystem.exists(self.table.spark, self.table.root):
            records = records.join(
                self.table.read(Period.of(events, "received_at")),
                "event_id",
                "left_anti",
            )
        self.table.write(records, token)


def capture_login_attempts(
    spark: SparkSession,
    event_paths: Paths,
    output_path: str,
    salt: str | None = None,
    keep_passwords: bool = False,
) -> DataFrame:
    """Add gateway events to the stored login attempts."""
    store = CaptureStore(spark, output_path, salt, keep_passwords)
    store.add(read_gateway_events(spark, event_paths))
    return store.table.read()
