"""Append-only partitioned result tables, so a failed write never destroys existing files.

Each write is partitioned by time and revision, and is committed once its marker file exists. Failed writes are
therefore invisible and replayed writes are skipped. Only the requested partitions are listed, so the cost of a write
or of reading a period does not grow with the table's history::

    <root>/period=2026-02-05T10/revision=<write timestamp>~<token>/part-*
    <root>/_commits/<token>/<write timestamp>

A table supports one writer at a time, whose clock must not move backwards between writes.
"""

from __future__ import annotations

import json
import time
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lurelens.functions.periods import Period
from lurelens.functions.time import DAY_SECONDS, HOUR_SECONDS, utc_day, utc_hour
from lurelens.operators.lookup import look_up
from lurelens.operators.relational import coalesce_if_tiny
from lurelens.sources import filesystem
from lurelens.sources.tables import empty_table


class Revision(NamedTuple):
    """Identifies a write by its start time in nanoseconds and the idempotency token used to detect replays."""

    instant: str
    token: str

    @classmethod
    def new(cls, token: str = "") -> Revision:
        return cls(str(time.time_ns()), token)

    @classmethod
    def under(cls, spark: SparkSession, root: str, token: str) -> Revision | None:
        """Return the committed revision for ``token``, or ``None`` if the token is empty or has no commit."""
        instants = (
            filesystem.list_names(spark, f"{root}/_commits/{token}") if token else []
        )
        return cls(instants[0], token) if instants else None

    def writer(self, df: DataFrame, partition_column: str) -> DataFrameWriter:
        """Return an append-mode writer partitioned by ``partition_column`` and this revision."""
        writer = df.withColumn("revision", F.lit("~".join(self))).write.partitionBy(
            partition_column, "revision"
        )
        return writer.mode("append").option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )

    def folder(self, root: str, partition: str) -> str:
        return f"{root}/{partition}/revision={'~'.join(self)}"

    def marker(self, root: str) -> str:
        return f"{root}/_commits/{self.token}/{self.instant}"


def list_committed_revisions(
    spark: SparkSession, root: str, partitions: Sequence[str]
) -> dict[Revision, list[str]]:
    """Map each committed revision in ``partitions`` to the subset of them it wrote to, oldest revision first."""
    by_revision = defaultdict(list)
    for partition, name in filesystem.list_subfolders(spark, root, partitions):
        if name.startswith("revision="):
            by_revision[Revision(*name.removeprefix("revision=").split("~"))].append(
                partition
            )
    return {
        rev: by_revision[rev]
        for rev in sorted(by_revision)
        if filesystem.exists(spark, rev.marker(root))
    }


def _get_partition_names(period: Period, by_hour: bool) -> list[str]:
    start_times = np.array(
        period.starts(HOUR_SECONDS if by_hour else DAY_SECONDS), "datetime64[s]"
    )
    return [
        f"period={name}"
        for name in np.datetime_as_string(start_times, "h" if by_hour else "D")
    ]


class WriteResult(NamedTuple):
    """A committed write, with the period and partitions it affects."""

    table: RevisionTable
    revision: Revision
    period: Period
    partitions: Sequence[str]

    def rows(self) -> DataFrame:
        return self.table.rows_of({self.revision: self.partitions})

    def earlier(self) -> dict[Revision, list[str]]:
        """Return the earlier revisions that may contain rows in the same period."""
        return {
            rev: partitions
            for rev, partitions in self.table.revisions(self.period).items()
            if rev < self.revision
        }


@dataclass(frozen=True)
class RevisionTable:
    """A versioned table with a fixed schema.

    ``key`` sets the write semantics: column names upsert (replacing all older rows with the same key), ``None``
    appends, and ``()`` overwrites the whole table. Rows are partitioned by the UTC day of the ``time`` column, which
    must be determined by the key if there is one, or by write date if ``time`` is unset. Streams switch to hourly
    partitions after ingesting their backlog.
    """

    spark: SparkSession
    root: str
    schema: str
    key: tuple[str, ...] | None = None
    time: str | None = None
    format: str = "parquet"

    def write(
        self, df: DataFrame, token: str = "", is_backlog: bool = False
    ) -> WriteResult | None:
        """Commit a new revision, or return the one already committed with the same non-empty idempotency ``token``.

        Tables with a ``time`` column do not commit empty revisions and return ``None`` instead. ``is_backlog`` forces
        daily partitions for input spanning many hours, since every task writes a file to each partition.
        """
        if revision := Revision.under(self.spark, self.root, token):
            slots, partitions = json.loads(
                filesystem.read_text(self.spark, revision.marker(self.root))
            )
            return WriteResult(self, revision, Period(slots), partitions)

        revision = Revision.new(token)
        fields = StructType.fromDDL(self.schema).fields
        df = df.selectExpr(
            *[
                f"CAST({field.name} AS {field.dataType.simpleString()})"
                for field in fields
            ]
        )
        if self.time:
            by_hour = (
                bool(token)
                and not is_backlog
                and filesystem.exists(self.spark, f"{self.root}/_commits")
            )
            observation = Observation()
            partition_expr = utc_hour(self.time) if by_hour else utc_day(self.time)
            df = df.observe(
                observation, F.collect_set(Period.slot(self.time)).alias("slots")
            )
            revision.writer(df.withColumn("period", partition_expr), "period").save(
                self.root, self.format
            )
            slots = observation.get["slots"]
            partitions = _get_partition_names(Period(slots), by_hour)
        else:
            slots = []
            partitions = [
                time.strftime(
                    "period=%Y-%m-%d", time.gmtime(int(revision.instant) // 10**9)
                )
            ]
            df.write.save(revision.folder(self.root, *partitions), self.format)
        if not partitions:
            return None
        filesystem.publish_text(
            self.spark, revision.marker(self.root), json.dumps([slots, partitions])
        )
        return WriteResult(self, revision, Period(slots), partitions)

    def revisions(self, period: Period | None = None) -> dict[Revision, list[str]]:
        """List committed revisions in the partitions covering ``period``, or in all partitions by default."""
        partitions = (
            ["period=*"]
            if period is None
            else [
                *_get_partition_names(period, False),
                *_get_partition_names(period, True),
            ]
        )
        return list_committed_revisions(self.spark, self.root, partitions)

    def newest(self) -> dict[Revision, list[str]]:
        """Return the latest committed revision, if any, of a table without a ``time`` column."""
        for partition in reversed(filesystem.list_names(self.spark, self.root)):
            if revisions := list_committed_revisions(
                self.spark, self.root, [partition]
            ):
                return dict([revisions.popitem()])
        return {}

    def read(self, period: Period | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtered to ``period``."""
        return self.rows_of(
            self.newest() if self.key == () else self.revisions(period), period
        )

    def folders(self, revisions: Mapping[Revision, Sequence[str]]) -> list[str]:
        return [
            rev.folder(self.root, partition)
            for rev, partitions in revisions.items()
            for partition in partitions
        ]

    def rows_of(
        self, revisions: Mapping[Revision, Sequence[str]], period: Period | None = None
    ) -> DataFrame:
        """Read the given revisions within ``period``, keeping only the rows from each key's latest revision."""
        if not revisions:
            return empty_table(self.spark, self.schema)
        reader = self.spark.read.schema(
            f"{self.schema}, period string, revision string"
        ).option("basePath", self.root)
        df = coalesce_if_tiny(reader.load(self.folders(revisions), self.format))
        if period is not None:
            df = df.filter(period.holds(self.time))
        if self.key and len(revisions) > 1:
            latest_revisions = df.groupBy(*self.key).agg(
                F.max("revision").alias("revision")
            )
            df = look_up(
                df, latest_revisions, [*self.key, "revision"], "left_semi"
            ).select(*df.columns)
        return df.drop("period", "revision")
