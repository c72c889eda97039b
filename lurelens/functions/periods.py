"""Sparse event-time ranges covered by a set of rows, so one outlier timestamp does not inflate the covered range."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOT_SECONDS = 300

_MAX_RANGES = 100


class Period(frozenset[int]):
    """A set of five-minute slots, numbered from the epoch."""

    @staticmethod
    def slot(time_col: Column | str) -> Column:
        return F.floor(F.unix_seconds(time_col) / SLOT_SECONDS)

    @classmethod
    def of(cls, df: DataFrame, time_col: str) -> Period:
        return cls(df.agg(F.collect_set(cls.slot(time_col))).first()[0])

    @classmethod
    def between(cls, first_second: int, last_second: int) -> Period:
        return cls(range(first_second // SLOT_SECONDS, last_second // SLOT_SECONDS + 1))

    def starts(self, seconds: int) -> list[int]:
        """Return the start, in epoch seconds, of each epoch-aligned window of this width that overlaps the period."""
        return sorted({slot * SLOT_SECONDS // seconds * seconds for slot in self})

    def rounded(self, seconds: int) -> Period:
        """Expand the period to fully cover every window of this width that it overlaps."""
        return Period(
            slot
            for start in self.starts(seconds)
            for slot in self.between(start, start + seconds - 1)
        )

    def widened(self, seconds_before: int, seconds_after: int) -> Period:
        offsets = self.between(-seconds_before, SLOT_SECONDS - 1 + seconds_after)
        return Period(slot + offset for slot in self for offset in offsets)

    def holds(self, time_col: str) -> Column:
        """Build a timestamp filter. Its range predicates skip the longest gaps and are pushed down to Parquet scans."""
        slots = sorted(self)
        gaps = sorted(
            (gap for gap in pairwise(slots) if gap[1] - gap[0] > 1),
            key=lambda gap: gap[0] - gap[1],
        )
        ends = sorted(
            [
                *slots[:1],
                *(end for gap in gaps[: _MAX_RANGES - 1] for end in gap),
                *slots[-1:],
            ]
        )
        bounds = (
            (first * SLOT_SECONDS, (last + 1) * SLOT_SECONDS)
            for first, last in zip(ends[::2], ends[1::2])
        )
        ranges = (
            f"{time_col} >= timestamp_seconds({low}) AND {time_col} < timestamp_seconds({high})"
            for low, high in bounds
        )
        in_range = F.expr(" OR ".join(ranges) or "false")
        if len(gaps) < _MAX_RANGES:
            return in_range
        return in_range & F.expr(
            f"floor(unix_seconds({time_col}) / {SLOT_SECONDS}) IN ({', '.join(map(str, slots))})"
        )
