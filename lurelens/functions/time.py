"""Timestamp expressions. All use UTC, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOG_TIME_FORMAT = "d/MMM/yyyy:HH:mm:ss Z"
HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400

# Years 1 to 9999 in epoch seconds. The timestamp parser also accepts year 0.
_VALID_EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)


def parse_log_time(text: Column) -> Column:
    """Read a time such as ``05/Feb/2026:10:04:59 +0100``; null if it is malformed or does not exist."""
    # Check the field widths, because the parser also accepts longer day and year fields.
    day_end = F.instr(text, "/")
    has_valid_widths = (day_end <= len("05/")) & (
        F.instr(text, ":") - day_end == len("Feb/2026:")
    )
    return F.when(has_valid_widths, F.try_to_timestamp(text, F.lit(LOG_TIME_FORMAT)))


def is_valid_timestamp(ts: Column | str) -> Column:
    """Check that a timestamp is non-null and within the years 1 to 9999."""
    return F.coalesce(F.unix_seconds(ts).between(*_VALID_EPOCH_RANGE), F.lit(False))


def floor_time(ts: Column | str, seconds: Column | int) -> Column:
    """Round ``ts`` down to the start of its epoch-aligned window of width ``seconds``."""
    epoch_seconds = F.unix_seconds(ts)
    return F.timestamp_seconds(epoch_seconds - F.pmod(epoch_seconds, F.lit(seconds)))


def utc_day(ts: Column | str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / DAY_SECONDS).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Format a timestamp as its UTC date and hour, such as ``2026-02-05T10``."""
    hour = F.floor(F.pmod(F.unix_seconds(ts), F.lit(DAY_SECONDS)) / HOUR_SECONDS)
    return F.concat(
        utc_day(ts).cast("string"), F.lit("T"), F.lpad(hour.cast("string"), 2, "0")
    )


def format_run_id(ts: Column | str) -> Column:
    """Format a timestamp as a run id, such as ``20260202T100500Z``."""
    second_of_day = F.pmod(F.unix_seconds(ts), F.lit(DAY_SECONDS))
    day = F.translate(utc_day(ts).cast("string"), "-", "")
    time_parts = (
        F.floor(second_of_day / HOUR_SECONDS),
        F.floor(second_of_day / 60) % 60,
        second_of_day % 60,
    )
    return F.format_string("%sT%02d%02d%02dZ", day, *time_parts)


def parse_run_id(run_id: Column | str) -> Column:
    """Parse a run id into a timestamp."""
    return F.to_timestamp(run_id, "yyyyMMdd'T'HHmmssX")
