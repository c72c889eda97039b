"""Parsing of access-log lines and HTTP request lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The filename prefix that ``grep`` adds to each line when searching multiple files.
FILE_PREFIX = "/[^:]*:"


def _request_prefix_pattern(excluded: str = "") -> str:
    """Build a regex that captures the method and the target without its query string."""
    return rf"([A-Z]+)\s+(?=\S)((?>[^\s?{excluded}]*))[^\s{excluded}]*\s+HTTP/"


_QUOTED_REQUEST_PREFIX_PATTERN = _request_prefix_pattern(excluded='"')
_LOG_LINE_PATTERN = rf"""(?Usx)
    ^(?:{FILE_PREFIX})?+ \s*
    (\S+) \s+ \S+ \s+ \S+ \s+                       # 1: client
    \[ (?: ([^\]"]+) | [^\]]+ ) \] \s+              # 2: time
    "( (?:{_QUOTED_REQUEST_PREFIX_PATTERN})? [^"]* )" \s+    # 3: request line, 4: method, 5: target
    ([0-9]{{3}}) \s+                                # 6: status
    (?: ([0-9]{{1,18}}) (?!\S) | \S+ )              # 7: size
    (?: \s+ "[^"]*" \s+ "([^"]*)" )?                # 8: user agent
    .* | ^.+"""

# Field name to capture group. Quotes delimit the fields, so the client, the only one that can contain one, is last.
LOG_FIELDS = {
    "time": 2,
    "request": 3,
    "method": 4,
    "target": 5,
    "status": 6,
    "size": 7,
    "agent": 8,
    "client": 1,
}


def parse_log_fields(line: Column) -> Column:
    """Parse a Common or Combined Log Format line into an array of ``LOG_FIELDS`` in a single regex pass.

    Missing or invalid fields are empty strings. If the line has any other format, all fields are empty.
    """
    replacement = '"'.join(f"${group}" for group in LOG_FIELDS.values())
    return F.split(
        F.regexp_replace(line, _LOG_LINE_PATTERN, replacement), '"', len(LOG_FIELDS)
    )


def is_blank_line(line: Column) -> Column:
    return line.isNull() | line.rlike(rf"(?U)^(?:{FILE_PREFIX})?+\s*\z")


def split_request(request_line: Column) -> tuple[Column, Column]:
    """Extract the method and the target without its query string. Both are empty if the line is not HTTP."""
    pattern = f"(?U)^{_request_prefix_pattern()}"
    return F.regexp_extract(request_line, pattern, 1), F.regexp_extract(
        request_line, pattern, 2
    )


def normalize_endpoint(method: Column, target: Column) -> dict[str, Column]:
    """Return ``http_method`` and ``http_path`` (digit runs replaced by 0), or ``UNK`` and ``/`` without a method."""
    is_http = method != ""
    return {
        "http_method": F.when(is_http, method).otherwise("UNK"),
        "http_path": F.when(
            is_http, F.regexp_replace(target, r"\p{Nd}+", "0")
        ).otherwise("/"),
    }
