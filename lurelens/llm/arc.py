"""Convert legacy ARC web archives (Burner and Kahle, 1996) to WARC.

An ARC record is a header line followed by a content block whose length is given by the last header field. The header
fields depend on the version declared in the file's leading ``filedesc`` record. ARC has no record ids, record types or
payload digests, so these are generated deterministically to stay stable across task retries and reruns.
"""

from __future__ import annotations

import re
import string
import uuid
from typing import BinaryIO
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lurelens.llm.archive_files import read_archives, read_block, format_sha1_digest
from lurelens.llm.warc import HEADERS, deduplicate_as_revisits, write_warc
from lurelens.sources.tables import Paths

# Header line patterns for each ARC version. Legacy crawlers left unescaped spaces in URLs and content types.
_LEADING_FIELDS = rb"(?P<url>[A-Za-z][A-Za-z0-9+.-]*:.*?) (?P<ip>\S+) (?P<archive_date>[0-9]{8,18}) (?P<mime_type>.*?) ?"
_V2_FIELDS = rb" (?P<result_code>\S+) (?P<checksum>\S+) (?P<location>\S+) (?P<offset>\S+) (?P<filename>\S+) "
_LENGTH_FIELD = rb"(?<= )(?P<length>[0-9]{1,18})\r?\n"
_HEADER_PATTERNS = {
    1: re.compile(_LEADING_FIELDS + _LENGTH_FIELD),
    2: re.compile(_LEADING_FIELDS + _V2_FIELDS + _LENGTH_FIELD),
}

# Fallback for records with a missing or invalid date.
UNKNOWN_DATE = "1970-01-01T00:00:00Z"


class ArcReader:
    """Record parser for a single ARC file. Files may be concatenated, so each version block resets the version."""

    def __init__(self) -> None:
        self.version, self.version_blocks = 1, 0

    def __call__(self, line: bytes, stream: BinaryIO) -> dict | None:
        is_version_block = line.startswith(b"filedesc:")
        patterns = (
            _HEADER_PATTERNS[version]
            for version in ((2, 1) if is_version_block else (self.version,))
        )
        header = next(
            filter(None, (pattern.fullmatch(line) for pattern in patterns)), None
        )
        if header is None:
            return None
        block = read_block(
            stream,
            int(header["length"]),
            line[:6].lower().startswith((b"http:", b"https:")),
        )
        if is_version_block:
            self.version = 2 if block["payload"][:2] == b"2 " else 1
            self.version_blocks += 1
        fields = {
            name: value.decode("latin-1")
            for name, value in header.groupdict().items()
            if value not in (b"", b"-")
        }
        fields.update(
            url=quote(header["url"], safe=string.punctuation),
            payload_sha1=format_sha1_digest(block["payload"]),
        )
        return (
            fields
            | block
            | {"version": self.version, "version_block": self.version_blocks or None}
        )


def read_arc(spark: SparkSession, paths: Paths, as_index: bool = False) -> DataFrame:
    """Read plain or gzipped ARC v1 or v2 files into one row per record, with header fields as string columns.

    Fields that are ``-`` or not defined for the version are null. Spaces and non-ASCII bytes in ``url`` are
    percent-encoded. ``version_block`` is the 1-based index, per file, of the version block that applies to the record.
    """
    fields_ddl = ", ".join(
        f"{name} string" for name in (*_HEADER_PATTERNS[2].groupindex, "payload_sha1")
    )
    return read_archives(
        spark,
        paths,
        ArcReader,
        f"version int, version_block bigint, {fields_ddl}",
        as_index,
    )


def _record_id(*name_parts: Column | str) -> Column:
    """Build a UUIDv5 from the row's file path and a location within that file. Null if any name part is null."""
    full_name = F.concat("file", F.lit("#"), *name_parts).cast("binary")
    digest = F.sha1(F.concat(F.lit(uuid.NAMESPACE_URL.bytes), full_name))
    variant = F.translate(F.substring(digest, 17, 1), "0123456789abcdef", "89ab" * 4)
    uuid_pattern = "(.{8})(.{4}).(.{3})(.{4})(.{12}).+"
    return F.regexp_replace(
        F.overlay(digest, variant, 17), uuid_pattern, "<urn:uuid:$1-$2-5$3-$4-$5>"
    )


def to_warc_records(arc_records: DataFrame) -> DataFrame:
    """Map each ARC record to its WARC equivalent, leaving the content block unchanged.

    Version blocks become warcinfo records, which subsequent captures reference. HTTP and DNS responses become response
    records, other captures become resource records, and unreadable bytes become metadata records, so no data is lost.
    Blocks shorter than their declared length are flagged as truncated. Dates are UTC; if a date is not a valid
    14-digit timestamp, its raw value is also preserved in ``arc_date``.
    """
    padded_date = F.rpad("archive_date", 14, "0")
    iso_date = F.regexp_replace(
        padded_date, "(....)(..)(..)(..)(..)(..)", "$1-$2-$3T$4:$5:$6Z"
    )
    is_valid_date = iso_date.try_cast("timestamp").isNotNull()
    is_warcinfo = F.col("url").startswith("filedesc:")
    is_http = F.octet_length("head") > 0
    is_capture = ~(F.col("unreadable") | is_warcinfo)
    warcinfo_id = _record_id(F.lit("version-block-"), "version_block")
    warc_type = F.when(F.col("unreadable"), "metadata").when(is_warcinfo, "warcinfo")
    mime_type = F.when(F.col("mime_type").contains("/"), F.col("mime_type")).otherwise(
        "application/octet-stream"
    )
    header_exprs = {
        "warc_type": warc_type.when(
            is_http | F.col("url").startswith("dns:"), "response"
        ).otherwise("resource"),
        "record_id": F.when(is_warcinfo, warcinfo_id).otherwise(
            _record_id("record_no")
        ),
        "date": F.when(is_valid_date, iso_date).otherwise(UNKNOWN_DATE),
        "target_uri": F.when(is_capture, F.col("url")),
        "ip_address": F.when(is_capture & (F.col("ip") != "0.0.0.0"), F.col("ip")),
        "warcinfo_id": F.when(is_capture, warcinfo_id),
        "truncated": F.when(F.col("cut"), "unspecified"),
        "payload_digest": F.when(is_capture, F.col("payload_sha1")),
        "content_type": F.when(is_http, "application/http; msgtype=response").otherwise(
            mime_type
        ),
        "arc_date": F.when(
            ~is_valid_date | (padded_date != F.col("archive_date")),
            F.col("archive_date"),
        ),
        "arc_result_code": F.col("result_code"),
        "arc_checksum": F.col("checksum"),
        "arc_location": F.col("location"),
    }
    header_cols = (
        header_exprs.get(column, F.lit(None).cast("string")).alias(column)
        for column in HEADERS
    )
    return arc_records.select(
        *header_cols,
        arc_records.colRegex("`head|payload|payload_sha256|payload_bytes`"),
    )


def convert_to_warc(
    spark: SparkSession,
    arc_paths: Paths,
    folder: str,
    precedence: Column | str = "date",
    min_bytes: int | None = 1,
) -> None:
    """Convert ARC files to WARC files in a new folder, deduplicating payloads of at least ``min_bytes``.

    See ``deduplicate_as_revisits`` for which capture retains the payload. ``min_bytes=None`` disables deduplication
    and avoids a shuffle. Input files with no records produce an empty archive.
    """
    records = to_warc_records(read_arc(spark, arc_paths))
    if min_bytes is not None:
        index = to_warc_records(read_arc(spark, arc_paths, as_index=True))
        records = deduplicate_as_revisits(records, precedence, min_bytes, index)
    write_warc(records, folder)
