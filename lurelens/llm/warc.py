"""Read and write WARC 1.1 records (ISO 28500) as rows, and deduplicate their payloads.

A row has a string column for each header in ``HEADERS``, null if the header is absent. The content block is split into
two binary columns: the HTTP response ``head``, which may be empty, and the ``payload``.
"""

from __future__ import annotations

import re
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lurelens.llm.archive_files import (
    MAX_LINE_BYTES,
    read_archives,
    read_block,
    format_sha1_digest,
    write_archives,
)
from lurelens.operators.lookup import look_up
from lurelens.sources.scratch import materialize
from lurelens.sources.tables import Paths

# Maps record columns to header names. The last four preserve metadata that only ARC files provide.
HEADERS = {
    "warc_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "ip_address": "WARC-IP-Address",
    "warcinfo_id": "WARC-Warcinfo-ID",
    "profile": "WARC-Profile",
    "refers_to": "WARC-Refers-To",
    "refers_to_uri": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "truncated": "WARC-Truncated",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
    "arc_date": "ARC-Date",
    "arc_result_code": "ARC-Result-Code",
    "arc_checksum": "ARC-Checksum",
    "arc_location": "ARC-Location",
}
RECORD_COLUMNS = [*HEADERS, "head", "payload"]

SAME_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_VERSION_LINE = re.compile(rb"WARC/[0-9]+\.[0-9]+\r?\n")
_HEADER = re.compile(r"^([^\s:]+):(.*(?:\n[ \t].*)*)", re.MULTILINE)
_SHA1_LABEL = re.compile("sha1:[A-Z2-7]{32}")
_LENGTH = re.compile("[0-9]{1,18}")


def _read_record(line: bytes, stream: BinaryIO) -> dict | None:
    if not _VERSION_LINE.fullmatch(line):
        return None
    lines = bytearray()
    while (
        len(lines) < MAX_LINE_BYTES
        and (line := stream.readline(MAX_LINE_BYTES)).strip()
    ):
        lines += line
    headers = {
        name.lower(): " ".join(value.split())
        for name, value in _HEADER.findall(lines.decode(errors="replace"))
    }
    length = _LENGTH.fullmatch(headers.get("content-length", ""))
    block = read_block(
        stream,
        int(length[0]) if length else 0,
        "application/http" in headers.get("content-type", ""),
    )
    digest = _SHA1_LABEL.fullmatch(headers.get("warc-block-digest", ""))
    digest_ok = digest is None or digest[0] == format_sha1_digest(
        block["head"], block["payload"]
    )
    fields = {column: headers.get(name.lower()) for column, name in HEADERS.items()}
    return (
        fields
        | block
        | {"intact": length is not None and digest_ok and not block["cut"]}
    )


def read_warc(spark: SparkSession, paths: Paths, as_index: bool = False) -> DataFrame:
    """Read records from plain or gzipped WARC files, adding ``file``, ``record_no`` and ``payload_bytes``.

    A record is ``intact`` if its block matches the declared length and, when given in base32, the declared SHA-1.
    Bytes outside any record become the payload of a row with null headers. For ``as_index`` see ``read_archives``.
    """
    schema = ", ".join([*(f"{column} string" for column in HEADERS), "intact boolean"])
    records = read_archives(spark, paths, lambda: _read_record, schema, as_index)
    return records.drop("cut", "unreadable").fillna({"intact": False})


def _encode(header: str, head: bytes, payload: bytes) -> bytes:
    computed = f"WARC-Block-Digest: {format_sha1_digest(head, payload)}\r\nContent-Length: {len(head) + len(payload)}"
    return b"".join(
        [f"{header}\r\n{computed}\r\n\r\n".encode(), head, payload, b"\r\n\r\n"]
    )


def write_warc(records: DataFrame, output_dir: str) -> None:
    """Write the records in partition order to a new directory of ``.warc.gz`` files.

    Each block's length and digest are computed on write. A null head or payload is written as empty, line breaks in
    headers are replaced with spaces, and extra columns are ignored.
    """
    lines = (
        F.concat(F.lit(f"{name}: "), F.regexp_replace(column, "[\r\n]", " "))
        for column, name in HEADERS.items()
    )
    block_columns = (
        F.coalesce(column, F.lit(b"")).alias(column) for column in ("head", "payload")
    )
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines).alias("header")
    write_archives(
        records.select(header, *block_columns), _encode, output_dir, ".warc.gz"
    )


def deduplicate_as_revisits(
    records: DataFrame,
    precedence: Column | str = "date",
    min_bytes: int = 1,
    index: DataFrame | None = None,
) -> DataFrame:
    """Replace responses that have duplicate payloads with revisit records that refer to the original.

    Among untruncated responses with identical payloads of at least ``min_bytes``, the one with the lowest
    ``precedence`` is the original (nulls first, ties broken by lowest ``record_id``). Payloads are compared by SHA-256
    because pages with SHA-1 collisions exist. A revisit keeps its HTTP head. Duplicate input rows get the same result,
    and extra columns are dropped.

    ``records`` is scanned twice unless ``index`` provides the same records read with ``as_index``.
    """
    index_columns = {
        "payload_bytes": F.octet_length("payload"),
        "payload_sha256": F.unhex(F.sha2("payload", 256)),
    }
    index = (records.withColumns(index_columns) if index is None else index).filter(
        "record_id IS NOT NULL"
    )
    eligible = index.filter(
        f"warc_type = 'response' AND truncated IS NULL AND payload_bytes >= {min_bytes}"
    )
    capture = F.struct(
        F.struct(precedence).alias("rank"), "record_id", "target_uri", "date"
    )
    captures = materialize(eligible.select("payload_sha256", capture.alias("capture")))
    originals = captures.groupBy("payload_sha256").agg(
        F.min("capture").alias("original"), F.count("*").alias("copies")
    )
    duplicates = look_up(captures, originals.filter("copies > 1"), "payload_sha256")
    duplicates = (
        duplicates.select("capture.record_id", "original")
        .filter("record_id != original.record_id")
        .distinct()
    )

    revisit_values = {
        "warc_type": F.lit("revisit"),
        "profile": F.lit(SAME_PAYLOAD_PROFILE),
        "refers_to": F.col("original.record_id"),
        "refers_to_uri": F.col("original.target_uri"),
        "refers_to_date": F.col("original.date"),
        "truncated": F.lit("length"),
        "payload": F.lit(b""),
    }
    joined = look_up(records.select(*RECORD_COLUMNS), duplicates, "record_id", "left")
    is_dup = F.isnotnull("original")
    updates = {
        name: F.when(is_dup, value).otherwise(F.col(name))
        for name, value in revisit_values.items()
    }
    return joined.withColumns(updates).select(*RECORD_COLUMNS)


def with_originals(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the referenced record, or null if there is no match."""
    referenced = look_up(
        records,
        records.selectExpr("refers_to AS record_id").distinct(),
        "record_id",
        "left_semi",
    )
    lookup = referenced.groupBy(F.col("record_id").alias("refers_to")).agg(
        F.min(F.struct(*columns)).alias("original")
    )
    return look_up(records.drop("original"), lookup, "refers_to", "left")
