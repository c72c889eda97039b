"""Read and write web archive files made up of length-prefixed records.

These files are not splittable: a payload may itself contain a record, so record boundaries cannot be detected from an
arbitrary offset. The unit of work is therefore a file, as it is for crawlers, which rotate files at a fixed size. Small
files are loaded whole through Spark's ``binaryFile`` source. Larger files are streamed on the executors, so a task
holds a bounded batch of records in memory regardless of file size.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lurelens.limits import Limit
from lurelens.sources import filesystem
from lurelens.sources.tables import Paths, as_list

# Takes a line and the remaining stream. Returns the fields and block of the record starting at that line, or None.
RecordReader = Callable[[bytes, BinaryIO], dict | None]

# Maximum on-disk size of a file that is loaded as a single row.
WHOLE_FILE_BYTES = Limit("spark.lurelens.wholeFileBytes", 64 << 20)

MAX_LINE_BYTES = 1 << 20

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_INFLATE_CHUNK_SIZE = 1 << 14
_DEFLATE_CHUNK_SIZE = 256
_BATCH_BYTES = 4 << 20

_STATUS_LINE = re.compile(rb"HTTP/[0-9.]+ +[0-9]{3}")
_HEADER_END = re.compile(rb"\n\r?\n|\Z")


class _GzipMemberReader(io.RawIOBase):
    """Decompress consecutive gzip members. Stops at the first corrupt member, whose start offset is ``intact``."""

    def __init__(self, raw_stream: BinaryIO, start: int) -> None:
        self._stored = raw_stream
        self._unread = b""
        self._member = zlib.decompressobj(_GZIP_WBITS)
        self._position = self.intact = raw_stream.seek(start)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while (
            not data
            and self._member
            and (chunk := self._unread or self._stored.read(_INFLATE_CHUNK_SIZE))
        ):
            try:
                data = self._member.decompress(chunk, len(buffer))
            except zlib.error:
                self._member = None
                break
            self._unread = (
                self._member.unused_data
                if self._member.eof
                else self._member.unconsumed_tail
            )
            self._position += len(chunk) - len(self._unread)
            if self._member.eof:
                self.intact, self._member = self._position, zlib.decompressobj(
                    _GZIP_WBITS
                )
        buffer[: len(data)] = data
        return len(data)


def format_sha1_digest(*parts: bytes) -> str:
    """Return the SHA-1 digest of ``parts`` in web archive format: ``sha1:`` followed by 32 Base32 characters."""
    digest = hashlib.sha1()
    for part in parts:
        digest.update(part)
    return f"sha1:{base64.b32encode(digest.digest()).decode()}"


def read_block(stream: BinaryIO, declared_length: int, is_http: bool) -> dict:
    """Read a content block and split it into HTTP response ``head`` and ``payload``. ``cut`` flags truncation."""
    block = bytearray()
    while chunk := stream.read(min(declared_length - len(block), _BATCH_BYTES)):
        block += chunk
    payload_start = (
        _HEADER_END.search(block).end() if is_http and _STATUS_LINE.match(block) else 0
    )
    return {
        "head": block[:payload_start],
        "payload": memoryview(block)[payload_start:],
        "cut": len(block) < declared_length,
    }


def _make_unreadable_record(data: bytes) -> dict:
    return {"head": b"", "payload": bytes(data), "cut": False, "unreadable": True}


def _iter_uncompressed_records(
    stream: BinaryIO, read_record: RecordReader
) -> Iterator[dict]:
    unparsed = bytearray()
    while line := stream.readline(MAX_LINE_BYTES):
        record = read_record(line, stream)
        if record is None and (unparsed or line.strip()):
            unparsed += line
        if unparsed and (record or len(unparsed) > _BATCH_BYTES):
            yield _make_unreadable_record(unparsed)
            unparsed.clear()
        if record:
            yield record | {"unreadable": False}
    if unparsed:
        yield _make_unreadable_record(unparsed)


def _find_next_gzip_member(raw_stream: BinaryIO, offset: int) -> int | None:
    """Return the position of the first gzip magic number at or after ``offset``, which may start a member."""
    raw_stream.seek(offset)
    buffer = b""
    while chunk := raw_stream.read(_INFLATE_CHUNK_SIZE):
        buffer = buffer[1 - len(_GZIP_MAGIC) :] + chunk
        offset = offset + len(chunk)
        if (magic_idx := buffer.find(_GZIP_MAGIC)) >= 0:
            return offset - len(buffer) + magic_idx
    return None


def iter_records(raw_stream: BinaryIO, read_record: RecordReader) -> Iterator[dict]:
    """Yield records from a plain or gzipped file. Malformed data is yielded as ``unreadable`` and parsing continues."""
    file_size = raw_stream.seek(0, io.SEEK_END)
    start = raw_stream.seek(0)
    if raw_stream.read(len(_GZIP_MAGIC)) != _GZIP_MAGIC:
        raw_stream.seek(0)
        yield from _iter_uncompressed_records(raw_stream, read_record)
        return
    while start < file_size:
        gzip_reader = _GzipMemberReader(raw_stream, start)
        yield from _iter_uncompressed_records(
            io.BufferedReader(gzip_reader, 1 << 16), read_record
        )
        start = (
            _find_next_gzip_member(raw_stream, min(gzip_reader.intact + 1, file_size))
            or file_size
        )
        for corrupt_offset in range(
            raw_stream.seek(gzip_reader.intact), start, _BATCH_BYTES
        ):
            yield _make_unreadable_record(
                raw_stream.read(min(start - corrupt_offset, _BATCH_BYTES))
            )


def _list_files(spark: SparkSession, paths: Paths) -> DataFrame:
    """Return each file's ``path`` with either its ``content`` (small files) or a ``uri`` to stream (large files)."""
    files = spark.read.format("binaryFile").load(as_list(paths))
    is_small = F.col("length") <= WHOLE_FILE_BYTES.of(files)
    small_files = files.where(is_small).selectExpr(
        "path", "content", "string(NULL) AS uri"
    )
    large_files = files.where(~is_small).selectExpr(
        "path", "binary(NULL)", "_metadata.file_path"
    )
    return small_files.union(large_files) if large_files.count() else small_files


def _opened(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, BinaryIO]]:
    for batch in batches:
        for path, content, uri in zip(
            batch["path"].to_pylist(), batch["content"], batch["uri"].to_pylist()
        ):
            source = (
                filesystem.open_in_task(uri)
                if uri
                else pa.BufferReader(content.as_buffer())
            )
            with io.BufferedReader(
                source, _BATCH_BYTES if uri else 1 << 16
            ) as raw_stream:
                yield path, raw_stream


def read_archives(
    spark: SparkSession,
    paths: Paths,
    reader_factory: Callable[[], RecordReader],
    fields_ddl: str,
    as_index: bool,
) -> DataFrame:
    """Read archives into one row per record: ``file``, 0-based ``record_no``, the ``fields_ddl`` columns and the block.

    Bytes outside any record become the payload of a row flagged ``unreadable``. With ``as_index``, rows have
    ``payload_sha256`` instead of ``payload``, which avoids transferring payloads to the JVM.
    """
    block_ddl = f"head binary, {'payload_sha256' if as_index else 'payload'} binary, payload_bytes bigint"
    schema = f"file string, record_no bigint, {fields_ddl}, {block_ddl}, cut boolean, unreadable boolean"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for path, raw_stream in _opened(batches):
            for record_no, row in enumerate(iter_records(raw_stream, reader_factory())):
                row.update(
                    file=path, record_no=record_no, payload_bytes=len(row["payload"])
                )
                if as_index:
                    row["payload_sha256"] = hashlib.sha256(row.pop("payload")).digest()
                rows.append(row)
                if (
                    batch_bytes := batch_bytes
                    + len(row["head"])
                    + len(row.get("payload", b""))
                    + 1024
                ) > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return _list_files(spark, paths).mapInArrow(parse_files, schema)


def write_archives(
    records: DataFrame,
    encode: Callable[..., bytes],
    folder: str,
    suffix: str,
    level: int = 4,
) -> None:
    """Write one file per partition to a new folder. Each row is serialized by ``encode`` and stored as a gzip member.

    Spark's text writer accepts arbitrary bytes but appends a line separator to each row. A gzip member ends with the
    most significant byte of its uncompressed size, usually zero, so that byte is stripped and NUL is used as the
    separator. For members of 16 MB or more, an empty member is appended to supply the trailing zero.
    """

    def compress_row(*values: object) -> bytes:
        member = zlib.compress(encode(*values), level, _GZIP_WBITS)
        return (
            member + zlib.compress(b"", level, _GZIP_WBITS) if member[-1] else member
        )[:-1]

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _DEFLATE_CHUNK_SIZE):
                columns = batch.slice(offset, _DEFLATE_CHUNK_SIZE).to_pydict().values()
                yield pa.record_batch({"member": list(map(compress_row, *columns))})

    members = records.mapInArrow(compress_batches, "member binary").selectExpr(
        "string(member)"
    )
    members.write.text(folder, compression="none", lineSep="\0")
    for name in filesystem.list_names(records.sparkSession, folder):
        filesystem.rename(
            records.sparkSession,
            f"{folder}/{name}",
            f"{folder}/{name.removesuffix('.txt')}{suffix}",
        )
