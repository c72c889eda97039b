"""All archives in these tests, including the deliberately corrupted ones, are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import tracemalloc
import uuid
import zlib
from pathlib import Path
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lurelens.llm.arc import (
    UNKNOWN_DATE,
    ArcReader,
    to_warc_records,
    convert_to_warc,
    read_arc,
)
from lurelens.llm.archive_files import WHOLE_FILE_BYTES, iter_records
from lurelens.llm.warc import (
    RECORD_COLUMNS,
    SAME_PAYLOAD_PROFILE,
    read_warc,
    with_originals,
    deduplicate_as_revisits,
    write_warc,
)
from lurelens.sources.filesystem import open_in_task
from tests.llm.support import sort_rows
from tests.support import collect_sorted_tuples

HTTP_RESPONSE_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"


def record(
    url: bytes,
    block: bytes,
    version: int = 1,
    date: bytes = b"19961104142103",
    kind: bytes = b"text/html",
):
    v2_fields = (
        b"200 fac069150613fe55599cc7fa88aa089d - 209 old.arc " if version == 2 else b""
    )
    return b"%s 192.0.2.7 %s %s %s%d\n%s\n" % (
        url,
        date,
        kind,
        v2_fields,
        len(block),
        block,
    )


def make_version_block(version: int) -> bytes:
    return record(
        b"filedesc://old.arc",
        b"%d 0 Example\nURL IP-address ...\n" % version,
        version,
        kind=b"text/plain",
    )


def zipped(*records: bytes) -> bytes:
    return b"".join(gzip.compress(rec, 1, mtime=0) for rec in records)


def label(data: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def parse_archive_records(data: bytes) -> list[tuple]:
    records = iter_records(io.BytesIO(data), ArcReader())
    return [
        (rec.get("url"), bytes(rec["head"]) + bytes(rec["payload"]), rec["cut"])
        for rec in records
    ]


def read_and_validate_warc(directory: Path) -> list[dict]:
    """Read WARC records, asserting that each is a separate gzip member with the correct length and digest."""
    records = []
    for file in sorted(directory.glob("*.warc.gz")):
        compressed = file.read_bytes()
        while compressed:
            decompressor = zlib.decompressobj(31)
            if decompressed := decompressor.decompress(compressed):
                header, block = decompressed.split(b"\r\n\r\n", 1)
                version, *lines = header.decode().split("\r\n")
                fields = dict(line.split(": ", 1) for line in lines)
                assert (version, block[-4:], int(fields["Content-Length"])) == (
                    "WARC/1.1",
                    b"\r\n\r\n",
                    len(block) - 4,
                )
                assert fields["WARC-Block-Digest"] == label(block[:-4])
                records.append(fields | {"block": block[:-4]})
            assert decompressor.eof
            compressed = decompressor.unused_data
    return records


def convert_and_read_warc(
    spark, directory: Path, files: dict[str, bytes], **options
) -> list[dict]:
    (directory / "arc").mkdir()
    for name, data in files.items():
        (directory / "arc" / name).write_bytes(data)
    convert_to_warc(spark, str(directory / "arc"), str(directory / "warc"), **options)
    return read_and_validate_warc(directory / "warc")


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.binary()
        | st.sampled_from(
            [record(b"http://quoted/", b"x"), make_version_block(2), b"\n" * 70_000]
        )
    ),
    st.sampled_from([1, 2]),
    st.sampled_from(
        [
            zipped,
            lambda *records: b"".join(records),
            lambda *records: zipped(b"".join(records)),
        ]
    ),
)
def test_declared_lengths_delimit_arbitrary_blocks(blocks, version, store):
    data = store(
        make_version_block(version),
        *(record(b"ftp://a/b", block, version) for block in blocks),
    )
    assert parse_archive_records(data)[1:] == [
        ("ftp://a/b", block, False) for block in blocks
    ]


def test_reader_resumes_after_corruption_and_preserves_corrupt_bytes():
    first, second, third = (
        record(b"ftp://a/%d" % i, Random(i).randbytes(300)) for i in range(3)
    )
    intact = [parse_archive_records(rec)[0] for rec in (first, second, third)]
    assert parse_archive_records(first + b"stray\n\nlines\n" + third) == [
        intact[0],
        (None, b"stray\n\nlines\n", False),
        intact[2],
    ]
    assert parse_archive_records(first + second[:-101]) == [
        intact[0],
        ("ftp://a/1", intact[1][1][:200], True),
    ]
    assert parse_archive_records(
        b"ftp://a/ - 19961104142103 - 999999999999999999\nend"
    ) == [("ftp://a/", b"end", True)]
    corrupted = zipped(second)[:-6] + b"?" * 6
    assert parse_archive_records(zipped(first) + corrupted + zipped(third)) == [
        intact[0],
        (None, corrupted, False),
        intact[2],
    ]
    truncated = parse_archive_records(zipped(first, second)[:-100])
    assert [(url, is_truncated) for url, _, is_truncated in truncated] == [
        ("ftp://a/0", False),
        ("ftp://a/1", True),
        (None, False),
    ]


def test_conversion_sets_types_ids_dates_and_digests_for_both_arc_versions(
    spark, tmp_path
):
    v1_records = [
        record(
            b"http://a/with space/\xe9",
            HTTP_RESPONSE_HEADER + b"page",
            kind=b"text/html; charset=x",
        ),
        record(
            b"dns:a", b"a. 60 IN A 192.0.2.7", date=b"199611041421", kind=b"text/dns"
        ),
        record(
            b"http://a/bare", b"no status line", date=b"19961304142103", kind=b"no-type"
        ),
        record(b"ftp://a/notes", HTTP_RESPONSE_HEADER + b"quoted"),
    ]
    v2_records = [
        record(b"HTTPS://b/", b"HTTP/1.1 404\n\n", 2),
        b"stray\n",
        record(b"http://b/cut", HTTP_RESPONSE_HEADER + b"lost", 2)[:-3],
    ]
    records = convert_and_read_warc(
        spark,
        tmp_path,
        {
            "a.arc": b"".join(
                [make_version_block(1), *v1_records, make_version_block(2), *v2_records]
            )
        },
    )

    def get_header_values(name: str) -> list:
        return [rec.get(name) for rec in records]

    expected_types = "warcinfo response response resource resource warcinfo response metadata response"
    assert get_header_values("WARC-Type") == expected_types.split()
    ids = get_header_values("WARC-Record-ID")
    file_uri = f"file:{tmp_path}/arc/a.arc"
    assert (
        len(set(ids)) == 9
        and ids[1] == f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{file_uri}#1').urn}>"
    )
    assert get_header_values("WARC-Warcinfo-ID") == [
        None,
        *[ids[0]] * 4,
        None,
        ids[5],
        None,
        ids[5],
    ]
    assert get_header_values("WARC-Date")[1:4] == [
        "1996-11-04T14:21:03Z",
        "1996-11-04T14:21:00Z",
        UNKNOWN_DATE,
    ]
    assert get_header_values("ARC-Date")[1:4] == [
        None,
        "199611041421",
        "19961304142103",
    ]
    assert get_header_values("WARC-Target-URI")[:2] == [
        None,
        "http://a/with%20space/%E9",
    ]
    assert get_header_values("Content-Type")[1:4] == [
        "application/http; msgtype=response",
        "text/dns",
        "application/octet-stream",
    ]
    payloads = [
        None,
        b"page",
        b"a. 60 IN A 192.0.2.7",
        b"no status line",
        HTTP_RESPONSE_HEADER + b"quoted",
        None,
        b"",
        None,
        b"lo",
    ]
    assert get_header_values("WARC-Payload-Digest") == [
        None if payload is None else label(payload) for payload in payloads
    ]
    assert get_header_values("ARC-Result-Code")[4:7] == [
        None,
        "200",
        "200",
    ] and not any(get_header_values("ARC-Location"))
    assert get_header_values("WARC-Truncated") == [None] * 8 + ["unspecified"]
    assert (records[1]["block"], records[7]["block"]) == (
        HTTP_RESPONSE_HEADER + b"page",
        b"stray\n",
    )


def test_duplicate_payloads_become_revisits_that_resolve_to_originals(
    any_session, tmp_path
):
    payloads = [b"common"] * 45 + [
        b"",
        b"",
        b"tiny",
        b"tiny",
        b"twice\0\xff",
        b"twice\0\xff",
        b"only once",
    ]
    dates = [b"%d0101000000" % (2060 - i) for i in range(len(payloads))]
    captures = [
        record(b"http://a/%d" % i, HTTP_RESPONSE_HEADER + payloads[i], date=date)
        for i, date in enumerate(dates)
    ]
    files = {
        f"{part}.arc.gz": zipped(make_version_block(1), *captures[part::3])
        for part in range(3)
    }
    revisits = [
        rec
        for rec in convert_and_read_warc(any_session, tmp_path, files, min_bytes=5)
        if rec["WARC-Type"] == "revisit"
    ]
    assert len(revisits) == 45
    assert {(rec["block"], rec["WARC-Profile"]) for rec in revisits} == {
        (HTTP_RESPONSE_HEADER, SAME_PAYLOAD_PROFILE)
    }
    references = {
        (rec["WARC-Refers-To-Target-URI"], rec["WARC-Refers-To-Date"][:4])
        for rec in revisits
    }
    assert references == {("http://a/44", "2016"), ("http://a/50", "2010")}

    resolved_df = with_originals(
        read_warc(any_session, str(tmp_path / "warc")), "payload"
    ).filter("warc_type != 'warcinfo'")
    actual = resolved_df.selectExpr(
        "target_uri", "coalesce(original.payload, payload)", "payload_digest", "intact"
    ).collect()
    expected = [
        (f"http://a/{i}", payload, label(payload), True)
        for i, payload in enumerate(payloads)
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_conversion_handles_large_record_and_duplicate_file(spark, tmp_path):
    data = zipped(
        record(b"http://a/", HTTP_RESPONSE_HEADER + b"long " * (4 << 20)),
        record(b"ftp://a/", b"after"),
    )
    records = convert_and_read_warc(
        spark, tmp_path, {"a.arc.gz": data, "copy.arc.gz": data}
    )
    sizes = sorted((rec["WARC-Type"], len(rec["block"])) for rec in records)
    assert sizes == [
        ("resource", 5),
        ("resource", 5),
        ("response", len(HTTP_RESPONSE_HEADER) + (20 << 20)),
        ("revisit", len(HTTP_RESPONSE_HEADER)),
    ]
    assert (
        collect_sorted_tuples(read_warc(spark, str(tmp_path / "warc")), "intact")
        == [(True,)] * 4
    )


@pytest.mark.parametrize(
    "files", [{}, {"empty.arc": b"", "blank.arc": b"\n\n", "empty.arc.gz": zipped(b"")}]
)
def test_files_without_records(spark, tmp_path, files):
    assert (
        convert_and_read_warc(spark, tmp_path, files) == []
        and read_warc(spark, str(tmp_path / "warc")).isEmpty()
    )


def test_write_warc_handles_nulls_duplicates_and_extra_columns(spark, tmp_path):
    (tmp_path / "a.arc").write_bytes(
        record(b"http://a/", HTTP_RESPONSE_HEADER + b"page")
    )
    record_df = to_warc_records(read_arc(spark, str(tmp_path / "a.arc")))
    null_df = record_df.select(
        *(F.lit(None).cast(dtype).alias(name) for name, dtype in record_df.dtypes)
    )
    input_df = record_df.union(record_df).union(
        null_df.withColumn("target_uri", F.lit("x\r\nWARC-Type: forged"))
    )
    extra_columns = dict.fromkeys(
        ["original", "content", "capture", "uses"], F.lit("own")
    )
    write_warc(
        deduplicate_as_revisits(input_df.withColumns(extra_columns)).withColumns(
            extra_columns
        ),
        str(tmp_path / "warc"),
    )
    warc_df = read_warc(spark, str(tmp_path / "warc"))
    assert (
        collect_sorted_tuples(warc_df.filter("warc_type IS NOT NULL"), *RECORD_COLUMNS)
        == collect_sorted_tuples(record_df, *RECORD_COLUMNS) * 2
    )
    assert collect_sorted_tuples(
        warc_df.filter("warc_type IS NULL"), "target_uri", "payload"
    ) == [("x WARC-Type: forged", b"")]


def test_read_warc_validates_third_party_files(spark, tmp_path):
    def make_warc_record(digest: str, length_header: str) -> bytes:
        fields = f"warc-type:  resource\nContent-Type: text/plain;\n charset=x\nWARC-Block-Digest: {digest}\n{length_header}"
        return f"WARC/1.0\n{fields}\nabc\n\n".encode()

    valid_digest = label(b"abc")
    invalid_digest = label(b"abd")
    records = [
        make_warc_record(digest, "Content-Length: 3\n")
        for digest in (valid_digest, invalid_digest, "md5:00")
    ] + [make_warc_record(valid_digest, "")]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    warc_df = read_warc(spark, str(tmp_path / "a.warc"))
    assert [
        intact for _, intact in collect_sorted_tuples(warc_df, "record_no", "intact")
    ] == [True, False, True, False, False]
    assert collect_sorted_tuples(
        warc_df.filter("record_no = 0"), "content_type", "payload"
    ) == [("text/plain; charset=x", b"abc")]


def test_streamed_reads_match_whole_file_reads(spark, tmp_path):
    records = [
        record(b"http://a/%d" % i, HTTP_RESPONSE_HEADER + Random(i).randbytes(9000 * i))
        for i in range(6)
    ]
    files = {
        "small.arc": records[0],
        "plain 100% #1.arc": b"".join([make_version_block(1), *records, b"stray\n"]),
        "damaged.arc.gz": zipped(*records[:4])[:-6] + b"?" * 6 + zipped(*records[4:]),
    }
    for name, data in files.items():
        (tmp_path / name).write_bytes(data)
    streaming_session = spark.newSession()
    streaming_session.conf.set(WHOLE_FILE_BYTES.setting, 1000)
    streaming_session.conf.set("spark.sql.sources.binaryFile.maxLength", 1000)
    whole_file_rows, streamed_rows = (
        collect_sorted_tuples(read_arc(session, str(tmp_path)))
        for session in (spark, streaming_session)
    )
    assert (
        streamed_rows == whole_file_rows
        and len({row[0] for row in whole_file_rows}) == 3
    )


@pytest.mark.parametrize("gap", range((1 << 14) - 3, (1 << 14) + 3))
def test_finds_gzip_member_after_corruption_across_read_boundary(gap):
    first = record(b"ftp://a/1", b"one")
    second = record(b"ftp://a/2", b"two")
    expected = [
        *parse_archive_records(first),
        (None, b"?" * gap, False),
        *parse_archive_records(second),
    ]
    assert (
        parse_archive_records(zipped(first) + b"?" * gap + zipped(second)) == expected
    )


@pytest.mark.parametrize("store", [zipped, bytes])
def test_reads_large_file_in_bounded_memory(tmp_path, store):
    (tmp_path / "large").write_bytes(
        store(record(b"ftp://a/", Random(0).randbytes(1 << 16))) * 800
    )
    tracemalloc.start()
    with io.BufferedReader(open_in_task((tmp_path / "large").as_uri())) as stream:
        size = sum(len(rec["payload"]) for rec in iter_records(stream, ArcReader()))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert size == 800 << 16 and peak < size / 20
