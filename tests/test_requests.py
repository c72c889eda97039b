from __future__ import annotations

import gzip
from datetime import datetime

from lurelens.operators.requests import (
    compute_line_statistics,
    parse_csv_rows,
    union_requests,
)
from lurelens.plans.ingest import ingest_access_logs, ingest_csv_logs
from lurelens.sources.logs import CSV_FIELDS, LINE_SCHEMA, read_log_lines
from lurelens.sources.tables import create_local_df
from tests.support import make_requests_df, collect_sorted_tuples, write_lines

LINE = '192.0.2.1 - - [05/Feb/2026:10:04:59 +0000] "GET /v2/Item/17?x=1 HTTP/1.1" 404 120 "-" "probe"'
EXPECTED_REQUEST = {
    "client_ip": "192.0.2.1",
    "ts": datetime(2026, 2, 5, 10, 4, 59),
    "http_method": "GET",
    "http_path": "/v0/Item/0",
    "status": 404,
    "response_size": 120,
    "user_agent": "probe",
}
NON_HTTP_FIELDS = {"http_method": "UNK", "http_path": "/"}

# The corruption in these lines is synthetic.
VALID_LINE_CASES = {
    LINE: {},
    f"\u00a0 {LINE} rt=0.3\n": {},
    LINE.replace(" - - ", "\t-\u2003user  "): {},
    "/logs/a b.log:"
    + LINE.replace("192.0.2.1", "2001:db8::1"): {"client_ip": "2001:db8::1"},
    LINE.replace("192.0.2.1", 'a"b$1\\'): {"client_ip": 'a"b$1\\'},
    LINE.replace("+0000", "+0530"): {"ts": datetime(2026, 2, 5, 4, 34, 59)},
    LINE.replace("[05/", "[5/"): {},
    **{
        LINE.replace(" 120 ", f" {size} "): {"response_size": 0}
        for size in ("-", "-5", "12x", "١٢", "9" * 19, '1"')
    },
    LINE.replace(" 120 ", f" {'9' * 18} "): {"response_size": 10**18 - 1},
    LINE.removesuffix(' "probe"'): {"user_agent": ""},
    LINE.removesuffix('be"'): {"user_agent": ""},
    LINE.replace("GET", "get"): NON_HTTP_FIELDS,
    LINE.replace(" HTTP/1.1", ""): NON_HTTP_FIELDS,
    LINE.replace("/v2/Item/17?x=1", ""): NON_HTTP_FIELDS,
    LINE.replace("GET /v2/Item/17?x=1 HTTP/1.1", ""): NON_HTTP_FIELDS,
    LINE.replace("/v2/Item/17", ""): {"http_path": ""},
    LINE.replace("/v2/Item/17", "/.%2e/x٤2²"): {"http_path": "/.%0e/x0²"},
    LINE.replace("GET /v2/Item/17", "CONNECT host:443"): {
        "http_method": "CONNECT",
        "http_path": "host:0",
    },
}
BLANK_LINES = [None, "", " \t", "/logs/access.log: "]
MALFORMED_LINES = [
    "/s",
    LINE[:60],
    LINE.replace(" 404 ", " 4040 "),
    LINE.replace("x=1", 'x="1"'),
    "[warn] upstream closed",
]
TIMESTAMP_CORRUPTIONS = [
    ("05/", "31/"),
    (" +0000", ""),
    (":10:", ":24:"),
    ("2026", "0000"),
    ("2026", "-2026"),
    ("Feb", '"'),
]
INVALID_TIMESTAMP_LINES = [LINE.replace(old, new) for old, new in TIMESTAMP_CORRUPTIONS]


def test_parses_valid_lines_and_drops_invalid_lines(spark):
    requests = (
        make_requests_df(
            spark,
            [
                *VALID_LINE_CASES,
                *BLANK_LINES,
                *MALFORMED_LINES,
                *INVALID_TIMESTAMP_LINES,
            ],
        )
        .orderBy("line_id")
        .select(*EXPECTED_REQUEST)
    )
    assert [row.asDict() for row in requests.collect()] == [
        EXPECTED_REQUEST | overrides for overrides in VALID_LINE_CASES.values()
    ]


def test_line_statistics_count_every_line(spark):
    logs = [
        ("web", LINE),
        *[("web", line) for line in INVALID_TIMESTAMP_LINES],
        *[("", line) for line in BLANK_LINES + MALFORMED_LINES],
    ]
    lines = create_local_df(
        spark, [(line_id, *entry) for line_id, entry in enumerate(logs)], LINE_SCHEMA
    )
    assert collect_sorted_tuples(compute_line_statistics(lines)) == [
        ("all", "", 16, 4, 5, 6, 1, EXPECTED_REQUEST["ts"], EXPECTED_REQUEST["ts"]),
        ("log", "", 9, 4, 5, 0, 0, None, None),
        ("log", "web", 7, 0, 0, 6, 1, EXPECTED_REQUEST["ts"], EXPECTED_REQUEST["ts"]),
    ]
    assert collect_sorted_tuples(compute_line_statistics(lines.limit(0))) == [
        ("all", "", 0, 0, 0, 0, 0, None, None)
    ]


def test_text_ingestion_drops_only_undecodable_bytes(spark, tmp_path):
    # The invalid bytes are synthetic.
    (tmp_path / "a.log").write_bytes(
        LINE.encode().replace(b"probe", b"pr\xff\xe2\x82obe\xef\xbf\xbd")
        + b"\r\njunk\n"
    )
    (tmp_path / "b.log.gz").write_bytes(
        gzip.compress(f"/old/access.log:{LINE}\n".encode())
    )
    ingested = ingest_access_logs(
        spark,
        [str(tmp_path / "b.log.gz"), str(tmp_path / "a.log")],
        str(tmp_path / "out"),
    )
    assert collect_sorted_tuples(ingested, "line_id", "user_agent") == [
        (0, "probe\ufffd"),
        (2, "probe"),
    ]


def test_line_ids_follow_file_order_across_splits(tight, tmp_path):
    tight.conf.set("spark.sql.files.maxPartitionBytes", 300)
    write_lines(tmp_path / "a.log", map(str, range(50)))
    write_lines(tmp_path / "b.log", map(str, range(50, 400)))
    assert collect_sorted_tuples(
        read_log_lines(tight, str(tmp_path)), "line_id", "line"
    ) == [(n, str(n)) for n in range(400)]


def test_csv_rows_require_client_ip_timestamp_and_status(spark):
    valid_ts = "[05/Feb/2026:10:04:59]"
    fields = [
        (" /logs/a: 2001:db8::1 ", " [[5/Feb/2026:10:04:59 ", " 404.0", "12.0 "),
        ("a", valid_ts, "7", "1.5"),
        *[(client, valid_ts, "200", "1") for client in (None, " ", "/logs/a:")],
        *[
            ("a", invalid_ts, "200", "1")
            for invalid_ts in (
                None,
                "Timestamp",
                "[30/Feb/2026:10:04:59]",
                f"{valid_ts[:-1]} +0000]",
            )
        ],
        *[
            ("a", valid_ts, status, "1")
            for status in (None, "-", "404.5", "404\n", "1" * 10)
        ],
    ]
    rows = [
        (row_id, ip, "-", "-", ts, None, status, size, "-", None)
        for row_id, (ip, ts, status, size) in enumerate(fields)
    ]
    assert collect_sorted_tuples(
        parse_csv_rows(create_local_df(spark, rows, f"row_id bigint, {CSV_FIELDS}"))
    ) == [
        (0, "2001:db8::1", EXPECTED_REQUEST["ts"], None, "UNK", "/", 404, 12, ""),
        (1, "a", EXPECTED_REQUEST["ts"], None, "UNK", "/", 7, 0, ""),
    ]


def test_ingests_csv_files_with_and_without_header(spark, tmp_path):
    row = 'a,-,-,[05/Feb/2026:10:04:59],GET /x1 HTTP/1.1,200,5,-,"one, ""two"" \\"'
    write_lines(
        tmp_path / "in/1.csv",
        ["Client,Ident,User,Time,Request,Status,Size,Referer,Agent", row, "short,row"],
    )
    write_lines(tmp_path / "in/2.csv", [row])
    ingested = ingest_csv_logs(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert collect_sorted_tuples(ingested, "row_id", "http_path", "user_agent") == [
        (n, "/x0", 'one, "two" \\') for n in (1, 3)
    ]

    combined = union_requests(
        {
            "csv": ingested,
            "text": make_requests_df(spark, ["junk", LINE]),
            "none": make_requests_df(spark, ["junk"]),
        }
    )
    assert collect_sorted_tuples(combined, "origin", "seq", "log_name") == [
        ("csv", 1, None),
        ("csv", 3, None),
        ("text", 1, "web"),
    ]
