"""All credentials and malformed request bodies in these tests are synthetic."""

from __future__ import annotations

import base64
import json
import random
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession

from lurelens.operators.captures import (
    decode_bodies,
    flag_blocklisted_clients,
    login_fields,
)
from lurelens.plans.ingest import capture_login_attempts
from lurelens.sources.gateway import EVENT_SCHEMA
from lurelens.sources.scratch import materialize
from lurelens.sources.tables import create_local_df
from tests.support import timestamp_at, collect_sorted_tuples, write_lines


def events(
    spark: SparkSession,
    bodies: list[str | None],
    encoded: bool = False,
    queries=(None, None),
) -> DataFrame:
    rows = [
        (i, timestamp_at(0), "POST", "/", None, None, *queries, body, encoded, None)
        for i, body in enumerate(bodies)
    ]
    return materialize(create_local_df(spark, rows, EVENT_SCHEMA))


def parse_strict_json(text: str) -> object:
    try:
        return json.loads(text, parse_constant=int)
    except ValueError:
        return None


def extract_reference_fields(text: str) -> list[tuple]:
    value, body_format = parse_strict_json(text), "json"
    if isinstance(value, str):
        value, body_format = parse_strict_json(value), "wrapped_json"
    if not isinstance(value, dict):
        value, body_format = dict(parse_qsl(text, keep_blank_values=True)[::-1]), "form"
    to_compact_json = json.JSONEncoder(ensure_ascii=False, separators=(",", ":")).encode
    return [
        (
            key,
            item if isinstance(item, str | None) else to_compact_json(item),
            body_format,
        )
        for key, item in value.items()
    ]


def test_body_decoding_matches_standard_library(spark):
    document = '{"user": "a\\u00e9\\"", "n": [1, {"b": null}], "user": "last", "": true, "x": null, "y": 1.5}'
    bodies = [
        document,
        json.dumps(document),
        json.dumps(json.dumps(document)),
        f" \n{document} ",
        "{}",
        "",
        "&&",
    ]
    bodies += [
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1,}',
        '{"a": "\t"}',
        '[{"a": 1}]',
        '"user=a"',
        '"{}" "{}"',
    ]
    bodies += [
        f'{{"a": 1}}{suffix}'
        for suffix in (" x", "]", ",{}", ',{"seal":"x"}]', "{}", "}")
    ]
    bodies += [
        "user=a%40b&user=z&pass+word=x+y%2B&flag&=v&a=b=c",
        "n=50%+off%zz%4&t=%FFx%e2%82&e=%E2%82%AC%-1",
    ]
    rng = random.Random(4)
    for _ in range(300):
        text = rng.choice(bodies[:2] + bodies[-2:])
        position = rng.randrange(len(text))
        bodies.insert(
            7,
            text[:position]
            + rng.choice(['"', "\\", "{", "}", ",", "%", "&", " ", ""])
            + text[position + 1 :],
        )
    expected = sorted(
        (i, *field)
        for i, body in enumerate(bodies)
        for field in extract_reference_fields(body)
    )
    assert (
        collect_sorted_tuples(decode_bodies(events(spark, [*bodies, None]))) == expected
    )


def test_base64_is_decoded_only_when_valid(spark):
    bodies = [
        base64.b64encode(b"a=\xff1\xed\xa0\x80\xef\xbf\xbd").decode(),
        "YT0x\n",
        "YT0",
        "YT0xMg==",
        "Y===",
    ]
    decoded = collect_sorted_tuples(
        decode_bodies(events(spark, bodies, encoded=True)),
        "event_id",
        "field_name",
        "field_value",
    )
    assert decoded == [
        (0, "a", "1\ufffd"),
        (1, "YT0x\n", ""),
        (2, "YT0", ""),
        (3, "a", "12"),
        (4, "Y", "=="),
    ]


def test_login_fields_come_from_one_source(spark):
    def extract_fields(
        body: str | None, *queries: dict | None, scan: bool = False
    ) -> tuple:
        return collect_sorted_tuples(
            login_fields(events(spark, [body], queries=queries or (None, None)), scan)
        )[0][1:]

    body = '{"username": "", "email": "a@example.com", "password": "x"}'
    assert extract_fields(body, {"user": "q"}, None) == ("query", "q", None, None)
    assert extract_fields(body, {}, {"password": "p", "email": ""}) == (
        "query",
        None,
        "p",
        "",
    )
    assert extract_fields(body, {"password": ""}, {"user": "q"}) == (
        "json",
        "a@example.com",
        "x",
        "a@example.com",
    )
    assert extract_fields('{"note": "username=a"}', scan=True) == (
        "json",
        None,
        None,
        None,
    )
    assert extract_fields("{}") == extract_fields(None) == ("none", None, None, None)
    assert extract_fields("junk Username=Bob&x=1") == ("form", None, None, None)
    assert extract_fields("junk Username=Bob&x=1", scan=True) == (
        "raw_text",
        "bob",
        None,
        None,
    )


def test_both_event_formats_are_ingested_from_json_without_duplicates(spark, tmp_path):
    common_fields = {
        "received_at": "2026-02-05T10:00:00.5Z",
        "body": "user=a&password=sesame",
    }
    v1_payload = {
        "httpMethod": "POST",
        "path": "/old",
        "requestContext": {"identity": {"sourceIp": "192.0.2.1"}},
    }
    v2_payload = {
        "rawPath": "/new",
        "headers": {"user-agent": "x"},
        "requestContext": {"http": {"method": "put"}},
    }
    payloads = [
        (1, v1_payload),
        (1, v1_payload),
        (2, v2_payload),
        (3, {"httpMethod": "options"}),
        (4, {"body": None}),
    ]
    lines = [
        json.dumps({"event_id": event_id, **common_fields, **payload})
        for event_id, payload in payloads
    ]
    source = write_lines(tmp_path / "events.json", [*lines, "{cut"])
    for _ in range(2):
        captures = capture_login_attempts(spark, source, str(tmp_path / "out"))
    assert collect_sorted_tuples(
        captures,
        "event_id",
        "method",
        "path",
        "source_ip",
        "user_agent",
        "header_count",
    ) == [
        (1, "POST", "/old", "192.0.2.1", None, 0),
        (2, "put", "/new", None, "x", 1),
        (4, "UNKNOWN", "/", None, None, 0),
    ]
    assert (
        "sesame" not in str(captures.collect())
        and len(set(collect_sorted_tuples(captures, "password_digest"))) == 2
    )

    plaintext_captures = capture_login_attempts(
        spark, source, str(tmp_path / "clear"), keep_passwords=True
    )
    assert collect_sorted_tuples(plaintext_captures, "password") == [
        (None,),
        ("sesame",),
        ("sesame",),
    ]
    assert plaintext_captures.join(captures, "password_digest").isEmpty()


def test_blocklist_matching_trims_whitespace_and_ignores_only_ascii_case(spark):
    sources = create_local_df(
        spark, [("2001:db8::a ",), ("é",), ("",), (None,), ("b",)], "source_ip string"
    )
    blocklist = [
        (" 2001:DB8::A", "y"),
        ("2001:db8::a", "x"),
        ("É", "x"),
        (" ", "x"),
        (None, "x"),
        ("b", None),
    ]
    flagged = flag_blocklisted_clients(
        sources, create_local_df(spark, blocklist * 2, "address string, feed string")
    )
    assert flagged.count() == 5 and collect_sorted_tuples(flagged.filter("listed")) == [
        ("2001:db8::a ", True, "x,y"),
        ("b", True, ""),
    ]
