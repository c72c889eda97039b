"""Parse login attempts sent to the capture endpoint and profile their sources."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurelens.functions.json import parse_json_object, parse_json_string
from lurelens.functions.text import first_non_empty, form_decode, try_decode_base64
from lurelens.operators.lookup import look_up
from lurelens.operators.relational import with_column_evaluated_once
from lurelens.sources.scratch import materialize

CAPTURE_FIELDS = (
    "event_id bigint, ts timestamp, source_ip string, user_agent string, method string, path string, "
    "username string, email string, has_password boolean, password_digest string, header_count int"
)
CAPTURE_COLUMNS = [field.split()[0] for field in CAPTURE_FIELDS.split(", ")]
CAPTURE_SCHEMA = f"{CAPTURE_FIELDS}, headers map<string,string>, password string"

# Fields that may hold the username, in order of precedence.
USERNAME_FIELDS = ("username", "email", "user")


def _parse_form_fields(text: Column) -> Column:
    def parse_field(pair: Column) -> Column:
        name = F.substring_index(pair, "=", 1)
        value = F.coalesce(F.get(F.split(pair, "=", 2), 1), F.lit(""))
        return F.struct(
            form_decode(name).alias("key"), form_decode(value).alias("value")
        )

    return F.transform(F.array_remove(F.split(text, "&"), ""), parse_field)


def with_body_fields(events: DataFrame) -> DataFrame:
    """Add ``body_text``, ``body_format`` and key-value ``fields``; a key's first entry takes precedence."""
    body = F.col("body")
    text = F.col("body_text")
    parsed = F.col("parsed")
    decoded = F.coalesce(
        F.when(F.col("is_base64_encoded"), try_decode_base64(body)), body
    )
    events = with_column_evaluated_once(events, "body_text", decoded)
    unwrapped = with_column_evaluated_once(events, "unwrapped", parse_json_string(text))
    return with_column_evaluated_once(
        unwrapped, "parsed", parse_json_object(F.coalesce("unwrapped", text))
    ).select(
        *events.columns,
        F.expr(
            "if(parsed IS NULL, 'form', if(unwrapped IS NULL, 'json', 'wrapped_json')) AS body_format"
        ),
        F.coalesce(F.reverse(F.map_entries(parsed)), _parse_form_fields(text)).alias(
            "fields"
        ),
    )


def decode_bodies(events: DataFrame) -> DataFrame:
    """Return one row per distinct event and body field."""
    fields = with_body_fields(events).select(
        "event_id", "body_format", F.posexplode_outer("fields")
    )
    return (
        fields.filter("pos IS NOT NULL")
        .groupBy("event_id", F.col("col.key").alias("field_name"), "body_format")
        .agg(F.min_by("col.value", "pos").alias("field_value"))
        .select("event_id", "field_name", "field_value", "body_format")
    )


def _scan_raw_text(logins: DataFrame) -> DataFrame:
    def extract(name: str) -> Column:
        return F.nullif(
            F.regexp_extract(F.lower("body_text"), f"{name}=([^&]*)", 1), F.lit("")
        )

    username = F.coalesce(extract("username"), extract("user"), extract("email"))
    password = extract("password")
    missing_credentials = F.expr(
        "origin = 'form' AND username IS NULL AND password IS NULL"
    )
    use_fallback = missing_credentials & F.coalesce(username, password).isNotNull()
    fallbacks = {
        "origin": F.lit("raw_text"),
        "username": username,
        "password": password,
    }
    return logins.withColumns(
        {
            name: F.when(use_fallback, value).otherwise(F.col(name))
            for name, value in fallbacks.items()
        }
    )


def with_login_fields(events: DataFrame, scan_raw_text: bool = False) -> DataFrame:
    """Add ``username``, ``password`` and ``email`` from a single ``origin``: the query string, or else the body.

    With ``scan_raw_text``, fall back to a plain-text search when a form has neither a username nor a password.
    """
    field_names = (*USERNAME_FIELDS, "password")
    query = F.expr(
        "if(size(query_string_parameters) > 0, query_string_parameters, query_fallback)"
    )
    query_has_login = " OR ".join(f"query['{name}'] != ''" for name in field_names)
    parsed_events = with_body_fields(events).withColumn("query", query)
    with_origin = parsed_events.selectExpr(
        *events.columns,
        "body_text",
        f"if({query_has_login}, 'query', if(size(fields) > 0, body_format, 'none')) AS origin",
        f"if({query_has_login}, map_entries(query), fields) AS fields",
    )
    values = {
        name: F.expr(f"get(filter(fields, field -> field.key = '{name}'), 0).value")
        for name in field_names
    }
    logins = with_origin.withColumns(values).withColumn(
        "username", first_non_empty(*map(F.col, USERNAME_FIELDS))
    )
    if scan_raw_text:
        logins = _scan_raw_text(logins)
    return logins.select(*events.columns, "origin", "username", "password", "email")


def login_fields(events: DataFrame, scan_raw_text: bool = False) -> DataFrame:
    """Return the credentials submitted by each distinct event, including the plaintext password."""
    logins = with_login_fields(events, scan_raw_text)
    return logins.select(
        "event_id", "origin", "username", "password", "email"
    ).distinct()


def extract_login_calls(events: DataFrame) -> DataFrame:
    """Normalize request metadata across both gateway payload formats and drop preflight requests."""
    http = F.col("request_context.http")
    headers = F.col("headers")
    request_columns = {
        "ts": F.col("received_at"),
        "source_ip": first_non_empty(
            http["source_ip"], F.col("request_context.identity.source_ip")
        ),
        "user_agent": first_non_empty(headers["User-Agent"], headers["user-agent"]),
        "method": first_non_empty(
            F.col("http_method"), http["method"], F.lit("UNKNOWN")
        ),
        "path": first_non_empty(F.col("raw_path"), F.col("event_path"), F.lit("/")),
    }
    return events.withColumns(request_columns).filter(
        ~F.col("method").rlike(r"(?i)^OPTIONS\z")
    )


def build_capture_records(
    events: DataFrame, salt: str, keep_passwords: bool = False
) -> DataFrame:
    """Build one ``CAPTURE_SCHEMA`` row per login request, deduplicated by ``event_id``.

    Passwords are salted and hashed; the ``password`` column is null unless ``keep_passwords`` is set.
    """
    password = F.col("password")
    derived_columns = {
        "has_password": F.expr("coalesce(password != '', false)"),
        "password_digest": F.sha2(
            F.concat(F.lit(f"{salt}:"), first_non_empty(password)), 256
        ),
        "header_count": F.expr("greatest(size(headers), 0)"),
        "password": password if keep_passwords else F.lit(None).cast("string"),
    }
    records = with_login_fields(extract_login_calls(events)).withColumns(
        derived_columns
    )
    return records.select(*CAPTURE_COLUMNS, "headers", "password").dropDuplicates(
        ["event_id"]
    )


def _address_key(column: str) -> Column:
    normalized = F.translate(
        F.trim(column), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.nullif(normalized, F.lit("")).alias("address_key")


def flag_blocklisted_clients(df: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Add a ``listed`` flag and the matching ``feeds`` for each ``source_ip``, ignoring padding and ASCII case."""
    feeds = F.expr("array_join(sort_array(collect_set(feed)), ',') AS feeds")
    feeds_by_address = (
        blocklist.select(_address_key("address"), "feed")
        .groupBy("address_key")
        .agg(feeds)
    )
    joined = look_up(
        df.select("*", _address_key("source_ip")),
        feeds_by_address,
        "address_key",
        "left",
    )
    return joined.selectExpr(
        *df.columns, "feeds IS NOT NULL AS listed", "coalesce(feeds, '') AS feeds"
    )


def profile_credential_attack_sources(
    captures: DataFrame, accounts: DataFrame, blocklist: DataFrame, requests: DataFrame
) -> DataFrame:
    """Profile each source IP by its login attempts, targeted accounts, blocklist status and web traffic."""
    captures = captures.filter("source_ip IS NOT NULL")
    sources = captures.groupBy("source_ip").agg(
        F.count("*").alias("attempts"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
        F.countDistinct("username").alias("usernames"),
        F.countDistinct("password_digest").alias("passwords"),
    )
    logins = captures.selectExpr(
        "source_ip", "explode(array(username, email)) AS email"
    ).distinct()
    account_counts = accounts.groupBy("email").agg(F.count("*").alias("holders"))
    targeted = (
        look_up(logins, account_counts, "email")
        .groupBy("source_ip")
        .agg(F.sum("holders").alias("accounts_targeted"))
    )
    web_stats = requests.groupBy(F.col("client_ip").alias("source_ip")).agg(
        F.count("*").alias("web_requests"),
        F.expr("count_if(status = 429) AS web_limited"),
    )
    profiles = materialize(
        sources.join(targeted, "source_ip", "left").join(web_stats, "source_ip", "left")
    )
    return (
        flag_blocklisted_clients(profiles, blocklist)
        .fillna(0, ["accounts_targeted", "web_requests", "web_limited"])
        .select(
            *sources.columns,
            "accounts_targeted",
            "listed",
            "web_requests",
            "web_limited",
        )
    )
