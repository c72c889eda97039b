"""Queries for captured login attempts and site accounts."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from lurelens.operators import accounts, captures
from lurelens.plans import ingest
from lurelens.plans.accounts import AccountStore
from lurelens.queries.site import Site
from lurelens.sources.scratch import materialize, scratch_path

SALT_CONFIG_KEY = "spark.lurelens.passwordSalt"

_RANDOM_SALT = secrets.token_hex(16)


def get_password_salt(spark: SparkSession) -> str:
    """Return the session's password salt, falling back to a random one.

    With the fallback, digests are only comparable within this process.
    """
    return spark.conf.get(SALT_CONFIG_KEY, _RANDOM_SALT)


def decode_event_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse event bodies as JSON, double-encoded JSON or form data, decoding base64 where needed."""
    return captures.decode_bodies(Site(spark, data_dir).events)


def extract_login_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each event's username, password and email, and record where they were found."""
    return captures.login_fields(Site(spark, data_dir).events)


def capture_login_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return login attempts, replacing passwords with salted digests."""
    events_path = Site(spark, data_dir).path("gateway_events")
    attempts = ingest.capture_login_attempts(
        spark, events_path, scratch_path(spark), get_password_salt(spark)
    )
    return attempts.select(*captures.CAPTURE_COLUMNS)


def flag_listed_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all login attempts, flagging those from blocklisted source IPs."""
    site = Site(spark, data_dir)
    attempts = (
        captures.extract_login_calls(site.table("gateway_events"))
        .select("event_id", "ts", "source_ip")
        .distinct()
    )
    return captures.flag_blocklisted_clients(attempts, site.table("blocklist"))


def credential_attack_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each login source IP: credentials tried, existing accounts targeted, reputation and web traffic."""
    site = Site(spark, data_dir)
    records = captures.build_capture_records(site.events, get_password_salt(spark))
    records = materialize(
        records.select("source_ip", "ts", "username", "email", "password_digest")
    )
    return captures.profile_credential_attack_sources(
        records, site.table("accounts"), site.table("blocklist"), site.requests
    )


def register_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply registrations in arrival order to a stored copy of the accounts table and return each outcome."""
    site = Site(spark, data_dir)
    return AccountStore(spark, scratch_path(spark), site.table("accounts")).register(
        site.table("auth_requests")
    )


def match_login_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each login request as incomplete or as targeting a known or unknown account."""
    site = Site(spark, data_dir)
    return accounts.match_logins(site.table("auth_requests"), site.table("accounts"))


def latest_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recently created accounts."""
    return accounts.get_latest_accounts(Site(spark, data_dir).table("accounts"))
