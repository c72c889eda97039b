"""Maintain a persisted copy of the site's accounts and apply registrations to it."""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lurelens.operators.accounts import CREATED, decide_registrations
from lurelens.sources.revisions import RevisionTable
from lurelens.sources.scratch import materialize

ACCOUNT_SCHEMA = "account_id bigint, email string, password_hash string, username string, created_at timestamp"


def salted_sha256(password: Column) -> Column:
    """Hash a password with a per-account salt. SHA-256 is fast, so use it only for decoy accounts, never real ones."""
    salt = F.substring(
        F.sha2(F.concat_ws(":", F.lit(secrets.token_hex(16)), "account_id"), 256), 1, 32
    )
    return F.concat_ws(
        "$", F.lit("sha256"), salt, F.sha2(F.concat(salt, password), 256)
    )


class AccountStore:
    """Stores each account with the ``request_id`` that created it. ``existing_accounts`` are loaded only once."""

    def __init__(
        self, spark: SparkSession, root: str, existing_accounts: DataFrame | None = None
    ):
        self.table = RevisionTable(spark, root, f"{ACCOUNT_SCHEMA}, request_id bigint")
        if existing_accounts is not None:
            self.table.write(
                existing_accounts.withColumn("request_id", F.lit(None)),
                token="existing",
            )

    def register(
        self,
        requests: DataFrame,
        hash_password: Callable[[Column], Column] = salted_sha256,
    ) -> DataFrame:
        """Insert accepted registrations and return every outcome. Replaying an accepted request is idempotent."""
        accounts = self.table.read()
        already_created = accounts.join(requests, "request_id", "left_semi").withColumn(
            "outcome", F.lit(CREATED)
        )
        outcomes = materialize(
            decide_registrations(
                requests.join(accounts, "request_id", "left_anti"), accounts
            )
        )
        accepted = outcomes.filter(f"outcome = {CREATED}")
        if not accepted.isEmpty():
            request_details = requests.selectExpr(
                "request_id", "password", "received_at AS created_at"
            )
            new_accounts = accepted.join(request_details, "request_id")
            self.table.write(
                new_accounts.withColumn(
                    "password_hash", hash_password(F.col("password"))
                )
            )
        return outcomes.unionByName(already_created.select(*outcomes.columns))
