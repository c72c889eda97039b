"""Account registrations, logins and listings for the decoy site."""

from __future__ import annotations

import itertools
import math
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurelens.limits import SLICE_ROWS
from lurelens.operators.blocks import Columns, for_each_block
from lurelens.operators.graphs import connected_components
from lurelens.operators.lookup import look_up
from lurelens.operators.ordering import number_rows, slice_skewed_groups
from lurelens.operators.relational import join_summary, top_n_per_group
from lurelens.sources.scratch import materialize

CREATED, INCOMPLETE, CONFLICT = 201, 400, 409

_ARRIVAL_ORDER = ["received_at", "request_id"]
_UNIQUE_COLUMNS = ("email", "username")
_IS_COMPLETE = "coalesce(email != '' AND password != '', false)"


def _drop_taken_claims(claims: DataFrame, registered: DataFrame) -> DataFrame:
    for key in _UNIQUE_COLUMNS:
        claims = look_up(
            claims, registered.select(key).dropna().distinct(), key, "left_anti"
        )
    return claims


def _with_first_claimants(claims: DataFrame) -> DataFrame:
    """Add the earliest request id for each claim's email and username. A null username gets the claim's own id."""
    joined = claims
    for key in _UNIQUE_COLUMNS:
        earliest = claims.groupBy(key).agg(
            F.min_by("request_id", F.struct(*_ARRIVAL_ORDER)).alias(f"first_{key}")
        )
        joined = look_up(joined, earliest, key, "left")
    return joined.withColumn(
        "first_username", F.coalesce("first_username", "request_id")
    )


def _filter_uncontested_claims(claims: DataFrame) -> DataFrame:
    return _with_first_claimants(claims).filter(
        "first_email = request_id AND first_username = request_id"
    )


def _resolve_claims_sequentially(claims: pa.Table) -> Columns:
    claims = claims.sort_by([(column, "ascending") for column in _ARRIVAL_ORDER])
    taken_emails = set()
    taken_usernames = set()
    is_accepted = []
    for email, username in zip(
        claims["email"].to_pylist(), claims["username"].to_pylist()
    ):
        is_accepted.append(
            email not in taken_emails
            and (username is None or username not in taken_usernames)
        )
        if is_accepted[-1]:
            taken_emails.add(email)
            taken_usernames.add(username)
    return claims.filter(is_accepted)


def _resolve_earliest_claims(claims: DataFrame) -> DataFrame:
    """Resolve a bounded number of the earliest claims in each conflict group; later claims cannot affect them."""
    n_groups = math.ceil(claims.count() / SLICE_ROWS.of(claims))
    if n_groups <= 1:
        earliest = claims.withColumn("rivals", F.lit(0))
    else:
        linked = materialize(_with_first_claimants(claims))
        edges = linked.selectExpr(
            "0 AS graph", "first_email AS src", "first_username AS dst"
        )
        buckets = connected_components(edges).selectExpr(
            "vertex AS first_email",
            f"pmod(xxhash64(component), {2 * n_groups}) AS rivals",
        )
        earliest = slice_skewed_groups(
            look_up(linked, buckets, "first_email"), ["rivals"], _ARRIVAL_ORDER
        ).filter("slice = 0")
    accepted = for_each_block(
        earliest, ["rivals"], _resolve_claims_sequentially, "request_id bigint"
    )
    return claims.join(accepted, "request_id", "left_semi")


def _select_accepted_claims(claims: DataFrame) -> DataFrame:
    """Return the claims that would be accepted if processed sequentially in arrival order.

    A claim that is the earliest for both its email and its username is accepted immediately, and dropping the claims
    that conflict with it eliminates the hot keys. What remains are dependency chains in which rejecting one claim
    frees a key for the next; these are replayed in order.
    """
    first_request = F.min(F.struct(*_ARRIVAL_ORDER)).alias("first")
    pending = materialize(
        claims.groupBy(*_UNIQUE_COLUMNS)
        .agg(first_request)
        .select(*_UNIQUE_COLUMNS, "first.*")
    )
    accepted = [pending.limit(0)]
    resolvers = itertools.cycle([_filter_uncontested_claims, _resolve_earliest_claims])
    while not pending.isEmpty():
        accepted.append(materialize(next(resolvers)(pending).select(*pending.columns)))
        pending = materialize(_drop_taken_claims(pending, accepted[-1]))
    return reduce(DataFrame.unionByName, accepted)


def decide_registrations(auth_requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the ``outcome`` of every registration, with a new ``account_id`` for each successful one.

    Emails and usernames must be unique; a rejected request reserves neither.
    """
    requests = auth_requests.filter("route = 'register'").selectExpr(
        *_ARRIVAL_ORDER,
        "email",
        "nullif(username, '') AS username",
        f"{_IS_COMPLETE} AS complete",
    )
    accepted = number_rows(
        _select_accepted_claims(
            _drop_taken_claims(requests.filter("complete"), accounts)
        ),
        _ARRIVAL_ORDER,
        "place",
    )
    max_account_id = accounts.selectExpr("coalesce(max(account_id), 0) AS highest")
    new_accounts = join_summary(accepted, max_account_id).selectExpr(
        "request_id", "highest + place AS account_id"
    )
    return requests.join(new_accounts, "request_id", "left").selectExpr(
        "request_id",
        *_UNIQUE_COLUMNS,
        f"if(complete, if(account_id IS NULL, {CONFLICT}, {CREATED}), {INCOMPLETE}) AS outcome",
        "account_id",
    )


def match_logins(auth_requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Match logins to accounts by email and label each as incomplete, unknown or known. Passwords are not verified."""
    logins = auth_requests.filter("route = 'login'").withColumn(
        "target", F.expr(f"if({_IS_COMPLETE}, email, NULL)")
    )
    oldest_account = F.expr("min(struct(account_id, username)) AS account")
    accounts_by_email = accounts.groupBy(F.col("email").alias("target")).agg(
        oldest_account
    )
    return look_up(logins, accounts_by_email, "target", "left").selectExpr(
        "request_id",
        "received_at",
        "client_ip",
        "email",
        "if(target IS NULL, 'incomplete', if(account IS NULL, 'unknown', 'known')) AS outcome",
        "account.*",
    )


def get_latest_accounts(accounts: DataFrame, limit: int = 100) -> DataFrame:
    """Return the latest accounts by id, excluding their password hashes."""
    latest = top_n_per_group(
        accounts, [], [F.desc("account_id")], limit, "list_position"
    )
    return latest.select(
        "account_id", "list_position", "username", "email", "created_at"
    )
