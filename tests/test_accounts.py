from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

from lurelens.operators.accounts import decide_registrations
from lurelens.plans.accounts import ACCOUNT_SCHEMA, AccountStore
from lurelens.sources.scratch import materialize
from lurelens.sources.tables import create_local_df
from tests.support import timestamp_at, collect_sorted_tuples

# All names and passwords are synthetic test data.
EXISTING_ACCOUNTS = [(7, "taken@example.com", "opaque", "taken", None)]


def make_registrations_df(spark: SparkSession, attempts: list[tuple]) -> DataFrame:
    rows = [
        (i, timestamp_at(i // 4), "register", *attempt)
        for i, attempt in enumerate(attempts)
    ]
    schema = "request_id bigint, received_at timestamp, route string, email string, username string, password string"
    return materialize(create_local_df(spark, rows[::-1], schema))


def test_registrations_match_sequential_replay_in_arrival_order(any_session):
    rng = random.Random(2)
    attempts = [(f"chain{(i + 1) // 2}", f"link{i // 2}", "pw") for i in range(70)]
    for _ in range(200):
        email = rng.choice(
            [
                None,
                "",
                "taken@example.com",
                "Taken@example.com",
                *["hot"] * 9,
                *map(str, range(40)),
            ]
        )
        username = rng.choice([None, "", "taken", *["admin"] * 9, *map(str, range(40))])
        attempts.append((email, username, rng.choice([None, "", *["pw"] * 9])))

    emails = {"taken@example.com"}
    usernames = {"taken"}
    expected = []
    for i, (email, username, password) in enumerate(attempts):
        outcome = (
            400
            if not (email and password)
            else 409 if email in emails or username in usernames else 201
        )
        if outcome == 201:
            emails.add(email)
            usernames |= {username} - {None, ""}
        expected.append(
            (
                i,
                email,
                username or None,
                outcome,
                6 + len(emails) if outcome == 201 else None,
            )
        )
    accounts = create_local_df(any_session, EXISTING_ACCOUNTS, ACCOUNT_SCHEMA)
    assert (
        collect_sorted_tuples(
            decide_registrations(make_registrations_df(any_session, attempts), accounts)
        )
        == expected
    )


def test_register_is_idempotent_and_stores_no_plaintext_passwords(spark, tmp_path):
    requests = make_registrations_df(
        spark, [("e1", "u1", "sesame"), ("e1", "u2", "sesame"), ("e2", "u2", "sesame")]
    )
    for _ in range(2):
        store = AccountStore(
            spark,
            str(tmp_path),
            create_local_df(spark, EXISTING_ACCOUNTS, ACCOUNT_SCHEMA),
        )
        outcomes = collect_sorted_tuples(
            store.register(requests), "request_id", "outcome", "account_id"
        )
        assert outcomes == [(0, 201, 8), (1, 409, None), (2, 201, 9)]
    stored_accounts = collect_sorted_tuples(store.table.read())
    assert stored_accounts[0] == (*EXISTING_ACCOUNTS[0], None) and "sesame" not in str(
        stored_accounts
    )
    assert len({row[2] for row in stored_accounts}) == len(stored_accounts) == 3
