"""Tests that routing through relays changes the number of shuffled rows but not the delivered data."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from lurelens.llm.exchange import (
    CHUNK_BYTES,
    DIRECT_SHARDS,
    ShuffleRoute,
    partition_by_shard,
)
from lurelens.llm.language_model import BROADCAST_MODEL_BYTES, NgramModel
from lurelens.llm.shingle_sets import LinkRule, shingle_sets
from tests.llm.support import documents, sort_rows, make_edge_case_rows, generate_text


@pytest.fixture
def sessions(spark) -> list:
    """Return two sessions with many small shards: one shuffles directly, the other through relays."""
    direct = spark.newSession()
    relayed = spark.newSession()
    for session in (direct, relayed):
        session.conf.set(CHUNK_BYTES.setting, 2_000)
        session.conf.set(BROADCAST_MODEL_BYTES.setting, -1)
    relayed.conf.set(DIRECT_SHARDS.setting, 1)
    return [direct, relayed]


def make_near_duplicate_rows() -> list[tuple]:
    texts = [generate_text(Random(index // 2), 60 + index % 2) for index in range(80)]
    return [
        *enumerate(texts),
        *(row for row in make_edge_case_rows() if len(row[1] or "") < 1000),
    ]


@pytest.mark.parametrize("team", [1, 3, 100])
def test_every_row_reaches_its_target_shard_unchanged(spark, team):
    route = ShuffleRoute("chunk", "shard", ("keys", "counts"), team)
    rng = Random(team)
    rows = [
        (
            rng.randrange(10),
            rng.randrange(11),
            rng.randbytes(rng.randrange(9)),
            rng.randbytes(index % 2),
        )
        for index in range(200)
    ]

    def unpack_and_check_shard(shard_key: tuple, group: pa.Table) -> pa.Table:
        received = route.received(group)
        assert received["shard"].unique().to_pylist() == [shard_key[0].as_py()]
        return received

    sent = route.sent(
        pa.table(list(zip(*sorted(rows))), ["chunk", "shard", "keys", "counts"])
    )
    groups = route.delivered(spark.createDataFrame(sent, route.schema))
    result_df = groups.applyInArrow(
        unpack_and_check_shard, "chunk int, shard int, keys binary, counts binary"
    )
    assert sorted(map(tuple, result_df.collect())) == sorted(rows)


def test_relays_reduce_shuffle_row_count_at_100_tb_scale(spark):
    n_shards = 25_000_000
    hashes = np.sort(
        np.random.default_rng(0).integers(2**64, size=600_000, dtype=np.uint64)
    )
    direct = partition_by_shard(hashes, n_shards, keys=hashes.astype(np.uint32))
    assert len(direct) > 0.98 * len(hashes)
    assert (
        len(ShuffleRoute.to_shards(spark.range(0), n_shards, "keys").sent(direct))
        < len(hashes) / 100
    )


def test_shingle_sets_match_for_direct_and_relayed_shuffles(sessions):
    direct, relayed = (
        shingle_sets(
            documents(session, make_near_duplicate_rows()), 30, LinkRule()
        ).collect()
        for session in sessions
    )
    assert any(row.probes for row in direct) and sort_rows(relayed) == sort_rows(direct)


def test_language_model_scores_match_for_direct_and_relayed_shuffles(sessions):
    def fit_and_score(session) -> list:
        model = NgramModel.fit(documents(session, make_near_duplicate_rows()[10:]))
        assert model.shards >= 9
        return sorted(
            model.score(documents(session, make_near_duplicate_rows())).collect(),
            key=lambda row: repr(row[:3]),
        )

    direct, relayed = map(fit_and_score, sessions)
    assert [row[:3] for row in relayed] == [row[:3] for row in direct]
    assert [row.score for row in relayed] == pytest.approx(
        [row.score for row in direct]
    )
