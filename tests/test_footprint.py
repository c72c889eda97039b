"""Tests for the storage, shuffle and memory footprint of jobs over many windows or vectors."""

from __future__ import annotations

import re

import numpy as np
import pytest

from lurelens.limits import (
    BLOCK_VECTORS,
    BROADCAST_NUMBERS,
    LIST_REQUESTS,
    TASK_BYTES,
    TINY_BYTES,
)
from lurelens.operators import blocks, windows
from lurelens.operators.density import DensityParams, cluster_by_density
from lurelens.operators.regions import Regions
from lurelens.operators.scoring import ExemplarIndex
from lurelens.operators.windows import WINDOW_KEY, join_windows, build_window_slices
from lurelens.sources import filesystem
from lurelens.sources.models import ModelStore
from lurelens.sources.scratch import materialize, scratch_path, scratch_scope
from tests import brute_force
from tests.support import (
    to_sorted_pandas,
    log_line,
    make_requests_df,
    collect_sorted_tuples,
    make_vectors_df,
)


@pytest.fixture
def session(spark):
    """Return a session with limits low enough that a few hundred vectors span many cells."""
    session = spark.newSession()
    session.conf.set(BLOCK_VECTORS.setting, 120)
    session.conf.set(BROADCAST_NUMBERS.setting, 1)
    return session


@pytest.fixture
def stops(monkeypatch) -> list[list[int]]:
    """Record the number of cells each query probes, per call to `Regions.meet`."""
    counts, original_join = [], Regions.meet

    def join_spy(regions, queries, *args):
        counts.append(
            [
                int.from_bytes(row.stops).bit_count()
                for row in queries.select("stops").collect()
            ]
        )
        return original_join(regions, queries, *args)

    monkeypatch.setattr(Regions, "meet", join_spy)
    return counts


def count_leftover_tables(spark, job) -> int:
    with scratch_scope(spark):
        job()
        return len(filesystem.list_names(spark, scratch_path(spark).rpartition("/")[0]))


def test_saved_index_stores_vectors_once(session):
    saved = ExemplarIndex(make_vectors_df(session, np.eye(4), range(4)), 4).for_saving()
    assert [
        name for name, table in saved.tables.items() if "vector" in table.columns
    ] == ["members"]


def test_publishing_leaves_no_intermediate_table(spark, models, tmp_path):
    assert (
        count_leftover_tables(
            spark, lambda: ModelStore(spark, str(tmp_path)).publish(models.load())
        )
        == 0
    )


def test_clustering_leaves_only_label_tables(spark):
    vectors = make_vectors_df(spark, np.random.default_rng(2).normal(size=(40, 3)))
    assert (
        count_leftover_tables(
            spark, lambda: cluster_by_density(vectors, 3, DensityParams(5, 2)).count()
        )
        == 2
    )


def test_window_paths_are_aggregated_once(spark, monkeypatch, capsys):
    original_materialize = windows.materialize
    monkeypatch.setattr(
        windows,
        "materialize",
        lambda df: df.explain("formatted") or original_materialize(df),
    )
    slices = build_window_slices(
        make_requests_df(spark, [log_line("a", 0, path) for path in ("/x", "/y", "/x")])
    )
    assert collect_sorted_tuples(slices, "unique_paths", "unique_methods") == [(2, 1)]
    plan = capsys.readouterr().out
    assert (
        plan.count("partial_collect_list") == 1 and "collect_set(http_path" not in plan
    )


def test_worker_receives_probe_mask_for_its_region_only(session, monkeypatch):
    mask_sizes = []
    original_join = blocks.meet_in_cells

    def join_spy(queries, *args, **kwargs):
        mask_sizes.extend(len(row.stops) for row in queries.select("stops").collect())
        return original_join(queries, *args, **kwargs)

    monkeypatch.setattr(blocks, "meet_in_cells", join_spy)
    session.conf.set(BLOCK_VECTORS.setting, 20)
    train_vectors, query_vectors = (
        np.random.default_rng(count).normal(size=(count, 8)) for count in (800, 50)
    )
    index = ExemplarIndex(make_vectors_df(session, train_vectors, range(800)), 8)
    matches = to_sorted_pandas(
        index.nearest(make_vectors_df(session, query_vectors)).drop("fingerprint")
    )
    assert list(matches.cluster_id) == list(
        brute_force.cosine_distances(query_vectors, train_vectors).argmin(axis=1)
    )
    assert 8 * max(mask_sizes) <= index.for_saving().tables["level0"].count() / 2


@pytest.mark.parametrize(
    "how, clients", [("inner", "ac"), ("left", "abc"), ("left_anti", "b")]
)
def test_join_windows_does_not_shuffle_array_columns_of_large_inputs(
    session, capsys, how, clients
):
    for limit, value in {TASK_BYTES: 500, TINY_BYTES: 0, LIST_REQUESTS: 2}.items():
        session.conf.set(limit.setting, value)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    lines = [
        log_line(client, second, f"/{client}") for second, client in enumerate("aabccc")
    ]
    slices = build_window_slices(make_requests_df(session, lines))
    joined = join_windows(
        slices,
        materialize(slices.where("client_ip != 'b'").select(*WINDOW_KEY).distinct()),
        how,
    )
    requested_paths = collect_sorted_tuples(joined.selectExpr("explode(paths)"))
    assert requested_paths == [
        (f"/{client}",) for client in "aabccc" if client in clients
    ]
    joined.explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    assert exchange_inputs and not any(
        "paths" in columns for columns in exchange_inputs
    )
    assert not session.catalog.listTables(pattern="lurelens_*")
