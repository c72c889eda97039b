from __future__ import annotations

from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from lurelens.functions.periods import Period
from lurelens.sources.models import ModelStore
from lurelens.sources.revisions import RevisionTable
from lurelens.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)
from tests.support import timestamp_at, collect_sorted_tuples


def rows(spark, first_id: int, last_id: int, note: str):
    return spark.range(first_id, last_id + 1).selectExpr(
        "id", "timestamp_seconds(id) AS ts", f"'{note}' AS note"
    )


def table(spark, root, key) -> RevisionTable:
    return RevisionTable(
        spark, str(root), "id bigint, ts timestamp, note string", key, time="ts"
    )


@pytest.mark.parametrize(
    ("key", "expected"), [(None, "1a 2a 2b 3b"), (("id",), "1a 2b 3b"), ((), "2b 3b")]
)
def test_table_key_selects_append_upsert_or_overwrite(spark, tmp_path, key, expected):
    revision_table = table(spark, tmp_path, key)
    assert revision_table.read().isEmpty()
    revision_table.write(rows(spark, 1, 2, "a"))
    revision_table.write(rows(spark, 2, 3, "b"))
    assert [
        f"{row_id}{note}"
        for row_id, note in collect_sorted_tuples(revision_table.read(), "id", "note")
    ] == expected.split()


def test_failed_replayed_and_empty_writes_add_no_rows(spark, tmp_path):
    revision_table = table(spark, tmp_path, None)
    with pytest.raises(Exception, match="lost"):
        revision_table.write(
            rows(spark, 1, 9, "a").withColumn(
                "note", F.expr("if(id < 9, note, raise_error('lost'))")
            ),
            "t",
        )
    assert revision_table.write(rows(spark, 1, 1, "b"), "t") == revision_table.write(
        rows(spark, 1, 1, "c"), "t"
    )
    assert revision_table.write(rows(spark, 1, 0, "d")) is None
    assert collect_sorted_tuples(revision_table.read(), "note") == [("b",)]


def test_read_by_period_prunes_partitions(spark, tmp_path):
    revision_table = table(spark, tmp_path / "with space", None)
    revision_table.write(rows(spark, -9, -1, "backlog"), "backlog")
    revision_table.write(rows(spark, 0, 9, "old"), "old")
    revision_table.write(rows(spark, 3898, 3901, "new"), "new")
    recent = revision_table.read(Period.between(3900, 3900))
    assert collect_sorted_tuples(recent, "id") == [(3900,), (3901,)]
    assert all("period=1970-01-01T01" in path for path in recent.inputFiles())
    assert revision_table.read(Period.between(-1, 0)).count() == 19


def test_sparse_period_excludes_timestamps_in_gaps(spark):
    period = Period(range(-500, 500, 3))
    timestamps = spark.range(-600, 600).selectExpr(
        "id", "timestamp(300 * id + 7) AS ts"
    )
    assert collect_sorted_tuples(timestamps.filter(period.holds("ts")), "id") == [
        (slot,) for slot in sorted(period)
    ]
    assert Period([5]).widened(1, 301) == {4, 5, 6, 7} and Period([-1]).rounded(
        900
    ) == {-3, -2, -1}


def test_intermediate_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_path = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert (
            scoped_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and scoped_path.exists()
        )
    assert not scoped_path.exists() and outer_df.count() == 3


def test_model_versions(spark, models, tmp_path):
    model = models.load()
    store = ModelStore(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        store.load()
    first = store.publish(model, timestamp_at(10**9))
    with pytest.raises(FileExistsError):
        store.publish(model, timestamp_at(10**9))
    with pytest.raises(Exception, match="lost"):
        store.publish(
            replace(
                model, top_paths=model.top_paths.filter("raise_error('lost') IS NULL")
            )
        )
    assert store.load().version == first.version

    second = store.publish(
        replace(
            model, exemplars=model.exemplars.limit(2), parameters={"note": "smaller"}
        )
    )
    assert store.versions() == [first.version, second.version]
    assert (store.load().exemplars.count(), store.load().parameters) == (
        2,
        {"note": "smaller"},
    )
    assert (
        store.load(first.version).exemplars.count(),
        store.load(first.version).space,
    ) == (9, model.space)


def test_materialization_metrics_include_filtered_out_rows(spark):
    materialized, count, max_id = materialize_with_metrics(
        spark.range(10), F.count("*"), F.max("id"), keep=F.col("id") < 2
    )
    assert (collect_sorted_tuples(materialized), count, max_id) == ([(0,), (1,)], 10, 9)
