from __future__ import annotations

import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_array_equal
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurelens.operators.lookup import look_up
from lurelens.operators.ordering import exact_percentile, number_rows, running_sum
from lurelens.operators.scoring import apply_noise_threshold
from lurelens.sources.tables import create_local_df
from tests.support import to_sorted_pandas, assert_same_rows, collect_sorted_tuples


def skewed(spark: SparkSession) -> DataFrame:
    """Return a skewed DataFrame in which half the rows share one key and many values are duplicated."""
    return spark.range(300).selectExpr(
        "if(id % 2 = 0, 0, id % 23) AS key", "id", "pow(id * 7 % 61, 2) AS value"
    )


def test_rows_are_numbered_across_range_partitions(tight):
    assert collect_sorted_tuples(
        number_rows(tight.range(100), [F.desc("id")], "place")
    ) == [(n, 100 - n) for n in range(100)]
    assert number_rows(tight.range(0), ["id"], "place").isEmpty()


def test_running_sum(any_session):
    result = to_sorted_pandas(
        running_sum(skewed(any_session), ["key"], ["id"], "value", "total")
    )
    assert len(result) == 300
    assert_array_equal(result.total, result.groupby("key").value.cumsum())


@pytest.mark.parametrize("how", ["inner", "left"])
def test_look_up_with_skewed_key_matches_plain_join(any_session, how):
    skewed_df = skewed(any_session).withColumn("key", F.expr("nullif(key, 3)"))
    lookup_df = any_session.range(15).selectExpr(
        "nullif(id, 3) AS key", "id * 10 AS found"
    )
    assert_same_rows(
        look_up(skewed_df, lookup_df, "key", how), skewed_df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_exact_percentile(any_session, keys):
    pdf = to_sorted_pandas(skewed(any_session))
    expected = (
        pdf.groupby("key").value.quantile(0.85)
        if keys
        else [np.percentile(pdf.value, 85)]
    )
    assert_allclose(
        [
            row[-1]
            for row in collect_sorted_tuples(
                exact_percentile(skewed(any_session), keys, "value", 0.85)
            )
        ],
        expected,
    )


def test_noise_threshold_does_not_flag_single_or_equal_distances(spark):
    rows = [
        ("mixed", 0.1),
        ("mixed", 0.2),
        ("mixed", 0.9),
        ("lone", 1.5),
        *[("equal", 0.3)] * 7,
    ]
    assignments = create_local_df(
        spark, rows, "run string, distance double"
    ).withColumn("cluster_id", F.lit(4))
    noise = apply_noise_threshold(assignments, ["run"]).where("cluster_id = -1")
    assert collect_sorted_tuples(noise, "run", "distance", "threshold") == [
        ("mixed", 0.9, pytest.approx(0.69))
    ]
    assert collect_sorted_tuples(
        apply_noise_threshold(assignments, threshold=0.3).where("gated"), "distance"
    ) == [(0.9,), (1.5,)]
