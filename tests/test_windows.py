from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pytest import approx

from lurelens.operators.features import SCORING_FEATURES, FeatureSpace, align_features
from lurelens.operators.profiles import get_cluster_samples
from lurelens.operators.terms import count_terms, with_path_terms
from lurelens.operators.windows import (
    SCORING_WINDOWS,
    STATUS_CLASS_WINDOWS,
    compute_window_counters,
    build_window_slices,
    with_texts,
)
from lurelens.sources.tables import create_local_df
from tests.support import (
    timestamp_at,
    log_line,
    make_requests_df,
    collect_sorted_tuples,
)


def test_error_ratio_depends_on_window_type(spark):
    lines = [
        log_line("a", i, status=status, size=100 * i)
        for i, status in enumerate([200, 400, 404, 502], 1)
    ]
    requests = make_requests_df(spark, lines)
    scoring_row, status_class_row = (
        compute_window_counters(requests, window_type).first()
        for window_type in (SCORING_WINDOWS, STATUS_CLASS_WINDOWS)
    )
    assert (scoring_row.avg_response_size, scoring_row.std_response_size) == approx(
        (250, 129.0994)
    )
    assert (
        scoring_row.ratio_4xx,
        scoring_row.ratio_5xx,
        status_class_row.ratio_4xx,
        status_class_row.status_5xx,
    ) == (0.25, 0, 0.5, 1)


def test_window_start_is_inclusive_and_large_sizes_do_not_overflow(spark):
    lines = [
        log_line("a", 299),
        *[log_line("a", 300, size=10**18 - 1)] * 20,
        log_line("a", 599, size=0),
    ]
    windows = collect_sorted_tuples(
        compute_window_counters(make_requests_df(spark, lines)),
        "request_count",
        "std_response_size",
    )
    assert windows == [(1, 0), (21, approx(np.std([1e18] * 20 + [0], ddof=1)))]


def test_bigrams_span_request_boundaries(spark):
    lines = [
        log_line("a", 2, "/login"),
        log_line("a", 1, "/API//.env"),
        log_line("a", 1, "/"),
        log_line("b", 1, "/"),
    ]
    terms = count_terms(
        with_path_terms(build_window_slices(make_requests_df(spark, lines))),
        ["client_ip"],
    )
    assert collect_sorted_tuples(terms) == [
        ("a", term, 1) for term in (".env", ".env login", "api", "api .env", "login")
    ]


def test_features_are_fitted_only_on_training_windows(spark):
    training_lines = [
        log_line("a", 0, "/x"),
        log_line("b", 0, "/x/rare"),
        log_line("c", 0, "/"),
    ]
    slices = build_window_slices(
        make_requests_df(
            spark, [*training_lines, *[log_line("new", 0, "/rare/x", size=109)] * 2]
        )
    )
    feature_space = FeatureSpace.fit(
        slices.filter("client_ip != 'new'"), SCORING_FEATURES
    )
    assert feature_space.vocabulary == (("x", 0, 2, 2, approx(math.log(4 / 3) + 1)),)
    feature_weights = feature_space.long_form(feature_space.transform(slices))
    assert feature_weights.filter("client_ip = 'c'").count() == 14
    assert dict(
        collect_sorted_tuples(
            feature_weights.filter("client_ip = 'new' AND weight != 0"),
            "feature",
            "weight",
        )
    ) == {
        "x": 1,
        "request_count": 1,
        "status_200": 1,
        "avg_response_size": 9,
    }


def test_missing_numeric_column_raises_or_is_zero_filled(spark):
    windows = create_local_df(spark, [(None, 2)], "a double, b bigint")
    with pytest.raises(ValueError, match="columns: c"):
        align_features(windows, ["b", "c", "a"])
    with pytest.warns(UserWarning, match="columns: c"):
        assert windows.select(align_features(windows, ["b", "c", "a"], "zero")).first()[
            0
        ] == [2, 0, 0]
