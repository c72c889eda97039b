from __future__ import annotations

from lurelens.operators.labelling import (
    UNMATCHED_LABEL,
    UNSEEN_LABEL,
    label_clusters,
    count_predicted_labels,
    rate_severity,
    score_rules,
)
from lurelens.operators.profiles import (
    approximate_top_paths,
    cluster_sizes,
    endpoint_matrix,
    pivot_endpoint_matrix,
)
from lurelens.sources.rules import RULE_SCHEMA, default_rules
from lurelens.sources.tables import create_local_df
from tests.support import to_sorted_pandas, collect_sorted_tuples

HIT_SCHEMA = "cluster_id bigint, http_path string, hits bigint"

# Each case: (hits per path, expected built-in rules by rule_order with the best match first, expected confidence).
KNOWN_CLUSTERS = [
    ({"/cgi-bin/.%0e/bin/sh": 47, "/cgi-bin/%%0%0/bin/sh": 4, "/": 38}, [9], 0.723),
    (
        {
            "/.git/config": 92,
            "/private/.git/config": 8,
            "/admin/.git/config": 8,
            "/geoserver/web/": 33,
        }
        | {"/webui/": 9, "/geoserver/wfs": 1, "/.env": 13, "/favicon.ico": 2, "/": 7},
        [4, 10, 3],
        0.774,
    ),
    ({"/favicon.ico": 133, "/robots.txt": 5, "/": 68}, [14], 0.82),
    ({"/": 232}, [], 0),
    (
        {"/ws.php": 2, "/adminfuns.php": 2, "/.streamlit/secrets.toml": 2, "/": 132},
        [11, 13],
        0.029,
    ),
    (
        {
            "/developmentserver/metadatauploader": 6,
            "/autodiscover/autodiscover.json": 4,
            "/": 136,
        }
        | {
            "/ecp/Current/exporttool/": 2,
            "/status-page/env.js": 2,
            "/+CSCOE+/logon.html": 2,
        },
        [8, 3, 6],
        0.229,
    ),
    (
        {"/wp-admin.php": 2, "/archivarix.cms.php": 2, "/ss.php": 2, "/": 162},
        [11],
        0.036,
    ),
    (
        {
            "/goform/formJsonAjaxReq": 1,
            "/vpnsvc/connect.cgi": 1,
            "/GponForm/diag_Form": 1,
            "/": 126,
        },
        [7, 12],
        0.023,
    ),
]


def test_built_in_rules_label_known_clusters(spark):
    rules = default_rules(spark)
    labels_by_rule = dict(rules.select("rule_order", "label").collect())
    hits = [
        (cluster_id, *entry)
        for cluster_id, (paths, _, _) in enumerate(KNOWN_CLUSTERS)
        for entry in paths.items()
    ]
    labelled = to_sorted_pandas(
        label_clusters(create_local_df(spark, hits, HIT_SCHEMA), rules)
    )
    for row, (_, expected_rules, confidence) in zip(
        labelled.itertuples(), KNOWN_CLUSTERS, strict=True
    ):
        assert row.cluster_label == (
            labels_by_rule[expected_rules[0]] if expected_rules else UNMATCHED_LABEL
        )
        assert (row.label_conf, row.secondary_labels) == (
            confidence,
            "; ".join(labels_by_rule[rule_order] for rule_order in expected_rules[1:]),
        )
    assert labelled.matched_patterns[6] == r"\.php$, ms\.php"


def test_null_and_invalid_patterns_match_nothing(spark):
    rows = [
        (1, "odd", [None, "(", "É'", "x"], 1, "Review", None, None),
        (2, "empty", [], 1, None, "High", None),
    ]
    rules = create_local_df(spark, rows, RULE_SCHEMA)
    hits = create_local_df(spark, [(0, "/(é'x", 3), (1, "/", 1)], HIT_SCHEMA)
    assert collect_sorted_tuples(
        score_rules(hits, rules), "cluster_id", "rule_order", "matched_patterns"
    ) == [(0, 1, "É'")]
    rated = rate_severity(label_clusters(hits, rules), rules)
    assert collect_sorted_tuples(
        rated, "severity", "severity_rank", "ticket_priority"
    ) == [("LOW", 3, "Low"), ("Review", 99, None)]

    assignments = create_local_df(spark, [(0,), (1,), (1,), (-1,)], "cluster_id bigint")
    counts = count_predicted_labels(assignments, label_clusters(hits, rules.limit(0)))
    assert collect_sorted_tuples(counts) == [
        (UNMATCHED_LABEL, 3, 2),
        (UNSEEN_LABEL, 1, 1),
    ]
    assert collect_sorted_tuples(cluster_sizes(assignments)) == [
        (-1, 1, 0.25),
        (0, 1, 0.25),
        (1, 2, 0.5),
    ]


def test_endpoint_matrix_pivot_is_case_sensitive(spark):
    matrix = endpoint_matrix(
        create_local_df(
            spark, [(0, "/a.b", 3), (0, "/A.B", 1), (-1, "/c", 9)], HIT_SCHEMA
        )
    )
    pivoted = pivot_endpoint_matrix(matrix, "row_pct")
    assert pivoted.columns == ["cluster_id", "1 /a.b", "2 /A.B"]
    assert sorted(map(tuple, pivoted.collect())) == [(-1, None, None), (0, 75, 25)]


def test_approximate_top_paths_finds_heavy_hitters_in_high_cardinality_data(spark):
    path_expr = "if(id % 2 = 0 AND id % 3 = 0, concat('/hot', bit_count(id)), concat('/rare', id)) AS http_path"
    window_key_exprs = [
        "string(id % 2) AS client_ip",
        "timestamp_seconds(0) AS window_start",
    ]
    requests = spark.range(150_000).selectExpr(*window_key_exprs, path_expr)
    assignments = requests.selectExpr(
        "client_ip", "window_start", "bigint(client_ip) AS cluster_id"
    ).distinct()
    estimate = to_sorted_pandas(approximate_top_paths(requests, assignments))
    exact_counts = dict(
        requests.where("http_path LIKE '/hot%'").groupBy("http_path").count().collect()
    )
    assert estimate.groupby("cluster_id").http_path.nunique().tolist() == [50, 50]
    assert all(
        abs(row.hits - exact_counts.get(row.http_path, 1)) <= 75
        for row in estimate.itertuples()
    )
    assert {path for path, hits in exact_counts.items() if hits > 150} <= set(
        estimate.http_path
    )
