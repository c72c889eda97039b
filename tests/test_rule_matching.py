"""Test that prefiltering rules by their required regex literals does not change match results."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lurelens.functions.regex_literals import required_literals
from lurelens.operators.labelling import match_rules
from lurelens.sources.scratch import materialize
from lurelens.sources.tables import create_local_df
from tests.support import collect_sorted_tuples

RULE_PATTERNS_SCHEMA = "rule_order bigint, patterns array<string>"

REGEX_ATOMS = st.sampled_from(
    ["a", "B", "ab", "/", r"\.", ".", r"\d", "[ab|(]", r"[^\]a]", "é", ""]
)
REGEX_QUANTIFIERS = st.sampled_from(
    ["", "", "", "?", "*", "+", "+?", "{2}", "{0,2}", "{1,}"]
)
REGEX_PATTERNS = st.recursive(
    REGEX_ATOMS | st.builds("{}{}".format, REGEX_ATOMS.filter(bool), REGEX_QUANTIFIERS),
    lambda inner: st.lists(inner, min_size=2, max_size=4).map("".join)
    | st.builds("{}|{}".format, inner, inner)
    | st.builds(
        "{}{}){}".format, st.sampled_from(["(", "(?:"]), inner, REGEX_QUANTIFIERS
    ),
    max_leaves=8,
)


@pytest.mark.parametrize(
    ("pattern", "literals"),
    [
        (r"^/WP-admin\b", ["/wp-admin"]),
        (r"\.env(\.|$)", [".env"]),
        (r"/(api|nodeapi)/x?", ["api", "nodeapi"]),
        (r"cgi-bin/.*bin/sh", ["cgi-bin/"]),
        (r"logins?\.jsp", ["login"]),
        (r"(optional-and-long)?/id", ["/id"]),
        (r"long-enough|\d+", [""]),
        (r"\Qliteral|.\E", [""]),
        (r"(?!admin)user", [""]),
        (r"\x41bcdef", [""]),
    ],
)
def test_required_literals(pattern, literals):
    assert required_literals(pattern) == literals


@settings(deadline=None, max_examples=300)
@given(REGEX_PATTERNS, st.data())
def test_every_match_contains_a_required_literal(pattern, data):
    matching_text = data.draw(
        st.from_regex(pattern, fullmatch=True, alphabet="abB/.1|(é")
    )
    assert any(
        literal in matching_text.lower() for literal in required_literals(pattern)
    )


def test_edge_case_patterns_and_paths_match_brute_force_results(any_session):
    patterns = [
        [None, "(", r"\.php$", "x"],
        ["^$"],
        [r"\p{Lu}\Qé.\E"],
        ["/kiosk"],
        ["/ÉTÉ"],
        ["😀+/admin/"],
        [""],
    ]
    paths = [
        "",
        None,
        "/X.PHP",
        "/x",
        "/\N{KELVIN SIGN}ıoſk",
        "/été.",
        "/a" * 20_000 + "😀/ADMIN/",
    ]
    rules = create_local_df(
        any_session, [*enumerate(patterns), (9, [])], RULE_PATTERNS_SCHEMA
    )
    paths = create_local_df(
        any_session, [(path,) for path in paths], "http_path string"
    )
    expected = {}
    for order, rule_patterns in enumerate(patterns):
        for pattern in (
            pattern for pattern in reversed(rule_patterns) if pattern not in (None, "(")
        ):
            expected |= {
                (path, order): pattern
                for (path,) in paths.where(paths[0].rlike(f"(?iU){pattern}")).collect()
            }
    assert {order for _, order in expected} == set(range(len(patterns)))
    assert collect_sorted_tuples(match_rules(paths, rules)) == sorted(
        (*key, pattern) for key, pattern in expected.items()
    )


def test_large_rule_set_uses_single_scan_without_collecting_to_driver(
    spark, monkeypatch, capsys
):
    patterns = [
        [rf"^/wp-content/plugins/(shop{number}|cart{number})/.*\.php$"]
        for number in range(10_000)
    ]
    input_paths = [
        f"/wp-content/plugins/Cart{number}/{name}"
        for number in range(0, 12_000, 97)
        for name in ("a.php", "b")
    ]
    paths = materialize(
        create_local_df(spark, [(path,) for path in input_paths], "http_path string")
    )
    with monkeypatch.context() as patch:
        for action in ("collect", "toArrow", "toPandas", "toLocalIterator"):
            patch.setattr(type(paths), action, None)
        matched = match_rules(
            paths, create_local_df(spark, enumerate(patterns), RULE_PATTERNS_SCHEMA)
        )
    matched.explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("struct<http_path:string>") == 1
        and "NestedLoop" not in plan
        and "Cartesian" not in plan
    )
    path_rule_pairs = (
        (path, int(re.search(r"\d+", path)[0]))
        for path in input_paths
        if path.endswith(".php")
    )
    assert collect_sorted_tuples(matched, "http_path", "rule_order") == sorted(
        pair for pair in path_rule_pairs if pair[1] < 10_000
    )
