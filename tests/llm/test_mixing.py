from __future__ import annotations

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from lurelens.llm.mixing import (
    MixtureLevel,
    MixtureConfig,
    allocate_leaf_budgets,
    mix_documents,
)
from lurelens.sources.tables import create_local_df
from tests.llm.support import documents, sort_rows, make_edge_case_rows, words_of

EXTRA_FIELDS = ", domain string, source string"


def make_mixture_levels() -> list[MixtureLevel]:
    return [
        MixtureLevel(F.col("domain"), {"books": 3, "spam": 0}),
        MixtureLevel(F.col("source"), {"big": 2}),
    ]


@pytest.mark.parametrize(
    "tokens, expected",
    [
        pytest.param(
            120,
            {"books/big": 60, "books/small": 30, "web/big": 20, "web/": 10},
            id="plenty",
        ),
        pytest.param(
            400,
            {"books/big": 250, "books/small": 50, "web/big": 67, "web/": 33},
            id="siblings first",
        ),
        pytest.param(
            950,
            {"books/big": 300, "books/small": 50, "web/big": 400, "web/": 200},
            id="then the ancestors",
        ),
        pytest.param(
            9999,
            {"books/big": 300, "books/small": 50, "web/big": 900, "web/": 900},
            id="all runs out",
        ),
    ],
)
def test_reallocates_shortfall_to_siblings_before_ancestors(spark, tokens, expected):
    supply_rows = [
        (["books", "big"], 300),
        (["books", "small"], 50),
        (["web", "big"], 900),
        (["web", None], 900),
    ]
    supply_rows += [(["spam", "big"], 500), (["bare", "big"], 0)]
    supply_df = create_local_df(spark, supply_rows, "leaf array<string>, tokens bigint")
    budgets = allocate_leaf_budgets(
        supply_df, MixtureConfig(make_mixture_levels(), tokens)
    ).collect()
    budget_by_path = {
        f"{row.leaf[0]}/{row.leaf[1] or ''}": row.budget for row in budgets
    }
    assert budget_by_path == expected | {"spam/big": 0, "bare/big": 0}


def compute_reference_budgets(
    supply: dict[tuple, int], weights: list[dict], budget: float, depth: int = 0
) -> dict:
    """Split the budget recursively by weight, capping each child at its supply and reallocating the excess to siblings."""
    if depth == len(weights):
        return dict.fromkeys(supply, budget)
    pending = {leaf[depth]: {} for leaf in supply}
    allocations = {}
    for leaf, tokens in supply.items():
        pending[leaf[depth]][leaf] = tokens
    while pending:
        child = min(
            pending, key=lambda name: sum(pending[name].values()) / weights[depth][name]
        )
        share = (
            budget
            * weights[depth][child]
            / sum(weights[depth][other] for other in pending)
        )
        share = min(share, sum(pending[child].values()))
        allocations = allocations | compute_reference_budgets(
            pending.pop(child), weights, share, depth + 1
        )
        budget = budget - share
    return allocations


@pytest.mark.parametrize("share", [0.1, 0.6])
def test_budgets_match_recursive_reference(spark, share):
    rng = Random(4)
    weights = [{name: rng.uniform(0.2, 3) for name in "abcd"} for _ in range(3)]
    supply = {
        tuple(rng.choices("abcd", k=3)): int(10 ** rng.uniform(2, 6)) for _ in range(45)
    }
    config = MixtureConfig(
        [MixtureLevel(F.lit(""), level_weights) for level_weights in weights],
        int(share * sum(supply.values())),
    )
    budgets = allocate_leaf_budgets(
        create_local_df(spark, supply.items(), "leaf array<string>, tokens bigint"),
        config,
    ).collect()
    expected = compute_reference_budgets(supply, weights, config.tokens)
    assert {tuple(row.leaf): row.budget for row in budgets} == pytest.approx(
        expected, abs=1
    )


def test_each_leaf_samples_in_seeded_epoch_order_until_budget_is_met(any_session):
    rng = Random(1)
    leaves = (
        [("web", "big")] * 300
        + [("books", "big")] * 70
        + [("books", "small")] * 5
        + [("spam", "big")] * 9
    )
    rows = [
        (doc_id, "word " * rng.randrange(400), *leaf)
        for doc_id, leaf in enumerate(leaves)
    ]
    rows += [(1000 + i, "two words", "web", f"site {i}") for i in range(25)]
    docs = documents(
        any_session,
        [*rows, *((*row, None, None) for row in make_edge_case_rows())],
        EXTRA_FIELDS,
    )
    mixed = mix_documents(
        docs, MixtureConfig(make_mixture_levels(), share=0.4, max_epochs=3, seed=5)
    ).collect()
    budgets = {tuple(row.leaf): row.budget for row in mixed}

    sort_keys = F.array(
        *(
            F.xxhash64(F.lit(5), F.lit(epoch), F.xxhash64("doc_id", "text"))
            for epoch in range(3)
        )
    )
    keyed_docs = docs.select(F.struct("*"), sort_keys).collect()
    expected = []
    for leaf, budget in budgets.items():
        leaf_docs = [
            (document, sort_keys)
            for document, sort_keys in keyed_docs
            if (document.domain, document.source) == leaf
        ]
        leaf_tokens = sum(len(words_of(document.text)) for document, _ in leaf_docs)
        for epoch in range(3):
            remaining = budget - epoch * leaf_tokens
            last_key = None
            for document, sort_keys in sorted(
                leaf_docs, key=lambda pair: pair[1][epoch]
            ):
                if (
                    remaining > 0
                    or sort_keys[epoch] == last_key
                    or budget >= (epoch + 1) * leaf_tokens
                ):
                    expected.append((document, epoch))
                    remaining = remaining - len(words_of(document.text))
                    last_key = sort_keys[epoch]
    assert sort_rows((row.document, row.epoch) for row in mixed) == sort_rows(expected)
    total_tokens = sum(len(words_of(document.text)) for document, _ in keyed_docs)
    assert sum(budgets.values()) == pytest.approx(0.4 * total_tokens, abs=len(budgets))
    row_counts = Counter(tuple(row.leaf) for row in mixed)
    assert (
        row_counts["books", "small"] == 15
        and 0 < row_counts["web", "big"] < 300
        and row_counts["spam", "big"] == 0
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        mix_documents(
            documents(spark, [], EXTRA_FIELDS),
            MixtureConfig(make_mixture_levels(), tokens=10),
        ).collect()
        == []
    )
