"""Tests for BM25 ranking and the term-sharing DAG. All texts are synthetic."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lurelens.llm.lexical_search import Bm25, rank_documents
from lurelens.llm.shared_terms import SharingDag
from tests.llm.support import (
    Row,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    words_of,
)

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def queries(spark, rows: list[Row]):
    return (
        documents(spark, rows)
        .withColumnRenamed("doc_id", "item_id")
        .selectExpr("*", "0 AS own", "0 AS term")
    )


def brute_force_bm25(
    docs: list[Row], items: list[Row], k: int, k1: int = 20, b: int = 50
) -> list[tuple]:
    doc_terms = [
        (doc_id, term_freqs)
        for doc_id, text in docs
        if (term_freqs := Counter(words_of(text, TERM_PATTERN)))
    ]
    total_tokens = sum(term_freqs.total() for _, term_freqs in doc_terms)
    doc_freqs = Counter(term for _, term_freqs in doc_terms for term in term_freqs)
    query_terms, ranked = defaultdict(set), []
    for item_id, text in items:
        query_terms[item_id].update(words_of(text, TERM_PATTERN))

    def score(term_freqs: Counter, terms: set[str]) -> int:
        length_norm = 100 - b + b * term_freqs.total() * len(doc_terms) // total_tokens
        idf = {
            term: math.floor(
                1000 * math.log((2 * len(doc_terms) + 2) / (2 * doc_freqs[term] + 1))
            )
            for term in terms
        }
        return sum(
            idf[term]
            * (10**9 * term_freqs[term] // (1000 * term_freqs[term] + k1 * length_norm))
            for term in terms
        )

    for item_id, terms in query_terms.items():
        scored_docs = sorted(
            (-score(term_freqs, terms & term_freqs.keys()), doc_id)
            for doc_id, term_freqs in doc_terms
            if doc_id is not None
        )
        ranked += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(scored_docs[:k], 1)
            if neg_score
        ]
    return sort_rows(ranked)


def generate_skewed_texts(rng: Random, count: int, max_words: int) -> list[str]:
    vocabulary = [
        *generate_text(Random(0), 200).split(),
        "ÉTÉ",
        "été",
        "Word",
        "x-ray",
    ][::-1]
    weights = [1 / rank for rank in range(1, len(vocabulary) + 1)]
    return [
        " ".join(rng.choices(vocabulary, weights, k=rng.randint(1, max_words)))
        for _ in range(count)
    ]


def test_ranking_matches_brute_force(any_session):
    rng = Random(1)
    texts = generate_skewed_texts(rng, 200, 80)
    docs = [
        *enumerate(texts),
        *((doc_id, texts[0]) for doc_id in range(-100, 0)),
        *make_edge_case_rows(),
    ]
    items = [
        *enumerate(generate_skewed_texts(rng, 30, 25)),
        (3, "one more row"),
        (40, None),
        (41, "?!"),
        (42, "unheard"),
    ]
    items += [
        (None, "a row without an id"),
        (43, texts[0]),
        (43, texts[0]),
        (44, "größe 日本語"),
        (45, docs[-8][1]),
    ]
    result_df = rank_documents(
        documents(any_session, docs).repartition(4), queries(any_session, items), k=7
    )
    assert sort_rows(result_df.collect()) == brute_force_bm25(docs, items, 7)


def test_ranking_with_custom_parameters_and_multi_megabyte_text(spark):
    rng = Random(2)
    docs = [
        *enumerate(generate_skewed_texts(rng, 20, 30)),
        (20, " ".join(generate_skewed_texts(rng, 300, 40)) * 90 + " last"),
    ]
    items = [(0, "word LAST"), (1, "été x")]
    result_df = rank_documents(
        documents(spark, docs), queries(spark, items), k=100, model=Bm25(12, 75)
    )
    assert len(docs[-1][1]) > 3 << 20
    assert sort_rows(result_df.collect()) == brute_force_bm25(docs, items, 100, 12, 75)


def test_term_with_zero_idf_returns_no_rows(spark):
    docs_df = documents(spark, [(doc_id, "same") for doc_id in range(600)])
    assert rank_documents(docs_df, queries(spark, [(1, "same")])).isEmpty()


@pytest.mark.parametrize(
    "docs, items", [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, None)])]
)
def test_tables_without_terms_return_no_rows(spark, docs, items):
    result_df = rank_documents(documents(spark, docs), queries(spark, items))
    assert (
        result_df.columns == ["item_id", "rank", "doc_id", "score"]
        and result_df.isEmpty()
    )


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.sets(st.integers(0, 11)), min_size=1, max_size=40), st.integers(0, 99)
)
def test_dag_sums_match_direct_per_query_sums(query_terms, seed):
    rng = np.random.default_rng(seed)
    values = rng.integers(0, 3, (12, 9)) * rng.integers(1, 10**12, (12, 9))
    term_indices, doc_indices = np.nonzero(values)
    sums = SharingDag.mine(query_terms, rng.random(12) ** 2).sums(
        9, doc_indices, term_indices, values[term_indices, doc_indices]
    )
    assert sums.tolist() == [
        values[sorted(terms)].sum(axis=0).tolist() for terms in query_terms
    ]


def test_shared_terms_are_summed_once():
    preamble = range(20)
    topics = [range(20 + 5 * topic, 25 + 5 * topic) for topic in range(4)]
    query_terms = [[*preamble, *topics[index % 4], 40 + index] for index in range(100)]
    dag = SharingDag.mine(query_terms, np.full(140, 0.2))
    # Shared sets: the preamble, four topics, and the preamble with each topic. Each query adds one set and its unique term.
    assert (dag.shared_sets, dag.additions) == (9, 20 + 4 * 5 + 4 * 2 + 100 * 2)
