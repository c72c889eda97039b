"""Validate the built-in corpus jobs on the stored tables against SQL or Python references, or held-out labels."""

from __future__ import annotations

import hashlib
import math
import zlib
from collections import Counter

import duckdb
import numpy as np
import pandas as pd
import pytest

from lurelens.llm import queries, sql
from tests.llm.support import read_test_table, words_of
from tests.llm.test_licences import WORD_PATTERN
from tests.llm.test_personal_data import find_reference_spans
from tests.support import assert_same_rows, data_dir, running

STATEMENTS = {
    queries.near_duplicate_classes: sql.NEAR_DUPLICATE_CLASSES,
    queries.line_dedup: sql.LINE_DEDUP,
    queries.ranked_documents: sql.RANKED_DOCUMENTS,
}
QUERIES = [
    *STATEMENTS,
    queries.toxicity_scores,
    queries.source_mixture,
    queries.personal_data_spans,
    queries.nearest_neighbours,
    queries.language_model_scores,
    queries.licence_scan,
    queries.benchmark_contamination,
    queries.shuffled_shards,
]


@pytest.fixture(scope="module")
def table_of(spark):
    with running(spark, data_dir("sf0.01"), QUERIES) as results:
        yield results


@pytest.fixture(scope="module")
def per_document(table_of):
    def join_documents(query) -> pd.DataFrame:
        result = (
            table_of(query)
            .to_pandas()
            .merge(read_test_table("documents"), on="doc_id", validate="1:1")
        )
        assert len(result) == len(read_test_table("documents"))
        return result

    return join_documents


def assign_folds(df: pd.DataFrame, num_folds: int) -> pd.Series:
    return df.doc_id.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % num_folds)


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_reference_sql(table_of, query):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir('sf0.01')}/{name}.parquet").create_view(
                name
            )
        assert_same_rows(
            table_of(query), connection.sql(STATEMENTS[query]).to_arrow_table()
        )


def test_personal_data(per_document):
    for row in per_document(queries.personal_data_spans).itertuples():
        reference_spans = find_reference_spans(row.text)
        span_strings, kind_counts = [
            ":".join(map(str, span)) for span in reference_spans
        ], Counter(kind for kind, _, _ in reference_spans)
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        )
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [
            kind_counts[kind] for kind in queries.STRICT_KINDS
        ]
        assert set(span_strings) <= set(row.spans.split(","))
        assert ("secret" in row.spans) == ("token =" in row.text.lower())
        assert not row.spans or any(map(str.isdigit, row.text))


def test_nearest_neighbours(table_of):
    matrix = np.stack(
        read_test_table("embeddings").sort_values("vec_id").embedding
    ).astype(float)
    recalls = []
    for query_id, hits in (
        table_of(queries.nearest_neighbours).to_pandas().groupby("query_id")
    ):
        distances = np.linalg.norm(matrix - matrix[query_id], axis=1)
        assert list(hits.score) == pytest.approx(distances[hits.vec_id], rel=1e-12)
        recalls.append(np.isin(distances.argsort()[1:11], hits.vec_id).mean())
    assert len(recalls) == len(matrix[::100]) and np.mean(recalls) >= 0.9


def test_toxicity_on_held_out_labels(per_document):
    scored = per_document(queries.toxicity_scores)
    assert (
        scored.held_out.equals(assign_folds(scored, 5) == 0)
        and scored.score.between(0, 1).all()
    )
    assert (scored.predicted == (scored.score >= 0.5)).all()
    positive_rates = (
        scored[scored.held_out]
        .merge(read_test_table("labels"), on="doc_id")
        .groupby("toxic")
        .predicted.mean()
    )
    assert positive_rates[0] <= 0.05 and positive_rates[1] >= 0.6


def test_language_model(per_document):
    scored = per_document(queries.language_model_scores)
    assert scored.held_out.equals(assign_folds(scored, 7) == 2)
    counts = Counter(
        token
        for text in scored.text[~scored.held_out]
        for token in [*words_of(text), ""]
    )
    smoothed_total = counts.total() + len(counts) + 1
    assert set(scored.train_tokens) == {counts.total()}
    for row in scored.itertuples():
        token_counts = [counts[token] for token in [*words_of(row.text), ""]]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((count + 1) / smoothed_total) for count in token_counts)
        )
    assert (
        scored.base_score[scored.held_out].sum()
        < scored.score[scored.held_out].sum()
        < 0
    )


def test_licence_scan(per_document):
    for row in per_document(queries.licence_scan).itertuples():
        words = words_of(row.text, WORD_PATTERN)
        phrases = [
            (notice.label, notice.text.split()) for notice in queries.LICENCE_PHRASES
        ]
        matches = [
            (pos, label)
            for pos in range(len(words))
            for label, phrase in phrases
            if words[pos : pos + len(phrase)] == phrase
        ]
        assert (row.n_words, row.n_base) == (len(words), len(matches))
        assert row.base_labels == ",".join(sorted({label for _, label in matches}))
        assert (
            (row.first_word, row.last_word) == (matches[0][0], matches[-1][0])
            if matches
            else pd.isna(row.first_word)
        )
        assert ("gpl-3" in row.labels) == (
            "general public license version 3" in " ".join(words)
        )
        assert (row.score > 0) == bool(row.labels)


def test_source_mixture_matches_target_weights(table_of):
    mixed = table_of(queries.source_mixture).to_pandas()
    leaves = mixed.groupby(["domain", "lang", "source"]).agg(
        budget=("leaf_budget", "first"),
        taken=("n_tokens", "sum"),
        longest=("n_tokens", "max"),
    )
    assert (leaves.taken - leaves.budget).between(0, leaves.longest - 1).all()
    shares = leaves.budget.groupby("domain").sum() / sum(
        len(words_of(text)) for text in read_test_table("documents").text
    )
    assert shares.to_dict() == pytest.approx(queries.DOMAIN_WEIGHTS, abs=1e-3)
    assert (
        set(mixed.epoch) == {0, 1} and not mixed.duplicated(["doc_id", "epoch"]).any()
    )


def test_benchmark_contamination(per_document):
    def normalize(text: str) -> str:
        return " ".join(words_of(text.casefold(), WORD_PATTERN))

    items = {
        item.item_id: normalize(item.text)
        for item in read_test_table("benchmark").itertuples()
    }
    result = per_document(queries.benchmark_contamination)
    expected = [
        ",".join(str(item_id) for item_id, item in items.items() if item in text)
        for text in result.text.map(normalize)
    ]
    assert (
        list(result["items"]) == expected
        and list(result.contaminated) == list(map(bool, expected))
        and any(expected)
    )


def test_shuffled_shards(per_document):
    sharded = per_document(queries.shuffled_shards)
    assert sorted(sharded.slot * queries.SHARDS + sharded.shard) == list(
        range(len(sharded))
    )
    assert list(sharded["size"]) == [len(text.encode()) + 8 for text in sharded.text]
    assert list(sharded.text_crc32) == [
        zlib.crc32(text.encode()) for text in sharded.text
    ]
