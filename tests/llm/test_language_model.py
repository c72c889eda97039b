from __future__ import annotations

import math
from collections import Counter
from random import Random

import numpy as np
import pytest

from lurelens.llm.bloom import build_bloom_filter, quantize_counts, probe_levels
from lurelens.llm.language_model import NgramModel
from tests.llm.support import documents, make_edge_case_rows, generate_text, words_of
from tests.support import to_sorted_pandas, data_dir

END_TOKEN = " "


def quantize_count(count: int) -> float:
    return (3 * 2 ** (count.bit_length() - 1) - 1) / 2 if count else 0


def test_bloom_filter_never_undercounts_and_rarely_overcounts():
    rng = np.random.default_rng(0)
    keys = rng.integers(2**64, size=40_000, dtype=np.uint64)
    counts = rng.zipf(1.5, 40_000)
    counts[20_000:] = 0
    blocks = build_bloom_filter(keys[:20_000], counts[:20_000], 12)
    level_errors = probe_levels(
        keys, blocks, np.zeros_like(counts), np.full_like(counts, len(blocks))
    ) - quantize_counts(counts)
    assert level_errors.min() == 0 and 0 < (level_errors > 0).mean() < 0.015


@pytest.mark.parametrize("order", [2, 3])
def test_scores_match_reference_implementation(any_session, order):
    rng = Random(order)
    vocabulary = generate_text(rng, 30).split()
    texts = [
        " ".join(rng.choices(vocabulary, range(30), k=rng.randrange(60)))
        for _ in range(60)
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    train_rows, counts = rows[10:-4], Counter()
    for _, text in train_rows:
        tokens = (END_TOKEN, *words_of(text), END_TOKEN)
        for size in range(1, order + 1):
            counts.update(
                tokens[end - size : end] for end in range(max(size, 2), len(tokens) + 1)
            )
    smoothed_total = (
        sum(count + 1 for ngram, count in counts.items() if len(ngram) == 1) + 1
    )

    def compute_reference_scores(text: str | None) -> tuple:
        tokens = (END_TOKEN, *words_of(text), END_TOKEN)
        score = 0
        for end in range(2, len(tokens) + 1):
            probability = (
                quantize_count(counts[tokens[end - 1 : end]]) + 1
            ) / smoothed_total
            for ngram in (
                tokens[end - size : end] for size in range(2, min(order, end) + 1)
            ):
                if counts[ngram[:-1]]:
                    probability = (
                        0.3
                        * quantize_count(counts[ngram])
                        / quantize_count(counts[ngram[:-1]])
                        + 0.7 * probability
                    )
            score += math.log10(probability)
        unigram_counts = [counts[(token,)] for token in tokens[1:]]
        return (
            len(unigram_counts),
            np.count_nonzero(unigram_counts),
            sum(math.log10((count + 1) / smoothed_total) for count in unigram_counts),
            score,
        )

    model = NgramModel.fit(
        documents(any_session, train_rows), order, bits_per_entry=512
    )
    actual = sorted(
        model.score(documents(any_session, rows)).collect(),
        key=lambda row: repr(row[:3]),
    )
    expected = sorted(
        ((doc_id, *compute_reference_scores(text)) for doc_id, text in rows),
        key=lambda row: repr(row[:3]),
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row.unigram_score for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-9
    )
    assert [row.score for row in actual] == pytest.approx(
        [row[4] for row in expected], rel=1e-4
    )


def test_default_bloom_filter_keeps_mean_score_error_below_one_percent(spark):
    docs_df = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    train_df = docs_df.where("doc_id % 7 != 0")
    holdout_df = docs_df.where("doc_id % 7 = 0")
    models = NgramModel.fit(train_df), NgramModel.fit(train_df, bits_per_entry=512)
    default_scores, reference_scores = (
        to_sorted_pandas(model.score(holdout_df)).score for model in models
    )
    assert 0 < (default_scores / reference_scores - 1).abs().mean() < 0.01


def test_empty_tables(any_session):
    empty_df = documents(any_session, [])
    docs_df = documents(any_session, [(1, "two words")])
    assert [
        tuple(row) for row in NgramModel.fit(empty_df).score(docs_df).collect()
    ] == [(1, 3, 0, 0.0, 0.0)]
    assert NgramModel.fit(docs_df).score(empty_df).collect() == []
