from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lurelens.llm import jaccard_join
from lurelens.llm.jaccard_join import (
    drop_near_duplicates,
    similar_pairs,
    similarity_classes,
)
from lurelens.llm.shingle_sets import LinkRule
from lurelens.llm.token_groups import TokenGroup
from tests.llm.support import (
    Row,
    documents,
    apply_word_edits,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    words_of,
)

RULE = LinkRule(3, 80)


def shingles(text: str | None) -> set[tuple]:
    words = words_of(text)
    return {
        tuple(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    }


def brute_force_jaccard_join(rows: list[Row]) -> list[tuple[int, int, float]]:
    sets = [shingles(text) for _, text in rows]
    sizes = (
        (a, b, len(sets[a] & sets[b]), len(sets[a]) + len(sets[b]))
        for a, b in combinations(range(len(rows)), 2)
    )
    return [
        (a, b, overlap / (total - overlap))
        for a, b, overlap, total in sizes
        if overlap and 100 * overlap >= 80 * (total - overlap)
    ]


def make_corpus() -> list[Row]:
    """Return near duplicates on both sides of the threshold, a similarity chain, a shared passage, duplicates and short texts."""
    rng = Random(2)
    original = generate_text(rng, 70)
    passage = generate_text(rng, 60)
    chain_words = generate_text(rng, 130).split()
    texts = [
        original,
        original.upper(),
        *(apply_word_edits(rng, original, rng.randint(1, 4)) for _ in range(70)),
    ]
    texts += [f"{generate_text(rng, rng.randint(1, 25))} {passage}" for _ in range(40)]
    texts += [" ".join(chain_words[start : start + 47]) for start in range(0, 80, 5)]
    texts += [generate_text(rng, 9)] * 45 + ["Two words", "two\twords", "two", "É", "é"]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_similarity_classes_match_brute_force(any_session):
    rows = make_corpus() + make_edge_case_rows()
    components = [{index} for index in range(len(rows))]
    for left, right, _ in brute_force_jaccard_join(rows):
        merged = components[left] | components[right]
        components = [
            merged if index in merged else component
            for index, component in enumerate(components)
        ]
    expected = [
        (doc_id, len(shingles(text)), min(rows[index][0] for index in component))
        for (doc_id, text), component in zip(rows, components)
    ]
    assert sort_rows(
        similarity_classes(documents(any_session, rows), RULE).collect()
    ) == sort_rows(expected)


def test_link_counts_match_brute_force(any_session):
    rng = Random(4)
    original = generate_text(rng, 80)
    near_duplicates = [
        f"{original} {generate_text(rng, rng.randint(1, 14))}" for _ in range(60)
    ]
    rows = (
        make_corpus()
        + make_edge_case_rows()
        + list(enumerate(near_duplicates + near_duplicates[:20], 1000))
    )
    expected_counts = Counter(
        vertex for link in brute_force_jaccard_join(rows) for vertex in link[:2]
    )
    result_df = similarity_classes(
        documents(any_session, rows), RULE, count_links=True
    ).select("doc_id", "n_links")
    assert sort_rows(result_df.collect()) == sort_rows(
        (row[0], expected_counts[index]) for index, row in enumerate(rows)
    )


def test_link_counting_avoids_pairwise_comparison_in_dense_cluster(spark, monkeypatch):
    session = spark.newSession()
    rng = Random(3)
    pair_counts = []
    original_fn = jaccard_join._meetings
    session.conf.set(jaccard_join.GROUP_MEMBERS.setting, 8)

    def record_pair_counts(groups, pairs):
        pair_counts.append(pairs.count())
        return original_fn(groups, pairs)

    monkeypatch.setattr(jaccard_join, "_meetings", record_pair_counts)
    original = generate_text(rng, 80)
    docs_df = documents(
        session,
        [(doc_id, f"{original} {generate_text(rng, 2)}") for doc_id in range(800)],
    )
    assert {
        row.n_links
        for row in similarity_classes(docs_df, RULE, count_links=True).collect()
    } == {799}
    assert sum(pair_counts) <= 3 * 800 / 8


def test_similar_pairs_match_brute_force_on_distinct_texts(tight):
    rows = make_corpus()
    distinct_rows = sorted(
        (doc_id, text)
        for text, doc_id in {text: doc_id for doc_id, text in reversed(rows)}.items()
    )
    expected = [
        (distinct_rows[left][0], distinct_rows[right][0], similarity)
        for left, right, similarity in brute_force_jaccard_join(distinct_rows)
    ]
    assert any(similarity == 0.8 for *_, similarity in expected)
    assert sort_rows(
        similar_pairs(documents(tight, rows), RULE).collect()
    ) == sort_rows(expected)


def test_similarity_classes_avoid_pairwise_comparison_in_dense_cluster(
    spark, monkeypatch
):
    session = spark.newSession()
    rng = Random(3)
    pair_counts = []
    original_fn = jaccard_join._search
    session.conf.set(jaccard_join.GROUP_MEMBERS.setting, 8)

    def record_pair_counts(groups, pairs, rule, every_link):
        pair_counts.append(pairs.count())
        return original_fn(groups, pairs, rule, every_link)

    monkeypatch.setattr(jaccard_join, "_search", record_pair_counts)
    original = generate_text(rng, 80)
    rows = [(doc_id, f"{original} {generate_text(rng, 2)}") for doc_id in range(800)]
    assert {
        row.component_id
        for row in similarity_classes(documents(session, rows), RULE).collect()
    } == {0}
    assert sum(pair_counts) <= 2 * 800 / 8


def test_group_search_skips_members_when_token_union_cannot_match(monkeypatch):
    def make_group(*token_sets: range) -> TokenGroup:
        members = [
            {
                "vertex": tokens.start,
                "n_shingles": len(tokens),
                "tokens": np.array(tokens).tobytes(),
            }
            for tokens in token_sets
        ]
        return TokenGroup.of(members)

    group = make_group(range(0, 10), range(5, 15))
    group_reads = []
    original_fn = TokenGroup._matrix
    monkeypatch.setattr(
        TokenGroup,
        "_matrix",
        lambda self, rows: group_reads.append(self is group) or original_fn(self, rows),
    )
    assert len(group.search(make_group(range(8, 18)), RULE)[0]) == 0 and not any(
        group_reads
    )
    assert list(zip(*group.search(make_group(range(1, 11), range(8, 18)), RULE))) == [
        (1, 0, pytest.approx(9 / 11))
    ]


TOKEN_SET_LISTS = st.lists(
    st.sets(st.integers(-4, 20).map(lambda token: 24 * token), min_size=1),
    min_size=1,
    max_size=3,
)


@settings(deadline=None, max_examples=400)
@given(TOKEN_SET_LISTS, TOKEN_SET_LISTS)
def test_outline_filter_has_no_false_negatives(left, right):
    def make_outline(token_sets: list[set]):
        members = [
            {
                "vertex": 0,
                "n_shingles": len(tokens),
                "tokens": np.array([*tokens]).tobytes(),
            }
            for tokens in token_sets
        ]
        return TokenGroup.of(members).outline()

    percent = max(100 * len(a & b) // len(a | b) for a in left for b in right)
    assert not percent or make_outline(left).may_link(
        make_outline(right), LinkRule(percent=percent)
    )


def test_candidate_pairs_are_pruned_before_shuffling_templated_texts(
    spark, monkeypatch
):
    def record_pair_counts(pairs, *args):
        pair_counts.extend(
            [pairs.count(), (filtered_df := original_fn(pairs, *args)).count()]
        )
        return filtered_df

    rng = Random(8)
    pair_counts = []
    original_fn = jaccard_join._qualifying
    monkeypatch.setattr(jaccard_join, "_qualifying", record_pair_counts)
    paragraphs = [generate_text(rng, 12) for _ in range(400)]
    texts = [" ".join(rng.sample(paragraphs, 8)) for _ in range(120)]
    rows = list(
        enumerate([*texts, *(apply_word_edits(rng, text, 1) for text in texts)])
    )
    actual = similar_pairs(
        documents(spark, [*rows, *make_edge_case_rows()[:3]]), RULE
    ).collect()
    assert sort_rows(actual) == sort_rows(brute_force_jaccard_join(rows))
    assert pair_counts[0] > 50 and pair_counts[1] < pair_counts[0] / 5


def test_empty_table_has_no_similar_pairs(spark):
    assert similar_pairs(documents(spark, [])).isEmpty()


def test_drop_near_duplicates_keeps_one_row_per_class(spark):
    edge_case_rows = make_edge_case_rows()
    docs_df = documents(
        spark, [*edge_case_rows, (5, "A row without any id at all"), (910, None)]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    expected = {row for row in edge_case_rows if row[0] not in (904, None)} | {
        (5, "A row without any id at all"),
        (910, None),
    }
    assert deduplicated_df.columns == docs_df.columns
    assert sort_rows(row[:2] for row in deduplicated_df.collect()) == sort_rows(
        expected
    )


def test_empty_table_has_no_similarity_classes(spark):
    assert similarity_classes(documents(spark, [])).collect() == []
    assert similarity_classes(documents(spark, []), count_links=True).collect() == []
