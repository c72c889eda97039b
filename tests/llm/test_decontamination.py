from __future__ import annotations

import math
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lurelens.llm.decontamination import (
    MatchRule,
    drop_contaminated,
    find_benchmark_items,
)
from lurelens.llm.simhash import HammingIndex, window_fingerprints
from lurelens.sources.tables import create_local_df
from tests.llm.support import (
    documents,
    apply_word_edits,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)

ITEM_SCHEMA = "item_id bigint, text string"


@pytest.mark.parametrize("radius", [0, 3, 9, 15])
def test_hamming_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(2**64, size=50, dtype=np.uint64)
    probes = np.repeat(fingerprints, 40) ^ np.packbits(
        rng.random((2000, 64)) < (radius + 1) / 64
    ).view(np.uint64)
    expected = np.nonzero(np.bitwise_count(probes[:, None] ^ fingerprints) <= radius)
    assert np.array_equal(
        HammingIndex.of(fingerprints, radius).within_radius(probes), expected
    )


def test_fingerprint_is_bitwise_majority_of_window_hashes():
    hashes = np.random.default_rng(0).integers(2**64, size=60, dtype=np.uint64)
    starts = np.array([3, 5, 40, 59])
    ends = np.array([20, 9, 60, 60])
    for start, end, fingerprint in zip(
        starts, ends, window_fingerprints(hashes, starts, ends)
    ):
        votes = [
            sum(int(value) >> bit & 1 for value in hashes[start:end])
            for bit in range(64)
        ]
        assert fingerprint == sum(
            1 << bit for bit in range(64) if 2 * votes[bit] > end - start
        )


def test_similarity_weights_shingles_by_idf_and_counts_repeats(spark):
    prefix = "choose the one right answer"
    body = generate_text(Random(0), 40)
    benchmark_df = create_local_df(
        spark, [(1, f"{prefix} {body} so so so so"), (2, f"{prefix} now")], ITEM_SCHEMA
    )
    (result,) = find_benchmark_items(
        documents(spark, [(1, f"{prefix} {body} so so so what")]), benchmark_df
    ).collect()
    prefix_weight = 3 * math.log1p(2 / 2) / math.log1p(2)
    assert result.matches[0][:2] == (
        1,
        pytest.approx((prefix_weight + 43) / (prefix_weight + 44 + 1)),
    )


def test_detects_injected_items_and_ignores_shared_boilerplate(any_session):
    rng = Random(7)
    boilerplate = "which of the following statements about the passage above is most likely to be true"
    items = [f"{boilerplate} {generate_text(rng, 7)}" for _ in range(12)] + [
        generate_text(rng, 50),
        f"Größe été {generate_text(rng, 12)}",
    ]
    prefix = generate_text(rng, 300)
    suffix = generate_text(rng, 40)
    item_ids_by_row = {
        (1, f"{prefix} {items[3]} {suffix}"): [3],
        (2, f"{generate_text(rng, 25_000)}\n{items[12]}"): [12],
        (
            3,
            f"{items[13].upper().replace(' ', '!! | ')} {suffix} {items[0]} {items[0]}",
        ): [0, 13],
        (4, f"{prefix} {apply_word_edits(rng, items[12], 3)} {suffix}"): [12],
        (5, " ".join(items[12].split()[4:])): [12],
        (6, f"{prefix} {boilerplate} {suffix}"): [],
        (7, " ".join([prefix, *items[12].split()[:25]])): [],
        (8, " ".join([*items[12].split()[25:], suffix])): [],
        (9, " ".join(sorted(items[12].split()))): [],
    }
    docs_df = documents(any_session, [*item_ids_by_row, *make_edge_case_rows()])
    benchmark_df = create_local_df(
        any_session,
        [*enumerate(items), (3, items[3]), (20, None), (21, "?!")],
        ITEM_SCHEMA,
    )
    results = find_benchmark_items(docs_df, benchmark_df).collect()
    expected = [
        (row[0], item_ids_by_row.get(row, []))
        for row in [*item_ids_by_row, *make_edge_case_rows()]
    ]
    actual = [(row.doc_id, [match.item_id for match in row.matches]) for row in results]
    assert sort_rows(actual) == sort_rows(expected)
    assert [tuple(row.matches[0]) for row in results if row.doc_id == 1] == [
        (3, 1.0, 300, 300 + len(items[3].split()))
    ]
    clean_rows = [row for row in docs_df.collect() if not item_ids_by_row.get(row[:2])]
    assert sort_rows(drop_contaminated(docs_df, benchmark_df).collect()) == sort_rows(
        clean_rows
    )


def test_detects_short_items_and_unsegmented_scripts(spark):
    items = ["中国的首都是哪个城市？", "ข้อใดถูกต้อง", "Riemann hypothesis", "zugzwang"]
    texts = [
        "问题：中国的首都，是哪个城市。答案",
        "คำถามข้อใดถูกต้องที่สุด",
        "On the RIEMANN-hypothesis, and “Zugzwang”",
        "hypothesis Riemann 城市的首都",
        "Riemann",
    ]
    docs_df = documents(spark, enumerate(texts))
    benchmark_df = create_local_df(spark, enumerate(items), ITEM_SCHEMA)
    results = (
        find_benchmark_items(docs_df, benchmark_df)
        .orderBy("doc_id")
        .select("matches.item_id")
        .collect()
    )
    assert [ids for (ids,) in results] == [[0], [1], [2, 3], [], []]
    assert (
        drop_contaminated(docs_df, benchmark_df, MatchRule(min_item_words=3)).count()
        == 3
    )


def test_sliced_search_has_high_recall_and_uses_a_single_scan(tight):
    def count_shingles(words: list[str]) -> Counter:
        return Counter(zip(words, words[1:], words[2:]))

    def max_window_similarity(text: str, item: str) -> float:
        words = text.split()
        size = len(item.split())
        item_shingles = count_shingles(item.split())
        windows = (
            count_shingles(words[start : start + size])
            for start in range(max(len(words) - size, 0) + 1)
        )
        return max(
            (window & item_shingles).total() / (window | item_shingles).total()
            for window in windows
        )

    rng = Random(3)
    items = [generate_text(rng, rng.randint(15, 45)) for _ in range(20)]
    passages = [
        apply_word_edits(rng, item, n_edits) for item in items for n_edits in range(6)
    ]
    texts = [
        f"{generate_text(rng, 9)} {passage} {generate_text(rng, 9)}"
        for passage in passages
    ]
    expected = {
        (doc_id, item_id): max_window_similarity(texts[doc_id], items[item_id])
        for doc_id, item_id in np.ndindex(len(texts), len(items))
    }
    expected = {
        pair: pytest.approx(similarity)
        for pair, similarity in expected.items()
        if similarity >= 0.5
    }

    rows_read = tight.sparkContext.accumulator(0)
    count_reads_udf = F.arrow_udf(
        lambda batch: rows_read.add(len(batch)) or batch, "string"
    ).asNondeterministic()
    docs_df = documents(tight, enumerate(texts)).withColumn(
        "text", count_reads_udf("text")
    )
    actual = find_benchmark_items(
        docs_df, create_local_df(tight, enumerate(items), ITEM_SCHEMA)
    ).collect()
    actual = {
        (row.doc_id, match.item_id): match.similarity
        for row in actual
        for match in row.matches
    }
    assert all(expected[pair] == similarity for pair, similarity in actual.items())
    assert len(actual) >= 0.97 * len(expected) > 60
    # One scan derives row keys from the text, and one runs the search.
    assert rows_read.value == 2 * len(texts)


def test_document_containing_entire_benchmark_matches_every_item(spark):
    items = [generate_text(Random(size), size) for size in range(5, 200)]
    docs_df = documents(spark, [(1, " ".join(items))])
    benchmark_df = create_local_df(spark, enumerate(items), ITEM_SCHEMA)
    (result,) = find_benchmark_items(docs_df, benchmark_df).collect()
    assert [match[:2] for match in result.matches] == [
        (item_id, 1.0) for item_id in range(len(items))
    ]


def test_empty_tables(spark):
    benchmark_df = create_local_df(spark, [(1, "one two three four")], ITEM_SCHEMA)
    assert find_benchmark_items(documents(spark, []), benchmark_df).collect() == []
    assert (
        drop_contaminated(
            documents(spark, [(1, "one two three four")]), benchmark_df.limit(0)
        ).count()
        == 1
    )
