from __future__ import annotations

from random import Random

import pytest

from lurelens.llm.licences import Notice, common_notices, scan_licences
from tests.llm.support import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    words_of,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def test_detects_every_common_notice_in_surrounding_text(spark):
    rng, notices = Random(0), common_notices()
    rows = enumerate(
        f"{generate_text(rng, 50)}\n# {notice.text.upper()} {generate_text(rng, 9)}"
        for notice in notices
    )
    for row in scan_licences(documents(spark, rows)).collect():
        assert {match.label for match in row.matches} == {notices[row.doc_id].label}
        assert (row.doc_id, 1.0) in {
            (match.notice, match.score) for match in row.matches
        }


def test_key_phrases_are_required_and_other_words_only_affect_score(spark):
    notice_text = "you may copy this work freely but give no warranty at all"
    notice = Notice("free", notice_text, ["copy this work", "no warranty"])
    texts = [
        "You may copy this work quite freely, but we give no warranty at all.",
        "Anyone may copy this work freely with no warranty at all.",
        "You may copy this work freely but give some warranty at all.",
        "You may copy that work freely but give no warranty at all.",
        "copy this work freely but give",
        "no warranty at all",
    ]
    results = (
        scan_licences(documents(spark, enumerate(texts)).coalesce(1), [notice])
        .orderBy("doc_id")
        .collect()
    )
    assert [len(row.matches) for row in results] == [1, 1, 0, 0, 0, 0]
    assert results[0].matches[0].score == 1 and 0.5 < results[1].matches[0].score < 1


def test_exact_phrase_positions_match_naive_scan(spark):
    rng = Random(1)
    phrases = [["a", "b", "a"], ["b"], ["c", "c", "a", "2"]]
    texts = [
        "".join(rng.choices(["a ", "A-", "b\n", "c.", "2 ", "é"], k=rng.randrange(60)))
        for _ in range(80)
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    expected = []
    for doc_id, text in rows:
        words = words_of(text, WORD_PATTERN)
        occurrences = [
            (pos, i)
            for pos in range(len(words))
            for i, phrase in enumerate(phrases)
            if words[pos : pos + len(phrase)] == phrase
        ]
        expected.append((doc_id, len(words), occurrences))
    results = scan_licences(
        documents(spark, rows), [Notice("any", " ".join(phrase)) for phrase in phrases]
    ).collect()
    assert sort_rows(
        (*row[:2], [match[:2] for match in row.matches]) for row in results
    ) == sort_rows(expected)


def test_accepts_empty_input_and_rejects_notice_missing_its_key_phrase(spark):
    assert scan_licences(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="not a phrase"):
        scan_licences(
            documents(spark, []), [Notice("odd", "some words", ["other words"])]
        )


def test_finds_every_occurrence_of_repeated_notice(spark):
    scanned_df = scan_licences(
        documents(spark, [(1, "free for all " * 3000)]), [Notice("own", "free for all")]
    )
    assert [match.word for match in scanned_df.first().matches] == list(
        range(0, 9000, 3)
    )


def test_ignores_product_with_same_name_as_licence(spark):
    texts = [
        "We run the Apache 2.0 web server under heavy load.",
        "This is released under the Apache 2.0 License.",
    ]
    scanned_df = scan_licences(
        documents(spark, enumerate([*texts, "Licensed under Apache-2.0"]))
    ).orderBy("doc_id")
    assert [{match.label for match in row.matches} for row in scanned_df.collect()] == [
        set(),
        {"apache-2"},
        {"apache-2"},
    ]
