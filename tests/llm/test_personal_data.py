"""All addresses, numbers, names and keys here are synthetic test data."""

from __future__ import annotations

import itertools
import math
import re
from collections.abc import Iterator

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lurelens.llm.personal_data import (
    default_model,
    find_personal_data,
    redact_personal_data,
    find_validated_spans,
)
from lurelens.llm.span_crf import SpanModel, best_segmentation, expected_counts
from lurelens.llm.span_examples import generate_synthetic_examples
from tests.llm.support import documents, sort_rows, make_edge_case_rows

FRAGMENTS = [
    *"a@.+- ()é017",
    "256",
    "0099",
    "x@y.z",
    "1.2.3.4",
    "4111111111111111",
    "+49 30 1234567",
]


def find_reference_spans(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(character) for character in value if character.isdigit()]

    def passes_luhn(digits: list[int]) -> bool:
        return (
            sum(digits[::-2])
            + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
        ) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 13 <= len(extract_digits(value)) <= 19
            and passes_luhn(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def iter_segmentations(
    scores: np.ndarray, start: int = 0
) -> Iterator[list[tuple[int, int, int]]]:
    if start == len(scores):
        yield []
    for end in range(start + 1, min(start + scores.shape[1], len(scores)) + 1):
        for label in range(end - start > 1, scores.shape[2]):
            yield from (
                [(start, end, label), *rest] for rest in iter_segmentations(scores, end)
            )


@pytest.fixture(scope="module")
def model() -> SpanModel:
    return default_model()


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_validated_spans_match_regex_reference(text):
    assert find_validated_spans(text) == find_reference_spans(text)


@pytest.mark.parametrize("seed", range(5))
def test_dynamic_programming_matches_brute_force_segmentation(seed):
    rng = np.random.default_rng(seed)
    scores = rng.normal(size=(7, 3, 3))
    transitions = rng.normal(size=(3, 3))
    scores[:, 0, 0], scores[:, 1:, 0], transitions[0, 0] = 0, -np.inf, 0
    for start, length in itertools.product(range(7), range(3)):
        scores[start, length, 1:] -= np.inf if start + length >= 6 else 0
    weights = {}
    segment_counts = np.zeros_like(scores)
    transition_counts = np.zeros_like(transitions)
    for path in iter_segmentations(scores):
        starts, ends, labels = np.array(path).T
        segment_idx = (starts, ends - starts - 1, labels)
        transition_idx = (np.append(0, labels[:-1]), labels)
        weights[tuple(path)] = weight = math.exp(
            scores[segment_idx].sum() + transitions[transition_idx].sum()
        )
        np.add.at(segment_counts, segment_idx, weight)
        np.add.at(transition_counts, transition_idx, weight)
    actual_segment_counts, actual_transition_counts = expected_counts(
        np.exp(scores)[:, :, None], transitions
    )
    assert actual_segment_counts[:, :, 0] == pytest.approx(
        segment_counts / sum(weights.values())
    )
    assert actual_transition_counts == pytest.approx(
        transition_counts / sum(weights.values())
    )
    entities = [
        (pos, pos + offset + 1, label, score)
        for (pos, offset, label), score in np.ndenumerate(scores)
        if label
    ]
    assert best_segmentation(entities, transitions) == [
        segment for segment in max(weights, key=weights.get) if segment[2]
    ]


def test_model_detects_non_strict_formats_and_ignores_non_sensitive_numbers(model):
    annotated_texts = [
        "Write to <email jörg.m@example.org> or ring <phone (555) 010-4477> today.",
        "Paid with <card 4111 1111 1111 1112> from <ip 2001:0db8:85a3:0000:0000:8a2e:0370:7334>.",
        "<phone +1 (826) 555-0181> <ip 192.0.2.204> <card 7536784127813050> <card 4845168114407329>",
        'Ask Dr. <name Ada Example> whether token = "<secret 04dbebab91ab85687d33eeaaf9ac699e>" works.',
        "Her number is <ssn 000-12-3456>, she said.",
        "Version 2.0 came out on 2021-03-14 at 12:30 and cost $1,299.00; see pp. 120-135.",
        "In 1999 about 45.2% of 12000 people had a name and no password at all.",
    ]
    texts = [re.sub(r"<\w+ (.*?)>", r"\1", text) for text in annotated_texts]
    for text, spans, expected in zip(texts, model.spans(texts), annotated_texts):
        assert [(kind, text[start:end]) for kind, start, end in spans] == re.findall(
            r"<(\w+) (.*?)>", expected
        )


@pytest.mark.parametrize(
    "marked",
    [
        "Signed by <Alice Johnson> and <Robert Miller>.",
        "Yesterday <Maria de la Fuente> met <John Q. Sample> in New York.",
        "Das Paket ging an <Klaus Muster-Beispiel>, nicht an die Deutsche Post.",
        "Dear <Xiadani Okwuosa>, your parcel has left.",
        "This guide was written by <Tavita Leaupepe> last spring.",
        "The United Nations and the World Health Organization met in San Francisco.",
        "Home | About Us | Privacy Policy | Terms Of Service",
        "Licensed under the Apache License, as published by the Free Software Foundation.",
    ],
)
def test_detects_names_without_titles_and_ignores_other_capitalised_words(
    model, marked
):
    text = re.sub("[<>]", "", marked)
    predicted = [(kind, text[start:end]) for kind, start, end in model.spans([text])[0]]
    assert predicted == [("name", name) for name in re.findall("<(.*?)>", marked)]


def test_recall_and_precision_on_held_out_examples(model):
    texts, gold_spans = zip(*generate_synthetic_examples(1500, seed=1))
    annotation_sets = gold_spans, model.spans(texts)
    expected, predicted = (
        {(i, span) for i, spans in enumerate(annotations) for span in spans}
        for annotations in annotation_sets
    )
    assert len(expected & predicted) >= 0.9 * max(len(expected), len(predicted))


def test_spans_use_code_point_offsets_and_edge_case_rows_have_no_spans(spark, model):
    adversarial_rows = [
        (10, "a" * 300_000 + "@"),
        (11, "7" * 300_000),
        (12, "1 " * 5_000),
    ]
    padding = "word " * 40_000
    spans_by_row = {
        (1, "😀é 10.0.0.1 and a@b.example"): [
            ("email", 16, 27, True),
            ("ip", 3, 11, True),
        ],
        (2, f"{padding}4111-1111-1111-1112"): [
            ("card", len(padding), len(padding) + 19, False)
        ],
    }
    rows = [*spans_by_row, *adversarial_rows, *make_edge_case_rows()]
    results = find_personal_data(documents(spark, rows), model).collect()
    expected = [(row[0], spans_by_row.get(row, [])) for row in rows]
    assert sort_rows(
        (row.doc_id, list(map(tuple, row.spans))) for row in results
    ) == sort_rows(expected)
    assert find_personal_data(documents(spark, []), model).collect() == []


def test_redaction(spark, model):
    docs = documents(spark, [(1, "Mail a@10.0.0.1 or call +49 30 1234567."), (2, None)])
    redacted_df = redact_personal_data(docs, model)
    assert redacted_df.columns == docs.columns
    assert sorted(row.text for row in redacted_df.collect()) == [
        "",
        "Mail [EMAIL] or call [PHONE].",
    ]
