from __future__ import annotations

from os.path import commonprefix
from random import Random

from lurelens.llm.line_dedup import remove_repeated_lines
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)


def within_one_edit(first: str, second: str) -> bool:
    prefix_len = len(commonprefix([first, second]))
    return (
        first[prefix_len + (len(first) >= len(second)) :]
        == second[prefix_len + (len(second) >= len(first)) :]
    )


def mutate_line(rng: Random, line: str) -> str:
    for _ in range(rng.choice([0, 1, 1, 1, 2])):
        pos = rng.choice([0, len(line) // 2, len(line), rng.randint(0, len(line))])
        line = (
            line[:pos]
            + rng.choice(["", "a", "é", "😀"])
            + line[pos + rng.randrange(2) :]
        )
    return line


def test_removes_exactly_the_lines_within_one_edit_of_an_earlier_line(any_session):
    rng = Random(4)
    base_lines = [
        "".join(rng.choices("abé", k=length))
        for length in [*range(1, 42), 63, 64, 65, 255, 256, 3000]
    ]
    base_lines += ["a" * 48, "", "  "]
    texts = [
        "\n".join(mutate_line(rng, rng.choice(base_lines)) for _ in range(8))
        for _ in range(90)
    ]
    seen, expected = [], []
    for doc_id, text in enumerate(texts):
        lines, removed = text.split("\n"), []
        for line_number, line in enumerate(lines):
            if line.strip():
                removed += [line_number] * any(
                    within_one_edit(line, earlier) for earlier in seen
                )
                seen.append(line)
        expected.append(
            (
                doc_id,
                "\n".join(line for i, line in enumerate(lines) if i not in removed),
                removed,
            )
        )
    deduped_df = remove_repeated_lines(
        documents(any_session, reversed(list(enumerate(texts))))
    )
    assert sort_rows(
        deduped_df.select("doc_id", "text", "removed_lines").collect()
    ) == sort_rows(expected)


def test_handles_edge_case_rows(spark):
    long_line = generate_text(Random(0), 20_000)
    changed_texts = {
        (2, f"{long_line[:70_000]}!{long_line[70_001:]}"): "",
        (None, "first\n\nfresh\nfirst"): "\nfresh",
    }
    rows = [*make_edge_case_rows(), (1, f"first\n\n{long_line}"), *changed_texts]
    deduped_df = remove_repeated_lines(documents(spark, rows))
    expected = [
        (
            doc_id,
            changed_texts.get((doc_id, text), text),
            *["own"] * len(CONFLICTING_COLUMNS),
        )
        for doc_id, text in rows
    ]
    assert sort_rows(row[:-1] for row in deduped_df.collect()) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []
