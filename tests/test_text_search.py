from __future__ import annotations

import json

from lurelens.operators.embedding import Encoder
from lurelens.plans.knowledge import search_by_text
from lurelens.sources.tables import create_local_df
from tests.support import collect_sorted_tuples, write_lines


def test_search_with_custom_encoder_caches_embeddings_and_returns_citations(
    spark, tmp_path
):
    nodes = [
        {"@id": f"kb:{word}", "rdfs:label": word, "d3f:definition": word * 2}
        for word in ("a", "b", "c")
    ]
    knowledge_path = write_lines(
        tmp_path / "base.json", [json.dumps({"@graph": nodes})]
    )
    call_log_path = tmp_path / "calls"

    def count_letters(texts: list[str]) -> list[list[int]]:
        with call_log_path.open("a") as log:
            log.writelines(f"{text}\n" for text in texts)
        return [[text.count("a"), text.count("b")] for text in texts]

    rows = [(1, "bab", 1), (2, "bab", None), (3, None, 1), (4, "neither", 1)]
    questions = create_local_df(
        spark, rows, "question_id bigint, question string, top_k int"
    )
    for _ in range(2):
        search_results = search_by_text(
            questions,
            knowledge_path,
            str(tmp_path / "cache"),
            Encoder("letters", count_letters),
        )
        hits = collect_sorted_tuples(
            search_results.titled_hits(), "question_id", "hit_rank", "title"
        )
        assert hits == [(1, 1, "b"), (2, 1, "b"), (2, 2, "a")]
    assert call_log_path.read_text().splitlines().count("a aa") == 1
    citations = dict(
        collect_sorted_tuples(
            search_results.citations(), "question_id", "reference_text"
        )
    )
    assert (citations[1], citations[3]) == ("[KB-ID: kb:b] b\nContent: bb", "")
