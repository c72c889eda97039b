from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import DataFrame, SparkSession

from lurelens.limits import BLOCK_VECTORS
from lurelens.operators import blocks
from lurelens.operators.embedding import HASHED_WORDS, Encoder, embed_texts
from lurelens.operators.knowledge import build_knowledge_entries, search_knowledge
from lurelens.plans.knowledge import build_knowledge_index, refresh_embedding_cache
from lurelens.sources.knowledge import NODE_SCHEMA
from lurelens.sources.scratch import materialize
from lurelens.sources.tables import create_local_df
from tests.support import assert_same_rows, data_dir, run_sql, collect_sorted_tuples


def node(title: object, content: object = "text") -> dict:
    return {"@id": "kb:1", "rdfs:label": title, "d3f:definition": content}


def make_entries_df(spark: SparkSession, nodes: list[tuple]) -> DataFrame:
    rows = [(node_no, *row) for node_no, row in enumerate(nodes)]
    return build_knowledge_entries(
        materialize(create_local_df(spark, rows, NODE_SCHEMA))
    )


def test_titles_are_parsed_from_strings_objects_and_nested_lists(spark):
    special_chars = ' s["é\\\n{'
    valid_titles = [
        special_chars,
        {"@value": special_chars},
        [special_chars, "b"],
        [[[[[[{"@language": "en", "@value": special_chars}]], "b"]]]],
    ]
    invalid_titles = [
        None,
        "",
        7,
        True,
        [],
        [[], "b"],
        [7, "b"],
        {"@value": 7},
        {"@value": ["a"]},
        {"x": {"@value": "a"}},
    ]
    texts = [
        json.dumps(node(title))
        for title in [*valid_titles, '["kept"]', "7", *invalid_titles]
    ]
    duplicate_keys_json = '{"@id": 5, "rdfs:label": "a", "d3f:definition": "x", "rdfs:label": {"@value": 1, "@value": "new"}}'
    texts.insert(6, duplicate_keys_json)
    # The malformed JSON is synthetic test data.
    texts += [
        None,
        "",
        texts[0][:-1],
        texts[0] + " x",
        f"[{texts[0]}]",
        json.dumps(node("a")).replace('"', "'"),
    ]
    entries = collect_sorted_tuples(
        make_entries_df(spark, [(text, None) for text in texts]),
        "node_no",
        "kb_id",
        "title",
    )
    expected_titles = [special_chars] * 4 + ['["kept"]', "7"]
    assert entries == [
        *[(node_no, "kb:1", title) for node_no, title in enumerate(expected_titles)],
        (6, "", "new"),
    ]


def test_only_complete_finite_nonzero_embeddings_are_searchable(spark):
    suffixes = [[3, 4], [0, 0], [1], [1, 1, 1], [1, None], [1, math.nan], [1, math.inf]]
    entries = make_entries_df(
        spark, [(json.dumps(node("a")), [0] * 30 + suffix) for suffix in suffixes]
    )
    assert collect_sorted_tuples(entries, "searchable", "embedding_norm") == [
        (False, None)
    ] * 6 + [(True, 5)]


def assert_exact_without_broadcast(spark, monkeypatch, query, query_name: str) -> None:
    session = spark.newSession()
    session.conf.set("spark.lurelens.taskNumbers", 2000)
    monkeypatch.delattr(blocks, "meet_broadcast")
    assert_same_rows(
        query(session, data_dir("sf0.01")), run_sql(data_dir("sf0.01"), query_name)
    )


def test_only_uncached_texts_are_encoded(spark, tmp_path):
    call_log = tmp_path / "calls"

    def encode(texts: list[str]) -> list[list[int]]:
        with open(call_log, "a") as log:
            log.write(f"{len(texts)}\n")
        return [[len(text)] * 32 for text in texts]

    def count_encoded(encoder_name: str, rebuild: bool = False) -> int:
        call_log.write_text("")
        texts = refresh_embedding_cache(
            entries, str(tmp_path / "cache"), Encoder(encoder_name, encode), rebuild
        )
        batch_sizes = list(map(int, call_log.read_text().split()))
        assert texts.count() == 151 and texts.filter(
            "operation = 'encoded'"
        ).count() == sum(batch_sizes)
        assert max(batch_sizes, default=0) <= 32
        return sum(batch_sizes)

    nodes = [(json.dumps(node(f"title {i % 150}")), None) for i in range(200)]
    entries = materialize(
        make_entries_df(spark, [*nodes, (json.dumps(node("given")), [1] * 32)])
    )
    assert [
        count_encoded("a"),
        count_encoded("a"),
        count_encoded("b"),
        count_encoded("a", rebuild=True),
    ] == [150, 0, 150, 151]


def test_index_of_a_json_file_is_reused_until_the_file_changes(spark, tmp_path):
    def build_index(*titles: str, rebuild: bool = False) -> tuple[DataFrame, int]:
        (tmp_path / "kb.json").write_text(
            json.dumps({"@graph": [*map(node, titles), 7, {}]}, indent=2)
        )
        index = build_knowledge_index(
            spark,
            str(tmp_path / "kb.json"),
            str(tmp_path / "index"),
            rebuild,
            HASHED_WORDS,
        )
        return index, len(list(tmp_path.glob("index/entries/*/revision=*")))

    assert [
        build_index("port scan")[1],
        build_index("port scan")[1],
        build_index("port scan", rebuild=True)[1],
    ] == [1, 1, 2]
    index, revision_count = build_index("port scan", "password guessing")
    questions = create_local_df(
        spark,
        [(1, "password guessing", 1)],
        "question_id bigint, question string, top_k int",
    )
    assert revision_count == 3
    assert collect_sorted_tuples(
        search_knowledge(embed_texts(questions, "question", HASHED_WORDS), index),
        "node_no",
    ) == [(1,)]
