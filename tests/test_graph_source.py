"""Tests for the graph data source. Inline documents, including the deliberately malformed ones, are synthetic."""

from __future__ import annotations

import gzip
import io
import json
import tracemalloc

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lurelens.limits import TASK_BYTES
from lurelens.operators.knowledge import build_knowledge_entries
from lurelens.sources.knowledge import (
    GraphSource,
    iter_graph_items,
    read_knowledge_nodes,
)
from tests.support import data_dir, collect_sorted_tuples

JSON_STRINGS = st.text('"\\[]{},:é\n') | st.just("@graph")
JSON_VALUES = st.recursive(
    st.none() | st.integers() | JSON_STRINGS,
    lambda inner: st.lists(inner) | st.dictionaries(JSON_STRINGS, inner),
    max_leaves=8,
)


@settings(deadline=None, max_examples=150)
@given(
    JSON_VALUES,
    st.lists(JSON_VALUES, max_size=5),
    st.integers(1, 40),
    st.sampled_from([None, 2]),
)
def test_items_are_parsed_across_chunk_boundaries(
    unrelated_value, graph, chunk_size, indent
):
    text = json.dumps(
        {
            "@context": {"@graph": [unrelated_value]},
            "@graph": graph,
            "x": [unrelated_value],
        },
        indent=indent,
    )
    assert [
        json.loads(item)
        for item in iter_graph_items(io.BytesIO(text.encode("utf-8-sig")), chunk_size)
    ] == graph


def test_truncated_document_raises_and_missing_graph_yields_no_items():
    assert (
        list(iter_graph_items(io.BytesIO(b'{"@graph": {"a": [1]}}')))
        == list(iter_graph_items(io.BytesIO()))
        == []
    )
    with pytest.raises(ValueError, match="ends inside"):
        list(iter_graph_items(io.BytesIO(b'{"@graph": [{"a": 1}, {"a": "cut')))


def test_reader_peak_memory_stays_well_below_file_size(tmp_path):
    node = json.dumps({"rdfs:label": "title", "d3f:definition": "word " * 400})
    (file := tmp_path / "large.json").write_text(
        f'{{"@graph": [{",".join([node] * 40_000)}]}}'
    )
    reader = GraphSource({"files": json.dumps([file.as_uri()])}).reader(None)
    tracemalloc.start()
    try:
        node_count = sum(len(batch) for batch in reader.read(*reader.partitions()))
        assert (
            node_count == 40_000
            and tracemalloc.get_traced_memory()[1] < file.stat().st_size / 10
        )
    finally:
        tracemalloc.stop()


def test_streamed_json_and_parquet_yield_same_entries(spark, tmp_path):
    def collect_entries(nodes) -> list[tuple]:
        return [
            row[1:]
            for row in collect_sorted_tuples(
                build_knowledge_entries(nodes), "node_no", "kb_id", "title", "content"
            )
        ]

    session = spark.newSession()
    json_dir = tmp_path / "with space"
    session.conf.set(TASK_BYTES.setting, 20_000)
    table = read_knowledge_nodes(session, f"{data_dir('sf0.01')}/kb_nodes.parquet")
    table = table.filter("try_parse_json(node_json) IS NOT NULL")
    texts = [text for _, text in collect_sorted_tuples(table, "node_no", "node_json")]
    json_dir.mkdir()
    (json_dir / "a.json").write_text(
        f'{{"@graph": [{", ".join(texts[:200])}]}}', encoding="utf-8"
    )
    (json_dir / "b.json.gz").write_bytes(
        gzip.compress(f'{{"@graph": [{", ".join(texts[200:])}]}}'.encode())
    )
    (json_dir / "c.json").write_text("{}")
    assert (
        collect_entries(read_knowledge_nodes(session, str(json_dir)))
        == collect_entries(table)
        != []
    )
    first_file = str(json_dir / "a.json")
    assert collect_entries(
        read_knowledge_nodes(session, first_file)
    ) == collect_entries(read_knowledge_nodes(spark, first_file))
