"""End-to-end pipeline tests on a synthetic corpus, where words with the stem "zorg" are placeholders for insults."""

from __future__ import annotations

from random import Random

import corpus_pipeline
from lurelens.sources.tables import create_local_df, write_table
from tests.llm.support import (
    documents,
    apply_word_edits,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.llm.test_decontamination import ITEM_SCHEMA
from tests.llm.test_toxicity import LABEL_SCHEMA, generate_comment

EXTRA_FIELDS = ", lang string, source string"


def test_each_stage_drops_only_its_target_rows(spark, tmp_path):
    rng = Random(0)
    benchmark_item = generate_text(rng, 30)
    original = generate_text(rng, 200)
    toxic = [(doc_id, generate_comment(rng, True)) for doc_id in range(80)]
    clean = [(doc_id, generate_comment(rng, False)) for doc_id in range(80, 400)] + [
        (400, original),
        *make_edge_case_rows()[:4],
    ]
    clean += make_edge_case_rows()[5:-1]
    duplicates = [
        (401, original),
        (402, apply_word_edits(rng, original, 2)),
        make_edge_case_rows()[4],
        make_edge_case_rows()[-1],
    ]
    contaminated = [(403, f"{generate_text(rng, 90)} {benchmark_item}")]
    labels = [(doc_id, int(doc_id < 80)) for doc_id in range(400)]
    write_table(
        create_local_df(spark, labels, LABEL_SCHEMA), f"{tmp_path}/labels.parquet"
    )
    write_table(
        create_local_df(spark, [(1, benchmark_item)], ITEM_SCHEMA),
        f"{tmp_path}/benchmark.parquet",
    )

    rows = [
        (*row, *(("en", f"src{row[0] % 7}") if row[0] else (None, None)))
        for row in toxic + clean + duplicates + contaminated
    ]
    docs, outputs = documents(spark, rows, EXTRA_FIELDS), {}
    schema = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == schema
        docs = write_table(stage(spark, docs, str(tmp_path)), f"{tmp_path}/{name}")
        outputs[name] = sort_rows(docs.select("doc_id", "text").collect())
    assert outputs["toxicity"] == sort_rows(clean + duplicates + contaminated)
    assert outputs["near_duplicates"] == sort_rows(clean + contaminated)
    assert outputs["decontamination"] == sort_rows(clean)
    assert (
        set(outputs["mixing"]) <= set(clean)
        and len(set(outputs["mixing"])) == len(outputs["mixing"]) > len(clean) / 2
    )
    assert outputs["sharding"] == outputs["mixing"]
    assert sorted(row.slot * 24 + row.shard for row in docs.collect()) == list(
        range(len(outputs["mixing"]))
    )


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    write_table(documents(spark, [], EXTRA_FIELDS), f"{tmp_path}/documents.parquet")
    write_table(create_local_df(spark, [], LABEL_SCHEMA), f"{tmp_path}/labels.parquet")
    write_table(
        create_local_df(spark, [], ITEM_SCHEMA), f"{tmp_path}/benchmark.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
