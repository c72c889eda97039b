"""Pipeline that turns raw documents into shuffled training shards.

Each stage takes the session, the previous stage's output, and the directory of the ``labels`` and ``benchmark`` tables.
All stages except the last preserve their input columns, and all of them accept an empty DataFrame.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lurelens.llm.decontamination import drop_contaminated
from lurelens.llm.documents import unpack_documents
from lurelens.llm.jaccard_join import drop_near_duplicates
from lurelens.llm.mixing import MixtureConfig, mix_documents
from lurelens.llm.queries import SHARDS, read_table, source_tree, train_toxicity_model
from lurelens.llm.sharding import assign_shards
from lurelens.llm.shingle_sets import LinkRule
from lurelens.llm.toxicity import drop_toxic
from lurelens.sources.scratch import materialize_result

# Fraction of the cleaned corpus, measured in words, to include in the mixture.
MIX_TOKEN_FRACTION = 0.8


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts are scored too; without labels, all rows are kept."""
    return drop_toxic(docs, train_toxicity_model(spark, docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest-id row of each group. Rows without words are all kept."""
    return drop_near_duplicates(docs, LinkRule(shingle_words=5, percent=80))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts never match."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample sources that exceed their target weight, without upsampling any.

    Null languages and sources are also leaves of the source tree. A leaf with only null or empty texts is dropped.
    """
    return unpack_documents(
        mix_documents(
            docs, MixtureConfig(source_tree(), share=MIX_TOKEN_FRACTION, max_epochs=1)
        )
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a unique position (``row_number``, ``shard``, ``slot``) to every row, including nulls and duplicates."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("toxicity", filter_toxicity),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs
