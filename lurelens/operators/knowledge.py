"""Knowledge base operators: parse JSON-LD nodes into entries, search by cosine similarity and build citations."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurelens.functions.json import (
    parse_json_ld_node,
    get_node_literal,
    get_node_string,
)
from lurelens.functions.vectors import (
    dense_vector,
    l2_norm,
    fingerprint,
    is_valid_embedding,
    l2_normalize,
)
from lurelens.operators.lookup import look_up, salted_join
from lurelens.operators.neighbours import NeighbourIndex
from lurelens.operators.points import Points
from lurelens.operators.relational import (
    collect_in_order,
    with_column_evaluated_once,
    top_n_per_group,
)
from lurelens.sources.scratch import materialize, materialize_with_metrics

EMBEDDING_DIMENSIONS = 32
DEFAULT_TOP_K = 3

# The JSON-LD keys of a node's identifier, title and content.
ID_KEY = "@id"
TITLE_KEY = "rdfs:label"
CONTENT_KEY = "d3f:definition"

ENTRY_SCHEMA = (
    "node_no bigint, kb_id string, title string, content string, entry_text string, searchable boolean, "
    "embedding_norm double, embedding array<double>"
)


def build_knowledge_entries(
    nodes: DataFrame, dimensions: int = EMBEDDING_DIMENSIONS
) -> DataFrame:
    """Return one ``ENTRY_SCHEMA`` row per node with a title and content, L2-normalizing valid embeddings."""
    node = F.col("node")
    embedding = F.col("embedding")
    searchable = F.col("searchable")
    parsed = with_column_evaluated_once(
        nodes, "node", parse_json_ld_node(F.col("node_json"))
    )
    titled = with_column_evaluated_once(
        parsed, "title", get_node_literal(node, TITLE_KEY)
    ).filter("title != ''")
    complete = with_column_evaluated_once(
        titled, "content", get_node_literal(node, CONTENT_KEY)
    ).filter("content != ''")
    return complete.withColumn(
        "searchable", is_valid_embedding(embedding, dimensions)
    ).select(
        "node_no",
        get_node_string(node, ID_KEY).alias("kb_id"),
        "title",
        "content",
        F.concat_ws(" ", "title", "content").alias("entry_text"),
        searchable,
        F.when(searchable, l2_norm(embedding)).alias("embedding_norm"),
        F.when(searchable, l2_normalize(embedding)).alias("embedding"),
    )


def answer_questions(
    questions: DataFrame,
    entries: DataFrame,
    search_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Rank entries for each question using ``search_fn(queries, targets)``. Both inputs need a ``vector`` column.

    Questions are deduplicated by vector before the search. Entries that share a vector are limited to the largest
    requested ``top_k``.
    """
    vector_key = fingerprint(F.col("vector")).alias("fingerprint")
    keyed = questions.select(
        "question_id",
        F.coalesce("top_k", F.lit(DEFAULT_TOP_K)).alias("k"),
        "vector",
        vector_key,
    )
    keyed, max_k = materialize_with_metrics(
        keyed.filter("k >= 1"), F.coalesce(F.max("k"), F.lit(1))
    )
    targets = entries.select(
        F.col("node_no").alias("id"), "kb_id", "vector", vector_key
    )
    targets = materialize(
        top_n_per_group(targets, ["fingerprint"], ["id"], max_k, "copy_no")
    )
    queries = keyed.groupBy("fingerprint").agg(
        F.first("vector").alias("vector"),
        F.max("k").alias("k"),
        F.count("*").alias("copies"),
    )
    hits = look_up(
        search_fn(queries, targets).drop("k"), targets.select("id", "kb_id"), "id"
    )
    return (
        salted_join(
            keyed.drop("vector"), hits, ["fingerprint"], spread_by=["question_id"]
        )
        .filter("rank <= k")
        .selectExpr(
            "question_id",
            "rank AS hit_rank",
            "id AS node_no",
            "kb_id",
            "round(1 - distance, 9) AS score",
        )
    )


def search_knowledge(
    questions: DataFrame,
    entries: DataFrame,
    dimensions: int = EMBEDDING_DIMENSIONS,
    approximate: bool = False,
) -> DataFrame:
    """Return the ``top_k`` most similar entries for each question with a valid ``embedding``."""
    vector = dense_vector(F.col("embedding").cast("array<double>"))

    def search(queries: DataFrame, targets: DataFrame) -> DataFrame:
        return NeighbourIndex(Points(targets, dimensions), approximate).search(queries)

    valid = questions.filter(is_valid_embedding(F.col("embedding"), dimensions))
    searchable = entries.filter("searchable")
    return answer_questions(
        valid.withColumn("vector", vector),
        searchable.withColumn("vector", vector),
        search,
    )


def build_knowledge_references(
    questions: DataFrame, hits: DataFrame, entries: DataFrame
) -> DataFrame:
    """Return each question's ``hit_count``, matched ``kb_ids`` and concatenated citations (``reference_text``)."""
    citation = F.format_string(
        "[KB-ID: %s] %s\nContent: %s", "kb_id", "title", "content"
    )
    references = (
        salted_join(
            materialize(hits),
            entries.select("node_no", "title", "content"),
            ["node_no"],
            ["question_id"],
        )
        .groupBy("question_id")
        .agg(
            F.count("*").cast("int").alias("hit_count"),
            F.array_join(collect_in_order("hit_rank", F.col("kb_id")), ", ").alias(
                "kb_ids"
            ),
            F.array_join(collect_in_order("hit_rank", citation), "\n\n---\n\n").alias(
                "reference_text"
            ),
        )
    )
    joined = questions.select("question_id").join(references, "question_id", "left")
    return joined.fillna({"hit_count": 0, "kb_ids": "", "reference_text": ""})
