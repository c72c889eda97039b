"""Maintain the knowledge index and embedding cache, and search them with plain-text questions."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurelens.functions.vectors import is_valid_embedding
from lurelens.operators.embedding import HASHED_WORDS, Encoder, embed_texts
from lurelens.operators.knowledge import (
    EMBEDDING_DIMENSIONS,
    ENTRY_SCHEMA,
    build_knowledge_entries,
    build_knowledge_references,
    search_knowledge,
)
from lurelens.operators.lookup import look_up, salted_join
from lurelens.operators.relational import (
    repartition_for_parallelism,
    repartition_if_small,
)
from lurelens.sources.knowledge import read_knowledge_nodes
from lurelens.sources.revisions import RevisionTable
from lurelens.sources.scratch import materialize, materialize_with_metrics

_CACHE_SCHEMA = (
    "encoder string, text_digest string, vector_node bigint, embedding array<double>"
)


def refresh_embedding_cache(
    entries: DataFrame,
    cache_path: str,
    encoder: Encoder = HASHED_WORDS,
    rebuild: bool = False,
) -> DataFrame:
    """Cache an embedding for every distinct entry text, keyed by text and encoder.

    Precomputed embeddings on the entries are assumed to come from the same encoder. Only texts with no precomputed
    or cached embedding are encoded, unless ``rebuild`` forces all of them. Returns one row per text with its
    ``operation`` (reused or encoded) and its cached ``embedding``.
    """
    table = RevisionTable(
        entries.sparkSession, cache_path, _CACHE_SCHEMA, key=("encoder", "text_digest")
    )

    def read_cache() -> DataFrame:
        return table.read().filter(F.col("encoder") == encoder.name).drop("encoder")

    operation = (
        F.lit("encoded")
        if rebuild
        else F.expr("if(known OR given IS NOT NULL, 'reused', 'encoded')")
    )
    texts = materialize(
        entries.groupBy("entry_text")
        .agg(
            F.min("node_no").alias("node_no"),
            F.count("*").alias("entries"),
            F.expr(
                "min(struct(node_no AS vector_node, embedding)) FILTER (WHERE searchable) AS given"
            ),
        )
        .withColumn("text_digest", F.sha2("entry_text", 256))
        .join(
            read_cache().selectExpr("text_digest", "true AS known"),
            "text_digest",
            "left",
        )
        .withColumn("operation", operation)
    )
    pending = texts.filter("known IS NULL OR operation = 'encoded'")
    if not pending.isEmpty():
        precomputed = pending.filter("operation = 'reused'").select(
            "text_digest", "given.*"
        )
        encoded = embed_texts(
            repartition_if_small(
                pending.filter("operation = 'encoded'"), "text_digest"
            ),
            "entry_text",
            encoder,
        )
        upserts = precomputed.unionByName(
            encoded.select("text_digest", "embedding"), allowMissingColumns=True
        )
        table.write(upserts.withColumn("encoder", F.lit(encoder.name)))
    return texts.join(read_cache(), "text_digest").select(
        "node_no", "entry_text", "entries", "operation", "vector_node", "embedding"
    )


def _content_signature(nodes: DataFrame, *settings: object) -> str:
    checksum = nodes.selectExpr(
        "count(*)", "bit_xor(xxhash64(node_no, node_json, size(embedding), embedding))"
    ).first()
    return hashlib.sha256(repr((*checksum, *settings)).encode()).hexdigest()[:32]


def build_knowledge_index(
    spark: SparkSession,
    knowledge_path: str,
    index_path: str,
    rebuild: bool = False,
    encoder: Encoder | None = None,
    dimensions: int = EMBEDDING_DIMENSIONS,
) -> DataFrame:
    """Return the indexed knowledge base entries, rebuilding the index only if it is stale or ``rebuild`` is set.

    With an ``encoder``, entries that lack a valid embedding get one from a cache stored next to the index.
    """
    nodes = read_knowledge_nodes(spark, knowledge_path)
    table = RevisionTable(spark, f"{index_path}/entries", ENTRY_SCHEMA, key=())
    signature = _content_signature(nodes, dimensions, encoder and encoder.name)
    revisions = list(table.revisions())
    if revisions and revisions[-1].token.startswith(signature) and not rebuild:
        return table.read()

    entries = build_knowledge_entries(nodes, dimensions)
    if encoder:
        texts = refresh_embedding_cache(
            entries, f"{index_path}/embeddings", encoder, rebuild
        )
        entries = (
            entries.drop("embedding")
            .join(texts.select("entry_text", "embedding"), "entry_text")
            .withColumn(
                "searchable", is_valid_embedding(F.col("embedding"), dimensions)
            )
            .withColumn(
                "embedding_norm",
                F.expr("if(searchable, coalesce(embedding_norm, 1), NULL)"),
            )
        )
    table.write(entries, token=f"{signature}-{len(revisions)}")
    return table.read()


@dataclass(frozen=True)
class SearchResults:
    """Search ``hits``, together with the input ``questions`` and the ``entries`` that were searched."""

    questions: DataFrame
    entries: DataFrame
    hits: DataFrame

    def titled_hits(self) -> DataFrame:
        hits_with_titles = look_up(
            self.hits, self.entries.select("node_no", "title"), "node_no"
        )
        return hits_with_titles.select(
            "question_id", "hit_rank", "node_no", "kb_id", "title", "score"
        )

    def citations(self) -> DataFrame:
        return build_knowledge_references(self.questions, self.hits, self.entries)


def search_by_text(
    questions: DataFrame,
    knowledge_path: str,
    cache_path: str,
    encoder: Encoder,
    rebuild: bool = False,
) -> SearchResults:
    """Search the knowledge base for each row of ``question_id``, ``question`` and ``top_k``.

    Questions and entries use the same encoder, so precomputed node embeddings are ignored. Entry embeddings are
    cached for later searches with that encoder, and questions are deduplicated before encoding.
    """
    entries = build_knowledge_entries(
        read_knowledge_nodes(questions.sparkSession, knowledge_path)
    )
    entries = materialize(entries.withColumn("searchable", F.lit(False)))
    embeddings = refresh_embedding_cache(entries, cache_path, encoder, rebuild).select(
        "entry_text", "embedding"
    )
    entries = salted_join(
        entries.drop("embedding"), embeddings, ["entry_text"], spread_by=["node_no"]
    )
    entries = entries.withColumn(
        "searchable", F.expr("exists(embedding, number -> number != 0)")
    )
    entries, dimensions = materialize_with_metrics(entries, F.max(F.size("embedding")))

    texts = repartition_for_parallelism(
        questions.select("question").dropna().distinct(), F.xxhash64("question")
    )
    queries = questions.select("question_id", "question", "top_k")
    queries = salted_join(
        queries,
        embed_texts(texts, "question", encoder),
        ["question"],
        spread_by=["question_id"],
    )
    return SearchResults(
        questions,
        entries,
        materialize(search_knowledge(queries, entries, dimensions or 1)),
    )
