"""Exact Jaccard self-join on word shingles, using a token-group matrix.

Similar texts are clustered into families, and each family is split into groups of bounded size. Each group is stored
with the union of its tokens. A sparse matrix from rare tokens to families generates candidate group pairs, which are
pruned using compact summaries of the unions before the groups are shuffled. The members of one group then act as
queries against the other, whose members are compared only with queries that sufficiently overlap its union.

Shingles are compared by their 64-bit hashes. There is no other approximation, and results are never truncated.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurelens.limits import Limit
from lurelens.llm.documents import pack_documents, text_digest, unpack_documents
from lurelens.llm.exchange import CHUNK_BYTES, chunk_count
from lurelens.llm.shingle_sets import LinkRule, shingle_sets
from lurelens.llm.token_groups import (
    GROUP_SQL,
    GROUP_SUMMARY_SQL,
    GroupSummary,
    TokenGroup,
)
from lurelens.operators.graphs import connected_components, label_components
from lurelens.operators.lookup import look_up, salted_join
from lurelens.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    materialize_result,
)
from lurelens.sources.tables import empty_table

# Target average group size, in members and in total tokens.
GROUP_MEMBERS = Limit("spark.lurelens.groupMembers", 256)
GROUP_TOKENS = Limit("spark.lurelens.groupTokens", 250_000)


def _split_families(members: DataFrame) -> DataFrame:
    """Add each member's ``part`` and its family's number of ``parts``. The most typical member goes in part 0."""
    parts_by_members = F.count("*") / GROUP_MEMBERS.of(members)
    parts_by_tokens = F.least(
        F.sum("n_shingles") / GROUP_TOKENS.of(members), F.count("*")
    )
    families = members.groupBy("family").agg(
        F.ceil(F.greatest(parts_by_members, parts_by_tokens)).alias("parts"),
        F.max_by("vertex", "typicality").alias("hub"),
    )
    return look_up(members, families.where("parts > 1"), "family", "left").selectExpr(
        *members.columns,
        "coalesce(parts, 1) AS parts",
        "if(vertex != hub, pmod(xxhash64(vertex), parts), 0) AS part",
    )


def _build_token_groups(partitioned: DataFrame, *extra_columns: str) -> DataFrame:
    """Build one ``group`` struct per family part, including ``extra_columns`` as arrays in member order."""

    @F.arrow_udf(GROUP_SQL)
    def build_group(member_lists: pa.Array) -> pa.Array:
        return pa.array(
            [TokenGroup.of(members.as_py()).as_row() for members in member_lists]
        )

    members = F.collect_list(
        F.struct("vertex", "n_shingles", "tokens", *extra_columns)
    ).alias("members")
    grouped = (
        partitioned.repartition("family", "part").groupBy("family", "part").agg(members)
    )
    group = build_group("members")
    for name in extra_columns:
        group = group.withField(name, F.col("members")[name])
    return grouped.select("family", "part", group.alias("group"))


def _join_pair_groups(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    query_groups = groups.selectExpr(
        "family AS query_family", "part AS query_part", "group AS queries"
    )
    with_queries = salted_join(
        pairs,
        query_groups,
        ["query_family", "query_part"],
        spread_by=["family", "part"],
    )
    return salted_join(
        with_queries,
        groups,
        ["family", "part"],
        spread_by=["query_family", "query_part"],
    )


def _qualifying(pairs: DataFrame, groups: DataFrame, rule: LinkRule) -> DataFrame:
    """Prune candidate pairs whose group summaries rule out a link."""

    @F.arrow_udf(GROUP_SUMMARY_SQL)
    def summarize(rows: pa.Array) -> pa.Array:
        return pa.array(
            [TokenGroup.from_row(row.as_py()).outline()._asdict() for row in rows]
        )

    @F.arrow_udf("boolean")
    def may_link(queries: pa.Array, targets: pa.Array) -> pa.Array:
        summary_pairs = zip(queries.to_pylist(), targets.to_pylist())
        return pa.array(
            [
                GroupSummary(**query).may_link(GroupSummary(**target), rule)
                for query, target in summary_pairs
            ]
        )

    summaries = materialize(groups.withColumn("group", summarize("group")))
    return materialize(
        _join_pair_groups(pairs, summaries)
        .where(may_link("queries", "group"))
        .select(*pairs.columns)
    )


def _meetings(groups: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the ``queries`` and ``group`` to compare for each pair, plus every group paired with itself."""
    return (
        _join_pair_groups(pairs, groups)
        .select("queries", "group")
        .union(groups.selectExpr("group AS queries", "group"))
    )


def _spanning_forest(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges to at most one per vertex while preserving the connected components."""
    vertices, endpoints = np.unique([src, dst], return_inverse=True)
    return (
        vertices,
        vertices[label_components(len(vertices), *endpoints.reshape(2, -1))],
    )


def _search(
    groups: DataFrame, pairs: DataFrame, rule: LinkRule, every_link: bool
) -> DataFrame:
    """Find links within each group and between paired groups.

    If ``every_link`` is set, return all links with their similarity. Otherwise return enough to preserve connectivity.
    """

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forests = []
            for queries, group in zip(batch["queries"], batch["group"]):
                links = TokenGroup.from_row(group.as_py()).search(
                    TokenGroup.from_row(queries.as_py()), rule
                )
                if every_link:
                    yield pa.record_batch(list(links), ["src", "dst", "similarity"])
                else:
                    forests.append(_spanning_forest(*links[:2]))
            if forests:
                yield pa.record_batch(
                    [np.concatenate(endpoints) for endpoints in zip(*forests)],
                    ["src", "dst"],
                )

    schema = "src bigint, dst bigint" + (", similarity double" if every_link else "")
    return (
        _meetings(groups, pairs).mapInArrow(search_batches, schema).where("src != dst")
    )


def _find_components(links: DataFrame) -> DataFrame:
    return connected_components(materialize(links.withColumn("graph", F.lit(0)))).drop(
        "graph"
    )


def _find_connected_cores(members: DataFrame, rule: LinkRule) -> DataFrame:
    """Find large connected subsets of members (cores) in linear time, returning the ``core`` of each ``vertex``.

    Each part of a large family is paired only with the previous part and the part holding the most typical member.
    This is enough to connect a large cluster of near-duplicates, which then need no further comparison with each other.
    """
    groups, num_groups = materialize_with_count(
        _build_token_groups(_split_families(members).where("parts > 1"))
    )
    if not num_groups:
        return empty_table(members.sparkSession, "vertex bigint, core bigint")
    pairs = groups.where("part > 0").selectExpr(
        "family AS query_family", "part AS query_part", "family"
    )
    pairs = pairs.withColumn(
        "part", F.expr("explode(array_distinct(array(0, query_part - 1)))")
    )
    components = _find_components(
        _search(groups, pairs, rule, every_link=False)
    ).withColumnRenamed("component", "core")
    large_cores = (
        components.groupBy("core")
        .count()
        .where(f"count > {GROUP_MEMBERS.of(members) // 2}")
    )
    return look_up(components, large_cores, "core").select("vertex", "core")


def _candidate_pairs(partitioned: DataFrame) -> DataFrame:
    """Return pairs of distinct groups whose families share a probe token and that are not in the same core."""
    family_info = F.struct("family", "parts", "core")
    token_index = materialize(
        partitioned.select(
            F.explode("probes").alias("token"), family_info.alias("own")
        ).distinct()
    )
    matches = salted_join(
        token_index.withColumnRenamed("own", "query"),
        token_index,
        ["token"],
        spread_by=["query"],
    )
    cross_family = matches.where("query.family < own.family").select("query", "own")
    same_family = partitioned.where("parts > 1").select(
        family_info.alias("query"), family_info.alias("own")
    )
    family_pairs = (
        cross_family.union(same_family)
        .where("query.core IS NULL OR NOT query.core <=> own.core")
        .distinct()
    )
    query_parts = family_pairs.selectExpr(
        "query.family AS query_family", "own.*", "query.parts AS query_parts"
    )
    query_parts = query_parts.withColumn(
        "query_part", F.expr("explode(sequence(0, query_parts - 1))")
    )
    pairs = query_parts.repartition("query_family", "query_part", "family").selectExpr(
        "query_family",
        "query_part",
        "family",
        "explode(sequence(0, parts - 1)) AS part",
    )
    return materialize(pairs.where("query_family != family OR query_part < part"))


def _find_links(members: DataFrame, rule: LinkRule, every_link: bool) -> DataFrame:
    partitioned = _split_families(members)
    groups = materialize(_build_token_groups(partitioned))
    return _search(
        groups,
        _qualifying(_candidate_pairs(partitioned), groups, rule),
        rule,
        every_link,
    )


def _split_families_by_core(members: DataFrame, cores: DataFrame) -> DataFrame:
    """Add each member's ``core`` (null if it has none) and subdivide the families by core."""
    return look_up(members, cores, "vertex", "left").withColumn(
        "family", F.xxhash64("family", "core")
    )


def _find_cliques(members: DataFrame, rule: LinkRule) -> DataFrame:
    """Find cliques within large families, returning the clique id as the ``core`` of each ``vertex``.

    Jaccard distance obeys the triangle inequality, so all members within half the distance threshold of one member
    link with each other.
    """
    partitioned = materialize(_split_families(members).where("parts > 1"))
    hubs = materialize(
        partitioned.where("part = 0")
        .groupBy("family")
        .agg(F.max_by("vertex", "typicality").alias("core"))
    )
    groups = materialize(_build_token_groups(partitioned))
    pairs = groups.where("part > 0").selectExpr(
        "family AS query_family", "part AS query_part", "family", "0L AS part"
    )
    close_links = _search(
        groups, pairs, replace(rule, percent=(101 + rule.percent) // 2), every_link=True
    )
    hub_neighbours = look_up(
        close_links.selectExpr("src AS vertex", "dst AS core"), hubs, "core"
    ).select("vertex", "core")
    return hub_neighbours.union(hubs.selectExpr("core AS vertex", "core"))


def _count_neighbours(members: DataFrame, rule: LinkRule) -> DataFrame:
    """Sum the ``copies`` of the neighbours of each ``vertex`` as ``partners``, without emitting a row per link."""

    def count_partners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in zip(batch["queries"], batch["group"]):
                sides = [side.as_py() for side in pair]
                queries, group = map(TokenGroup.from_row, sides)
                src, dst, _ = group.search(queries, rule)
                dedup_mask = (src < dst) | (queries.vertices[0] != group.vertices[0])
                src_copies = pd.Series(sides[0]["copies"], queries.vertices).loc[
                    src[dedup_mask]
                ]
                dst_copies = pd.Series(sides[1]["copies"], group.vertices).loc[
                    dst[dedup_mask]
                ]
                vertices, inverse = np.unique(
                    np.concatenate([src[dedup_mask], dst[dedup_mask]]),
                    return_inverse=True,
                )
                partners = np.bincount(
                    inverse, np.concatenate([dst_copies, src_copies])
                ).astype(np.int64)
                yield pa.record_batch({"vertex": vertices, "partners": partners})

    cliques = materialize_result(
        members.sparkSession, lambda: _find_cliques(members, rule)
    )
    partitioned = _split_families(_split_families_by_core(members, cliques))
    groups = materialize(_build_token_groups(partitioned, "copies", "core"))
    group_pairs = _meetings(
        groups, _qualifying(_candidate_pairs(partitioned), groups, rule)
    )
    pairs_to_search = group_pairs.where(
        "coalesce(queries.core[0] != group.core[0], true)"
    )
    clique_members = partitioned.where("core IS NOT NULL").select(
        "vertex", "core", "copies"
    )
    clique_members = look_up(
        clique_members,
        clique_members.groupBy("core").agg(F.sum("copies").alias("size")),
        "core",
    )
    partial_counts = pairs_to_search.mapInArrow(
        count_partners, "vertex bigint, partners bigint"
    )
    partial_counts = partial_counts.union(
        clique_members.selectExpr("vertex", "size - copies")
    )
    return partial_counts.groupBy("vertex").agg(F.sum("partners").alias("partners"))


def _with_link_counts(
    texts: DataFrame, rows: DataFrame, members: DataFrame, rule: LinkRule
) -> DataFrame:
    texts = materialize(
        texts.join(rows.groupBy("digest").agg(F.count("*").alias("copies")), "digest")
    )
    neighbour_counts = _count_neighbours(
        look_up(members, texts.select("vertex", "copies"), "vertex"), rule
    )
    n_links = F.expr("if(n_shingles > 0, copies - 1 + coalesce(partners, 0), 0)")
    return (
        texts.join(neighbour_counts, "vertex", "left")
        .withColumn("n_links", n_links)
        .drop("copies", "partners")
    )


def _prepare_join_inputs(
    docs: DataFrame, rule: LinkRule
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's ``digest``, the distinct texts with their lowest ``doc_id``, and the candidate shingle sets."""
    rows = docs.select("doc_id", text_digest(), F.octet_length("text").alias("bytes"))
    rows, num_chunks = materialize_with_metrics(
        rows, chunk_count(F.col("bytes"), CHUNK_BYTES.of(docs))
    )
    sets = materialize(shingle_sets(docs, num_chunks, rule))
    min_ids = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    texts = sets.select("digest", "vertex", "n_shingles").join(min_ids, "digest")
    return rows.drop("bytes"), texts, sets.where("family IS NOT NULL").drop("digest")


def _compute_similarity_classes(
    docs: DataFrame, rule: LinkRule, count_links: bool = False
) -> DataFrame:
    rows, texts, members = _prepare_join_inputs(docs, rule)
    if count_links:
        texts = _with_link_counts(texts, rows, members, rule)
    cores = materialize_result(
        docs.sparkSession, lambda: _find_connected_cores(members, rule)
    )
    components = _find_components(
        _find_links(
            _split_families_by_core(members, cores), rule, every_link=False
        ).union(cores)
    )
    texts = texts.join(components, "vertex", "left").withColumn(
        "component", F.coalesce("component", "vertex")
    )
    texts = materialize(texts)
    component_ids = texts.groupBy("component").agg(F.min("doc_id").alias("first_id"))
    texts = salted_join(
        texts.drop("doc_id"), component_ids, ["component"], spread_by=["vertex"]
    )
    labelled = salted_join(rows, texts, ["digest"], spread_by=["doc_id"])
    return labelled.selectExpr(
        "*", "if(n_shingles > 0, first_id, doc_id) AS component_id"
    ).drop("vertex", "first_id")


def similarity_classes(
    docs: DataFrame, rule: LinkRule = LinkRule(), count_links: bool = False
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size yields one shingle.
    A null, empty or blank text yields none and forms its own component. Links depend only on the text, so rows with
    the same id may be in different components. Null ids are ignored when choosing ``component_id``, which is null
    only if the component has no other id.

    ``count_links`` adds ``n_links``, the exact number of other rows linked to each row, including exact duplicates.
    This requires a second search, which compares large near-duplicate clusters group by group unless their members
    are very similar.
    """
    classes = materialize_result(
        docs.sparkSession, lambda: _compute_similarity_classes(docs, rule, count_links)
    )
    return classes.select(
        "doc_id", "n_shingles", "component_id", *(["n_links"] if count_links else [])
    )


def similar_pairs(docs: DataFrame, rule: LinkRule = LinkRule()) -> DataFrame:
    """Return each linked pair of distinct texts once, as ``doc_id``, ``other_doc_id`` and ``similarity``.

    Identical texts are represented by their smallest id. A near-duplicate cluster has a quadratic number of links,
    which ``similarity_classes`` avoids enumerating.
    """
    _, texts, members = _prepare_join_inputs(docs, rule)
    links = _find_links(
        members.withColumn("core", F.lit(None).cast("bigint")), rule, every_link=True
    )
    links = materialize(
        links.selectExpr(
            "least(src, dst) src", "greatest(src, dst) dst", "similarity"
        ).distinct()
    )
    for endpoint in ("src", "dst"):
        links = look_up(
            links,
            texts.selectExpr(f"vertex AS {endpoint}", f"doc_id AS {endpoint}_id"),
            endpoint,
        )
    ordered = links.selectExpr("array_sort(array(src_id, dst_id)) AS ids", "similarity")
    return ordered.selectExpr(
        "ids[0] AS doc_id", "ids[1] AS other_doc_id", "similarity"
    )


def drop_near_duplicates(docs: DataFrame, rule: LinkRule = LinkRule()) -> DataFrame:
    """Keep one row with the smallest id per component, preserving all columns. Rows without words are always kept."""
    row_key = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest"
    ).alias("identity")

    def find_duplicates() -> DataFrame:
        rows = (
            _compute_similarity_classes(docs, rule)
            .where("n_shingles > 0")
            .groupBy("component", row_key)
        )
        rows = materialize(rows.agg(F.count("*").alias("repeats")))
        components = rows.groupBy("component").agg(
            F.min("identity").alias("keeper"), F.sum("repeats").alias("size")
        )
        duplicates = look_up(rows, components.where("size > 1"), "component").where(
            "identity != keeper OR repeats > 1"
        )
        return duplicates.selectExpr("identity", "identity = keeper AS keep_one")

    duplicate_keys = materialize_result(docs.sparkSession, find_duplicates)
    keyed = pack_documents(docs, "doc_id", text_digest()).select("document", row_key)
    flagged = look_up(keyed, duplicate_keys, "identity", "left")
    deduplicated = flagged.where("keep_one IS NULL")
    if not duplicate_keys.where("keep_one").isEmpty():
        deduplicated = deduplicated.union(
            flagged.where("keep_one").dropDuplicates(["identity"])
        )
    return unpack_documents(deduplicated)
