"""Exact batch BM25 ranking of all documents for a table of queries, using integer scores.

The corpus is scanned once, storing only each document's length and its postings for query terms. Queries are then
broadcast in blocks of bounded size, each represented as a DAG of the term sets its queries share. Postings are never
shuffled and each task emits only its top-k documents per query, so no term becomes a hot key.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurelens.limits import Limit
from lurelens.llm.arrays import enumerate_lists, run_offsets
from lurelens.llm.batches import (
    broadcast_model,
    lists_by_owner,
    apply_text_kernel,
    to_struct_array,
)
from lurelens.llm.hash_filter import HashFilter
from lurelens.llm.shared_terms import SharingDag
from lurelens.llm.stretches import SliceTokenizer
from lurelens.llm.words import ALPHANUMERIC
from lurelens.operators.lookup import look_up
from lurelens.operators.relational import top_n_per_group
from lurelens.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from lurelens.sources.tables import empty_table

# Average number of query terms per block, summed over its queries.
BLOCK_TERMS = Limit("spark.lurelens.blockTerms", 200_000)

_HITS_SCHEMA = "item_id bigint, doc_id bigint, score bigint"
_POSTINGS_SCHEMA = "length bigint, terms array<bigint>, counts array<bigint>"

# Limit on the number of score accumulator cells per task.
_MAX_ACCUMULATOR_CELLS = 1 << 20

# Number of tasks whose top-k results are merged together before the final per-query merge.
_MERGE_FAN_IN = 512


@dataclass(frozen=True)
class Bm25:
    """BM25 with ``k1`` in tenths and ``b`` in percent. A term's score is weight times saturation (in millionths)."""

    k1_tenths: int = 20
    b_percent: int = 50

    @staticmethod
    def weight(doc_freq: Column, num_docs: int) -> Column:
        """Return a term's inverse document frequency in thousandths."""
        return F.floor(1000 * F.ln(F.lit(2.0 * num_docs + 2) / (2 * doc_freq + 1)))

    def damping(self, num_docs: int, total_terms: int) -> Column:
        """Return the term frequency, in thousandths, that gives half saturation for the row's document ``length``."""
        relative_length = f"CAST({self.b_percent} * length AS decimal(19)) * {num_docs}L div {total_terms}L"
        return F.expr(
            f"{self.k1_tenths} * ({100 - self.b_percent} + {relative_length})"
        )

    @staticmethod
    def saturation(counts: np.ndarray, damping: np.ndarray) -> np.ndarray:
        return 10**9 * counts // (1000 * counts + damping)


def _sum_term_counts(
    text_idx: np.ndarray, terms: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (text, term) pairs and their summed counts, ordered by text index."""
    keys = text_idx << 32 | pd.factorize(terms)[0]
    order = np.argsort(keys)
    starts = run_offsets(keys[order])[:-1]
    return (
        text_idx[order[starts]],
        terms[order[starts]],
        np.add.reduceat(counts[order], starts),
    )


def _build_postings(texts: pa.Array, wanted: HashFilter | None = None) -> pa.Array:
    """Return each text's length in terms and the frequencies of terms that pass the optional ``wanted`` filter."""
    lengths = np.zeros(len(texts), np.int64)
    parts = []
    for text_slice in SliceTokenizer(ALPHANUMERIC).stretches(texts):
        lengths[text_slice.texts] += text_slice.own_counts
        text_idx = np.repeat(text_slice.texts, text_slice.own_counts)
        terms = text_slice.words.hashes.view(np.int64)
        if wanted is not None:
            selected = np.flatnonzero(wanted.may_hold(terms))
            text_idx = text_idx[selected]
            terms = terms[selected]
        parts.append(_sum_term_counts(text_idx, terms, np.ones(len(terms), np.int64)))
    text_idx, terms, counts = (
        parts[0]
        if len(parts) == 1
        else _sum_term_counts(*map(np.concatenate, zip(*parts)))
    )
    group_by_text = partial(lists_by_owner, text_idx, len(texts))
    return to_struct_array(
        length=lengths,
        terms=group_by_text(pa.array(terms)),
        counts=group_by_text(pa.array(counts)),
    )


class _TopKCollector:
    """Tracks the top-k documents per query and the score and id thresholds a new candidate must beat."""

    def __init__(self, queries: int, k: int) -> None:
        self.k = k
        self.offers = [np.zeros((3, 0), np.int64)]
        self.waiting = 0
        self.last_score = np.zeros((queries, 1), np.int64)
        self.last_id = np.full((queries, 1), np.iinfo(np.int64).min)

    def offer(self, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        query_idx, doc_idx = np.nonzero(
            (scores > self.last_score)
            | (scores == self.last_score) & (doc_ids < self.last_id)
        )
        self.offers.append(
            np.stack([query_idx, doc_ids[doc_idx], scores[query_idx, doc_idx]])
        )
        self.waiting += len(query_idx)
        if self.waiting > len(scores) * self.k // 4:
            self.best()

    def best(self) -> np.ndarray:
        """Prune candidates to the top k per query and return three rows: query indices, document ids and scores."""
        query_idx, doc_ids, scores = candidates = np.hstack(self.offers)
        candidates = candidates[:, np.lexsort((doc_ids, -scores, query_idx))]
        rank = enumerate_lists(np.bincount(query_idx))[1] + 1
        query_idx, doc_ids, scores = candidates[:, rank == self.k]
        self.last_id[query_idx, 0], self.last_score[query_idx, 0] = doc_ids, scores
        self.offers, self.waiting = [candidates[:, rank <= self.k]], 0
        return self.offers[0]


class QueryBlock:
    """A block of queries scored together, built from rows of ``item_id``, ``term``, ``weight`` and ``share``."""

    def __init__(self, rows: pa.Table) -> None:
        items = (
            rows["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
        )
        terms, first_idx, codes = np.unique(
            rows["term"].to_numpy(), return_index=True, return_inverse=True
        )
        self.item_ids = items.dictionary
        self.terms = pd.Index(terms)
        self.weights = rows["weight"].to_numpy()[first_idx]
        queries = pd.Series(codes).groupby(items.indices.to_numpy()).agg(list).tolist()
        self.dag = SharingDag.mine(queries, rows["share"].to_numpy()[first_idx])

    def scores(self, postings: pa.RecordBatch) -> np.ndarray:
        """Return the query-by-document score matrix."""
        term_idx = self.terms.get_indexer(postings["terms"].flatten().to_numpy())
        in_block = np.flatnonzero(term_idx >= 0)
        term_idx = term_idx[in_block]
        doc_idx = postings["terms"].value_parent_indices().to_numpy()[in_block]
        counts = postings["counts"].flatten().to_numpy()[in_block]
        damping = postings["damping"].to_numpy()[doc_idx]
        return self.dag.sums(
            len(postings),
            doc_idx,
            term_idx,
            self.weights[term_idx] * Bm25.saturation(counts, damping),
        )

    def best(
        self, batches: Iterator[pa.RecordBatch], k: int
    ) -> Iterator[pa.RecordBatch]:
        collector = _TopKCollector(self.dag.queries, k)
        chunk_size = _MAX_ACCUMULATOR_CELLS // self.dag.accumulators + 1
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                postings = batch.slice(start, chunk_size)
                collector.offer(self.scores(postings), postings["doc_id"].to_numpy())
        query_idx, doc_ids, scores = collector.best()
        yield pa.record_batch(
            {
                "item_id": self.item_ids.take(query_idx),
                "doc_id": doc_ids,
                "score": scores,
            }
        )


def _search_block(postings: DataFrame, block: QueryBlock, k: int) -> DataFrame:
    broadcast_block = broadcast_model(postings.sparkSession, block)
    order = [F.desc("score"), "doc_id"]
    hits = postings.mapInArrow(
        lambda batches: broadcast_block.value.best(batches, k), _HITS_SCHEMA
    )
    hits = hits.withColumn("tasks", F.expr(f"spark_partition_id() div {_MERGE_FAN_IN}"))
    hits = top_n_per_group(hits, ["item_id", "tasks"], order, k, "place")
    ranked = materialize(
        top_n_per_group(hits, ["item_id"], order, k, "rank").select(
            "item_id", "rank", "doc_id", "score"
        )
    )
    broadcast_block.unpersist()
    return ranked


def rank_documents(
    docs: DataFrame, queries: DataFrame, k: int = 50, model: Bm25 = Bm25()
) -> DataFrame:
    """Return the top ``k`` documents per query (``item_id``, ``text``) as 1-based ``rank``, ``doc_id`` and ``score``.

    Text is split on non-alphanumeric ASCII characters, only A-Z is lowercased, and terms are compared by 64-bit hash.
    Terms are deduplicated within a query, and rows with the same ``item_id`` (including null) form one query. Only
    positive scores are ranked, so a query may return fewer than ``k`` rows or none. Ties are broken by ascending id.

    Null and empty texts have no terms and are excluded from corpus statistics. Every other row counts as a document,
    including duplicates; documents with a null id count in the statistics but are never returned. Other columns are
    ignored. The result is empty if there are no documents or no queries.
    """
    if k < 1:
        raise ValueError("at least one document must be wanted")
    spark = docs.sparkSession
    query_terms = queries.select(
        F.expr("bigint(item_id) AS item_id"),
        apply_text_kernel(_build_postings, _POSTINGS_SCHEMA).alias("own"),
    )
    query_terms = materialize(
        query_terms.select("item_id", F.explode("own.terms").alias("term")).distinct()
    )

    term_filter = broadcast_model(spark, HashFilter.of(query_terms.select("term")))
    postings = docs.select(
        "doc_id",
        apply_text_kernel(
            lambda texts: _build_postings(texts, term_filter.value), _POSTINGS_SCHEMA
        ).alias("own"),
    )
    postings = postings.selectExpr("bigint(doc_id) AS doc_id", "own.*").where(
        "length > 0"
    )
    postings, num_docs, total_terms = materialize_with_metrics(
        postings, F.count("*"), F.sum("length")
    )
    term_filter.unpersist()
    results = empty_table(
        spark, "item_id bigint, rank int, doc_id bigint, score bigint"
    )
    if not num_docs:
        return results

    doc_freqs = (
        postings.select(F.explode("terms").alias("term")).groupBy("term").count()
    )
    weight = model.weight(F.col("count"), num_docs)
    doc_fraction = F.col("count") / num_docs
    weighted_terms = look_up(
        query_terms,
        doc_freqs.select("term", weight.alias("weight"), doc_fraction.alias("share")),
        "term",
    )
    query_terms, num_query_terms = materialize_with_count(
        weighted_terms.where("weight > 0")
    )
    query_terms = query_terms.withColumn(
        "block",
        F.pmod(F.xxhash64("item_id"), num_query_terms // BLOCK_TERMS.of(docs) + 1),
    )
    postings = postings.where("doc_id IS NOT NULL AND size(terms) > 0")
    postings = postings.select(
        "doc_id",
        "terms",
        "counts",
        model.damping(num_docs, total_terms).alias("damping"),
    )
    for (block_id,) in query_terms.select("block").distinct().collect():
        results = results.union(
            _search_block(
                postings,
                QueryBlock(query_terms.where(f"block = {block_id}").toArrow()),
                k,
            )
        )
    return results
