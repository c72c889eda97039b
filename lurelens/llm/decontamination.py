"""Detect exact and near-duplicate occurrences of benchmark items in documents.

A window of each item's length slides over every document one word at a time. Windows whose SimHash is within a Hamming
radius of an item's are candidates, which are verified by exact weighted Jaccard similarity on word shingles. Shingles
are weighted by inverse document frequency (IDF) over the items, so wording common to many questions counts for little.

The benchmark is broadcast so that documents can be searched without a shuffle. A large benchmark is broadcast in
size-bounded slices. In that case a single corpus scan prefilters for texts with a high density of benchmark shingles,
and each slice is matched against only those texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurelens.limits import BROADCAST_NUMBERS
from lurelens.llm.arrays import enumerate_lists, lengths_to_offsets
from lurelens.llm.batches import (
    broadcast_model,
    lists_by_owner,
    apply_text_kernel,
    to_struct_array,
)
from lurelens.llm.documents import pack_documents, text_digest, unpack_documents
from lurelens.llm.hash_filter import HashFilter
from lurelens.llm.simhash import HammingIndex, window_fingerprints
from lurelens.llm.stretches import SliceTokenizer, TextSlice
from lurelens.llm.words import ALPHANUMERIC, TokenizedTexts, fold
from lurelens.operators.lookup import look_up, salted_join
from lurelens.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from lurelens.sources.tables import empty_table

_MATCHES_SQL = "array<struct<item_id bigint, similarity double, first_word bigint, end_word bigint>>"
_MATCH_TYPE = pa.struct(
    dict(
        item_id=pa.int64(),
        similarity=pa.float64(),
        first_word=pa.int64(),
        end_word=pa.int64(),
    )
)

# Batch sizes for window enumeration and lookup. These bound memory, since a text may consist entirely of items.
_MAX_ENUMERATED_WINDOWS = 1 << 21
_WINDOW_BATCH_SIZE = 1 << 11


@dataclass(frozen=True)
class MatchRule:
    """Match thresholds: SimHash Hamming distance at most ``radius`` and Jaccard similarity at least ``min_similarity``.

    An item shorter than ``shingle_words`` is treated as a single shingle and must match exactly. Increase
    ``min_item_words`` to skip trivial items such as "yes".
    """

    shingle_words: int = 3
    min_similarity: float = 0.5
    radius: int = 15
    min_item_words: int = 1


def _make_tokenizer(window_sizes: Sequence[int]) -> SliceTokenizer:
    """Create a tokenizer with enough overlap that every window of a long text is fully contained in some slice."""
    return SliceTokenizer(ALPHANUMERIC, overlap=max(window_sizes), prepare=fold)


def _iter_candidate_windows(
    words: TokenizedTexts,
    in_benchmark: np.ndarray,
    sizes: Sequence[int],
    rule: MatchRule,
) -> Iterator[np.ndarray]:
    """Yield batches of (start, end, item size) rows sorted by start. A text shorter than the item size is one window.

    The fraction of a window's shingles that occur in the benchmark is an upper bound on its similarity to any item, so
    windows where that fraction is too low are pruned.
    """
    overlap = rule.shingle_words - 1
    cum_hits = lengths_to_offsets(in_benchmark).astype(np.int32)
    step = _MAX_ENUMERATED_WINDOWS // len(sizes)
    for batch_start in range(0, len(in_benchmark), step):
        text_idx = np.arange(
            *np.searchsorted(words.offsets[:-1], [batch_start, batch_start + step])
        )
        windows = []
        word_counts = words.offsets[text_idx + 1] - words.offsets[text_idx]
        for size in sizes:
            span = size - overlap
            batch_cum_hits = cum_hits[batch_start : batch_start + step + span]
            min_hits = max(int(rule.min_similarity * span), 1)
            starts = batch_start + np.flatnonzero(
                batch_cum_hits[span:] - batch_cum_hits[:-span] >= min_hits
            )
            starts = starts[starts + size <= words.offsets[words.text_of(starts) + 1]]
            short_texts = text_idx[(word_counts < size) & (word_counts > overlap)]
            ends = np.concatenate([starts + size, words.offsets[short_texts + 1]])
            starts = np.concatenate([starts, words.offsets[short_texts]])
            windows.append(np.column_stack([starts, ends, np.full(len(starts), size)]))
        starts, ends, _ = (windows := np.concatenate(windows)).T
        min_hits = np.floor(rule.min_similarity * (ends - starts - overlap)).clip(1)
        windows = windows[cum_hits[ends - overlap] - cum_hits[starts] >= min_hits]
        yield windows[np.argsort(windows[:, 0])]


class BenchmarkSlice:
    """Search index over a subset of benchmark items. Requires ``item_id``, ``text`` and per-shingle ``weights``."""

    def __init__(self, items: pa.Table, rule: MatchRule) -> None:
        words = TokenizedTexts.folded(items["text"].combine_chunks())
        self.rule = rule
        self.item_ids = items["item_id"].to_pylist()
        self.sizes = words.counts
        self.distinct_sizes = sorted(set(words.counts.tolist()))
        weights = items["weights"].combine_chunks()
        vocabulary, first_idx = np.unique(
            weights.keys.to_numpy().view(np.uint64), return_index=True
        )
        self.known = pd.Index(vocabulary)
        self.weights = weights.items.to_numpy()[first_idx]
        item_idx, shingles = words.shingles(rule.shingle_words)
        shingle_ids = self.known.get_indexer(shingles)
        self.item_weights = np.bincount(item_idx, self.weights[shingle_ids])
        item_shingle_keys, self.times_held = np.unique(
            item_idx << 32 | shingle_ids, return_counts=True
        )
        self.held = pd.Index(item_shingle_keys)
        fingerprints = window_fingerprints(
            words.hashes, words.offsets[:-1], words.offsets[1:]
        )
        self.index = HammingIndex.of(fingerprints, rule.radius)

    def _candidates(
        self, words: TokenizedTexts, shingle_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (starts, ends, item indices) batches for windows within the Hamming radius of a same-size item."""
        for windows in _iter_candidate_windows(
            words, shingle_ids >= 0, self.distinct_sizes, self.rule
        ):
            for offset in range(0, len(windows), _WINDOW_BATCH_SIZE):
                starts, ends, sizes = windows[offset : offset + _WINDOW_BATCH_SIZE].T
                word_hashes = words.hashes[starts[0] : ends.max()]
                fingerprints = window_fingerprints(
                    word_hashes, starts - starts[0], ends - starts[0]
                )
                window_idx, item_idx = self.index.within_radius(fingerprints)
                is_same_size = sizes[window_idx] == self.sizes[item_idx]
                yield starts[window_idx[is_same_size]], ends[
                    window_idx[is_same_size]
                ], item_idx[is_same_size]

    def _similarities(
        self,
        shingle_ids: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        item_idx: np.ndarray,
    ) -> np.ndarray:
        """Compute the weighted Jaccard similarity between the shingle multisets of each window and its item.

        Window shingles with no match in the item get the maximum weight of 1.
        """
        shingle_counts = ends - starts - self.rule.shingle_words + 1
        window_idx, position = enumerate_lists(shingle_counts)
        window_shingles = shingle_ids[starts[window_idx] + position]
        pairs, pair_counts = np.unique(
            (window_idx << 32 | window_shingles)[window_shingles >= 0],
            return_counts=True,
        )
        window_idx = pairs >> 32
        window_shingles = pairs & 0xFFFFFFFF
        item_shingle_idx = self.held.get_indexer(
            item_idx[window_idx] << 32 | window_shingles
        )
        matched_counts = np.minimum(pair_counts, self.times_held[item_shingle_idx]) * (
            item_shingle_idx >= 0
        )
        unmatched_counts = shingle_counts - np.bincount(
            window_idx, matched_counts, len(starts)
        )
        intersection_weight = np.bincount(
            window_idx, matched_counts * self.weights[window_shingles], len(starts)
        )
        return np.round(
            intersection_weight / (self.item_weights[item_idx] + unmatched_counts), 12
        )

    def _verified(self, text_slice: TextSlice) -> Iterator[tuple]:
        """Yield (text index, item index, similarity, first word, end word) for each matching window, in order."""
        words = text_slice.words
        shingle_ids = self.known.get_indexer(words.runs(self.rule.shingle_words))
        for starts, ends, item_idx in self._candidates(words, shingle_ids):
            similarities = self._similarities(shingle_ids, starts, ends, item_idx)
            text_idx = words.text_of(starts)
            offset, is_match = (
                text_slice.first_word - words.offsets[text_idx],
                similarities >= self.rule.min_similarity,
            )
            columns = (
                text_slice.first_text + text_idx,
                item_idx,
                similarities,
                starts + offset,
                ends + offset,
            )
            yield from zip(*(column[is_match].tolist() for column in columns))

    def search(self, texts: pa.Array) -> pa.Array:
        """For each text, return the best-matching window of every item it contains. Ties go to the earliest window."""
        best_matches: list[dict[int, tuple]] = [{} for _ in range(len(texts))]
        for text_slice in _make_tokenizer(self.distinct_sizes).stretches(texts):
            for text_idx, item_idx, similarity, *window in self._verified(text_slice):
                if (
                    item_idx not in best_matches[text_idx]
                    or similarity > best_matches[text_idx][item_idx][1]
                ):
                    best_matches[text_idx][item_idx] = (
                        self.item_ids[item_idx],
                        similarity,
                        *window,
                    )
        return pa.array(
            [list(matches.values()) for matches in best_matches], pa.list_(_MATCH_TYPE)
        )


def _add_shingle_weights(benchmark: DataFrame, rule: MatchRule) -> DataFrame:
    """Deduplicate items, drop empty or too-short ones, and add word count ``size`` and IDF ``weights`` in (0, 1]."""

    def extract_shingles(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts.folded(texts)
        text_idx, shingles = words.shingles(rule.shingle_words)
        return to_struct_array(
            size=words.counts,
            shingles=lists_by_owner(
                text_idx, len(texts), pa.array(shingles.view(np.int64))
            ),
        )

    items = benchmark.select(F.col("item_id").cast("bigint"), "text").distinct()
    items = items.withColumn(
        "own",
        apply_text_kernel(extract_shingles, "size bigint, shingles array<bigint>"),
    )
    items = items.selectExpr(
        "item_id", "text", "own.size", "array_distinct(own.shingles) AS shingles"
    )
    items, num_items = materialize_with_count(
        items.where(f"size >= {max(rule.min_item_words, 1)}")
    )
    items = items.withColumn("item", F.xxhash64("item_id", "text"))
    item_shingles = items.select("item", F.explode("shingles").alias("shingle"))
    idf = F.log1p(num_items / F.count("*")) / F.log1p(F.lit(num_items))
    item_shingles = look_up(
        item_shingles,
        item_shingles.groupBy("shingle").agg(idf.alias("weight")),
        "shingle",
    )
    weights = F.map_from_entries(F.collect_list(F.struct("shingle", "weight"))).alias(
        "weights"
    )
    return items.drop("shingles").join(
        item_shingles.groupBy("item").agg(weights), "item"
    )


def _find_contaminated_texts(
    docs: DataFrame, items: DataFrame, rule: MatchRule
) -> DataFrame:
    """Return ``digest`` and ``matches`` for each distinct text containing an item from the given benchmark slice."""
    broadcast_index = broadcast_model(
        items.sparkSession, BenchmarkSlice(items.toArrow(), rule)
    )
    results = docs.select(
        "text",
        apply_text_kernel(
            lambda texts: broadcast_index.value.search(texts), _MATCHES_SQL
        ).alias("matches"),
    )
    contaminated = materialize(
        results.where("size(matches) > 0")
        .select(text_digest(), "matches")
        .dropDuplicates(["digest"])
    )
    broadcast_index.unpersist()
    return contaminated


def _find_candidate_texts(
    docs: DataFrame, items: DataFrame, sizes: Sequence[int], rule: MatchRule
) -> DataFrame:
    """Prefilter to the distinct texts that have a window dense in benchmark shingles. Has no false negatives."""
    shingle_filter = broadcast_model(
        docs.sparkSession, HashFilter.of(items.select(F.explode(F.map_keys("weights"))))
    )
    sizes_by_shingle_length = {
        length: list(group)
        for length, group in groupby(sorted(sizes), partial(min, rule.shingle_words))
    }

    def is_candidate(texts: pa.Array) -> pa.Array:
        mask = np.zeros(len(texts), bool)
        for text_slice in _make_tokenizer(sizes).stretches(texts):
            for length, window_sizes in sizes_by_shingle_length.items():
                in_benchmark = shingle_filter.value.may_hold(
                    text_slice.words.runs(length)
                )
                for windows in _iter_candidate_windows(
                    text_slice.words,
                    in_benchmark,
                    window_sizes,
                    replace(rule, shingle_words=length),
                ):
                    mask[
                        text_slice.first_text + text_slice.words.text_of(windows[:, 0])
                    ] = True
        return pa.array(mask)

    return materialize(
        docs.select("text").where(apply_text_kernel(is_candidate, "boolean")).distinct()
    )


def _search(docs: DataFrame, benchmark: DataFrame, rule: MatchRule) -> DataFrame:
    """Run ``_find_contaminated_texts`` for every benchmark slice and merge the results, scanning the corpus once."""
    index_size = F.sum(
        3 * F.size("weights") + HammingIndex.entries_per_fingerprint(rule.radius)
    )
    items, index_size, sizes = materialize_with_metrics(
        _add_shingle_weights(benchmark, rule), index_size, F.collect_set("size")
    )
    slice_id = F.pmod(
        "item", F.lit((index_size or 0) // BROADCAST_NUMBERS.of(items) + 1)
    )
    items = items.withColumns(
        {"slice": slice_id, "shingle_words": F.least("size", F.lit(rule.shingle_words))}
    )
    slices = items.select("slice", "shingle_words").distinct().collect()
    texts = _find_candidate_texts(docs, items, sizes, rule) if len(slices) > 1 else docs
    matches = empty_table(docs.sparkSession, f"digest binary, matches {_MATCHES_SQL}")
    for slice_id, length in slices:
        slice_items = items.where(f"slice = {slice_id} AND shingle_words = {length}")
        matches = matches.union(
            _find_contaminated_texts(
                texts, slice_items, replace(rule, shingle_words=length)
            )
        )
    return matches.groupBy("digest").agg(
        F.sort_array(F.flatten(F.collect_list("matches"))).alias("matches")
    )


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return ``doc_id`` and its benchmark ``matches``, sorted by item, for each input row.

    ``benchmark`` requires ``item_id`` and ``text`` columns. Each match has ``item_id``, ``similarity`` and the word
    range ``[first_word, end_word)``. Matching ignores case and punctuation, and in scripts without spaces each
    character counts as a word. Texts and items with no words never match. Duplicate items count once, and items with a
    null id are reported with a null ``item_id``. Other columns are ignored. An empty benchmark produces no matches, and
    empty ``docs`` produce no rows.
    """
    doc_digests = materialize(docs.select("doc_id", text_digest()))
    doc_matches = salted_join(
        doc_digests,
        _search(docs, benchmark, rule),
        ["digest"],
        spread_by=["doc_id"],
        how="left",
    )
    return doc_matches.selectExpr("doc_id", "coalesce(matches, array()) AS matches")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Drop rows in which ``find_benchmark_items`` finds a match, preserving all input columns."""
    contaminated = _search(docs, benchmark, rule).select("digest")
    return unpack_documents(
        look_up(
            pack_documents(docs, text_digest()), contaminated, "digest", "left_anti"
        )
    )
