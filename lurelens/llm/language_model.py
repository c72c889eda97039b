"""An n-gram language model that stores its counts in log-frequency Bloom filters.

Every n-gram in the training texts is counted without pruning, and each shard (hash range) gets a filter sized to its
contents. The filters are broadcast if they are known to be small enough. Otherwise each chunk of texts shuffles its
distinct n-grams to the filter table for lookup. Both strategies produce the same scores.

Texts are tokenized on ASCII whitespace, with A-Z lowercased. Each text gets one end-of-text token, which also serves
as the context for the first word. A null text is treated as empty and contains only that token.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurelens.limits import Limit
from lurelens.llm.arrays import (
    chain,
    enumerate_lists,
    lengths_to_offsets,
    run_offsets,
    sorted_distinct,
)
from lurelens.llm.batches import (
    PIECE_BYTES,
    apply_text_kernel,
    iter_batch_slices,
    to_struct_array,
)
from lurelens.llm.bloom import dequantize_levels, build_bloom_filter, probe_levels
from lurelens.llm.exchange import (
    CHUNK_BYTES,
    ShuffleRoute,
    partition_by_shard,
    chunk_count,
    pack_array,
    pack_like,
    hash_to_shard,
    short_lived_shuffles,
    unpack_array,
)
from lurelens.llm.stretches import SliceTokenizer, TextSlice
from lurelens.sources.scratch import materialize_with_metrics

# Maximum model size to broadcast, in bytes. Every Python worker holds a copy.
BROADCAST_MODEL_BYTES = Limit("spark.lurelens.broadcastModelBytes", 192 << 20)

_HASH_HALF_COLUMNS = ("lowers", "uppers")
_SHARD_SCHEMA = "shard int, blocks binary, words binary, counts binary, tokens bigint"
_SCORES_SQL = (
    "struct<n_tokens bigint, n_known bigint, unigram_score double, score double>"
)
_END_TOKEN = 1
_TEXT_BYTES_PER_KEY = 4

# Lookup result for a key: its quantized level in the Bloom filter and, for unigrams, its exact count.
_LOOKUP_DTYPE = np.dtype([("level", np.uint8), ("count", np.int64)])


def _shard_start_high_bits(shard_ids: np.ndarray, shards: int) -> np.ndarray:
    """Return the high 32 bits of the smallest hash in each shard's range."""
    return ((shard_ids.astype(np.uint64) << 32) + shards - 1) // shards


class _Ngrams:
    """The n-grams ending at each token of a text slice. ``is_own`` is false for tokens included only as context.

    Unigram keys are odd and use all 64 bits, since their exact counts are also stored. All other keys are even, and
    their high 32 bits only identify the shard. Their collision rate is far below the filter's false positive rate.
    """

    def __init__(self, text_slice: TextSlice, order: int, shards: int) -> None:
        words = text_slice.words
        tokens = np.insert(words.hashes | 1, words.offsets[1:], _END_TOKEN)
        text_indices, positions = enumerate_lists(words.counts + 1)
        self.text = text_slice.first_text + text_indices
        self.is_own = np.zeros(len(tokens), bool)
        self.is_own[text_slice.own(order - 1)] = True
        self.fits = [positions >= n - 2 for n in range(1, order + 1)]
        ngrams = [tokens]
        while len(ngrams) < order:
            ngrams.append(chain(np.roll(ngrams[-1], 1), tokens))
        ngrams[1:] = (
            _shard_start_high_bits(hash_to_shard(keys, shards), shards) << 32
            | keys & 0xFFFFFFFE
            for keys in ngrams[1:]
        )
        self.keys = np.concatenate(
            [keys[mask] for keys, mask in zip(ngrams, self.fits)]
        )

    @classmethod
    def of(cls, texts: pa.Array, order: int, shards: int) -> Iterator[_Ngrams]:
        return map(
            partial(cls, order=order, shards=shards),
            SliceTokenizer(overlap=order - 1).stretches(texts),
        )

    def own_keys(self) -> np.ndarray:
        return self.keys[np.concatenate([self.is_own[mask] for mask in self.fits])]


def _count_ngram_keys(
    key_arrays: Iterator[np.ndarray], buffer_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield sorted distinct keys and their counts about every ``buffer_size`` keys. Only the keys are buffered."""
    buffer = []
    for keys in key_arrays:
        buffer.append(keys)
        if sum(map(len, buffer)) >= buffer_size:
            yield np.unique(np.concatenate(buffer), return_counts=True)
            buffer = []
    if buffer:
        yield np.unique(np.concatenate(buffer), return_counts=True)


def _pack_keys_by_shard(
    keys: np.ndarray, shards: int, chunk_id: int = 0, **values: np.ndarray
) -> pa.Table:
    """Pack sorted keys into one row per shard, storing the low 32 bits of all keys and the high 32 bits of unigrams."""
    is_unigram = keys & 1 == 1
    high_bits = pack_array(
        (keys[is_unigram] >> 32).astype(np.uint32),
        lengths_to_offsets(is_unigram)[run_offsets(hash_to_shard(keys, shards))],
    )
    return partition_by_shard(
        keys, shards, chunk_id, **values, lowers=keys.astype(np.uint32)
    ).append_column("uppers", high_bits)


def _unpack_shard_keys(rows: pa.Table, shards: int) -> np.ndarray:
    """Reconstruct the 64-bit keys sent to one shard."""
    low_bits = unpack_array(rows["lowers"], np.uint32)
    high_bits = _shard_start_high_bits(rows["shard"][:1].to_numpy(), shards).repeat(
        len(low_bits)
    )
    high_bits[low_bits & 1 == 1] = unpack_array(rows["uppers"], np.uint32)
    return high_bits << 32 | low_bits


def _load_shards(rows: Iterable[Mapping], shards: int) -> tuple[np.ndarray, ...]:
    """Load stored shards into the arrays that ``_lookup_keys`` expects. Missing shards share an empty first block."""
    blocks = bytearray(8)
    starts = np.zeros(shards, np.int64)
    sizes = np.ones(shards, np.int64)
    vocabularies = []
    for row in rows:
        starts[row["shard"]], sizes[row["shard"]] = (
            len(blocks) // 8,
            len(row["blocks"]) // 8,
        )
        blocks += row["blocks"]
        vocabularies.append((row["shard"], row["words"], row["counts"]))
    # Append a maximum-value sentinel with count 0 to keep binary search results in bounds.
    _, words, counts = zip(*sorted(vocabularies), (shards, b"\xff" * 8, bytes(8)))
    words = np.frombuffer(b"".join(words), np.uint64)
    counts = np.frombuffer(b"".join(counts), np.int64)
    return np.frombuffer(blocks, np.uint64), starts, sizes, words, counts


def _lookup_keys(shard_arrays: tuple[np.ndarray, ...], keys: np.ndarray) -> np.ndarray:
    blocks, starts, sizes, words, counts = shard_arrays
    results = np.zeros(len(keys), _LOOKUP_DTYPE)
    shard_ids = hash_to_shard(keys, len(starts))
    results["level"] = probe_levels(keys, blocks, starts[shard_ids], sizes[shard_ids])
    unigram_indices = np.flatnonzero(keys & 1)
    vocab_indices = np.searchsorted(words, keys[unigram_indices])
    results["count"][unigram_indices] = counts[vocab_indices] * (
        words[vocab_indices] == keys[unigram_indices]
    )
    return results


def _build_shard(rows: pa.Table, shards: int, bits_per_entry: int) -> pa.Table:
    keys, inverse = np.unique(_unpack_shard_keys(rows, shards), return_inverse=True)
    counts = np.bincount(inverse, unpack_array(rows["counts"], np.uint32)).astype(
        np.int64
    )
    is_unigram = keys & 1 == 1
    return pa.table(
        {
            "shard": rows["shard"][:1],
            "blocks": [build_bloom_filter(keys, counts, bits_per_entry).tobytes()],
            "words": [keys[is_unigram].tobytes()],
            "counts": [counts[is_unigram].tobytes()],
            "tokens": [counts[is_unigram].sum()],
        }
    )


@dataclass(frozen=True)
class Smoothing:
    """Jelinek-Mercer interpolation down to an add-one unigram model with a single out-of-vocabulary slot.

    If the context was seen in training, the higher-order n-gram gets ``weight`` and lower orders get ``1 - weight``.
    """

    order: int
    weight: float
    tokens: int
    vocabulary: int

    def scores(
        self, texts: pa.Array, shards: int, answer: Callable[[np.ndarray], np.ndarray]
    ) -> pa.StructArray:
        """Score texts, calling ``answer`` once per text slice, in order, to look up its sorted distinct keys."""
        totals = np.zeros((4, len(texts)))
        for ngrams in _Ngrams.of(texts, self.order, shards):
            terms = (1, *self._token_scores(ngrams, answer))
            totals += [
                np.bincount(ngrams.text, ngrams.is_own * term, len(texts))
                for term in terms
            ]
        n_tokens, n_known = totals[:2].astype(np.int64)
        return to_struct_array(
            n_tokens=n_tokens, n_known=n_known, unigram_score=totals[2], score=totals[3]
        )

    def _token_scores(
        self, ngrams: _Ngrams, answer: Callable[[np.ndarray], np.ndarray]
    ) -> tuple[np.ndarray, ...]:
        """Return each token's in-vocabulary flag and log10 probabilities under the exact unigram and full models."""
        keys, inverse = np.unique(ngrams.keys, return_inverse=True)
        results = answer(keys)
        inverse = np.split(inverse, np.cumsum([mask.sum() for mask in ngrams.fits]))
        estimates = np.minimum(dequantize_levels(np.arange(256)), self.tokens)[
            results["level"]
        ]
        denominator = self.tokens + self.vocabulary + 1

        counts = estimates[inverse[0]]
        probability = (counts + 1) / denominator
        for key_indices, mask in zip(inverse[1:], ngrams.fits[1:]):
            context_counts = np.roll(counts, 1) * mask
            higher_order_counts = np.zeros(len(mask))
            higher_order_counts[mask] = estimates[key_indices]
            # An n-gram cannot be more frequent than its prefix or suffix. Clamping removes many false positives.
            counts = np.minimum(higher_order_counts, np.minimum(context_counts, counts))
            interpolated = (
                self.weight * counts / np.maximum(context_counts, 1)
                + (1 - self.weight) * probability
            )
            probability = np.where(context_counts > 0, interpolated, probability)

        exact_counts = results["count"][inverse[0]]
        return (
            exact_counts > 0,
            np.log10((exact_counts + 1) / denominator),
            np.log10(probability),
        )


def _aggregate_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for batch_slice in iter_batch_slices(batch["text"]):
            grouped = pa.table(batch[batch_slice]).group_by(
                ["doc_id", "text"], use_threads=False
            )
            yield from grouped.aggregate([([], "count_all")]).rename_columns(
                {"count_all": "copies"}
            ).to_batches()


def _count_chunks(docs: DataFrame) -> int:
    return docs.agg(chunk_count(F.octet_length("text"), CHUNK_BYTES.of(docs))).first()[
        0
    ]


@dataclass(frozen=True)
class NgramModel:
    """An n-gram model backed by a materialized ``table`` of up to ``shards`` Bloom filters totalling ``size`` bytes."""

    table: DataFrame
    shards: int
    size: int
    smoothing: Smoothing

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = 2,
        weight: float = 0.3,
        bits_per_entry: int = 12,
    ) -> NgramModel:
        """Fit on every row's text, including duplicates. Twelve bits per entry give about a 1% false positive rate."""
        if order < 1 or not 0 <= weight < 1:
            raise ValueError(
                "the order must be positive, and the weight at least 0 and below 1"
            )
        shards = _count_chunks(docs)
        chunk_bytes = CHUNK_BYTES.of(docs)
        route = ShuffleRoute.to_shards(docs, shards, "counts", *_HASH_HALF_COLUMNS)

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            slice_bytes = min(chunk_bytes, PIECE_BYTES)
            text_arrays = (
                batch["text"][batch_slice]
                for batch in batches
                for batch_slice in iter_batch_slices(batch["text"], slice_bytes)
            )
            key_arrays = (
                ngrams.own_keys()
                for texts in text_arrays
                for ngrams in _Ngrams.of(texts, order, shards)
            )
            for flush_index, (keys, counts) in enumerate(
                _count_ngram_keys(key_arrays, chunk_bytes // _TEXT_BYTES_PER_KEY)
            ):
                # No responses are routed back, so the chunk id only needs to balance load across the relays.
                chunk_id = hash((TaskContext.get().partitionId(), flush_index)) % shards
                yield from route.sent(
                    _pack_keys_by_shard(
                        keys, shards, chunk_id, counts=counts.astype(np.uint32)
                    )
                ).to_batches()

        def build_shard(group: pa.Table) -> pa.Table:
            return _build_shard(route.received(group), shards, bits_per_entry)

        table = route.delivered(
            docs.select("text").mapInArrow(count_ngrams, route.schema)
        ).applyInArrow(build_shard, _SHARD_SCHEMA)
        size_expr = F.expr(
            "sum(octet_length(blocks) + octet_length(words) + octet_length(counts))"
        )
        metrics = (size_expr, F.sum("tokens"), F.sum(F.octet_length("words")))
        with short_lived_shuffles(docs.sparkSession):
            table, model_bytes, n_tokens, vocab_bytes = materialize_with_metrics(
                table, *metrics
            )
        return cls(
            table,
            shards,
            model_bytes or 0,
            Smoothing(order, weight, n_tokens or 0, (vocab_bytes or 0) // 8),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each input row's ``doc_id``, ``n_tokens`` and ``score``, the log10 probability of its text.

        Two baseline columns use exact counts: ``n_known``, the number of tokens seen in training, and
        ``unigram_score``, with add-one smoothing. A model fitted on no rows has an empty vocabulary and scores every
        text as 0.
        """
        docs = docs.select("doc_id", "text")
        can_broadcast = self.size <= BROADCAST_MODEL_BYTES.of(docs)
        return (
            self._score_by_broadcast(docs)
            if can_broadcast
            else self._score_by_shuffle(docs)
        ).select("doc_id", "scores.*")

    def _score_by_broadcast(self, docs: DataFrame) -> DataFrame:
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            _load_shards(self.table.toLocalIterator(), self.shards)
        )
        kernel = partial(
            self.smoothing.scores,
            shards=self.shards,
            answer=lambda keys: _lookup_keys(broadcast_model.value, keys),
        )
        return docs.withColumn("scores", apply_text_kernel(kernel, _SCORES_SQL))

    def _score_by_shuffle(self, docs: DataFrame) -> DataFrame:
        shards, smoothing = self.shards, self.smoothing
        request_route = ShuffleRoute.to_shards(
            docs, shards, "stretch", *_HASH_HALF_COLUMNS
        )
        response_route = request_route.back("stretch", "answers")

        def build_requests(chunk: pa.Table) -> pa.Table:
            requests = []
            for slice_id, ngrams in enumerate(
                _Ngrams.of(chunk["text"], smoothing.order, shards)
            ):
                packed_keys = _pack_keys_by_shard(
                    sorted_distinct(ngrams.keys), shards, chunk["chunk"][0].as_py()
                )
                slice_ids = pack_array(
                    np.full(len(packed_keys), slice_id, np.int32),
                    np.arange(len(packed_keys) + 1),
                )
                requests.append(packed_keys.append_column("stretch", slice_ids))
            return request_route.sent(pa.concat_tables(requests).sort_by("shard"))

        def handle_requests(group: pa.Table, shard: pa.Table) -> pa.Table:
            requests = request_route.received(group)
            shard_arrays = _load_shards(
                [row | {"shard": 0} for row in shard.to_pylist()], shards=1
            )
            results = pack_like(
                _lookup_keys(shard_arrays, _unpack_shard_keys(requests, shards)),
                requests["lowers"],
                np.uint32,
            )
            return response_route.sent(requests.append_column("answers", results))

        def score_chunk(chunk: pa.Table, group: pa.Table) -> pa.Table:
            responses = response_route.received(group)
            slice_ids = unpack_array(responses["stretch"], np.int32)
            responses = responses.take(
                np.lexsort([responses["shard"].to_numpy(), slice_ids])
            )
            bounds = pairwise(run_offsets(np.sort(slice_ids)).tolist())
            slice_results = (responses["answers"][start:end] for start, end in bounds)
            scores = smoothing.scores(
                chunk["text"],
                shards,
                lambda _: unpack_array(next(slice_results), _LOOKUP_DTYPE),
            )
            return chunk.select(["doc_id", "copies"]).append_column("scores", scores)

        # Both passes reuse a single shuffle of the texts. Duplicate rows are combined map-side before that shuffle.
        chunk_id = F.pmod(
            F.xxhash64("doc_id", "text"), F.lit(_count_chunks(docs))
        ).cast("int")
        aggregated = docs.mapInArrow(
            _aggregate_duplicates,
            f"doc_id {docs.dtypes[0][1]}, text string, copies bigint",
        )
        chunks = (
            aggregated.withColumn("chunk", chunk_id)
            .repartition("chunk")
            .groupBy("chunk")
        )
        requests = request_route.delivered(
            chunks.applyInArrow(build_requests, request_route.schema)
        ).cogroup(self.table.groupBy("shard"))
        responses = response_route.delivered(
            requests.applyInArrow(handle_requests, response_route.schema)
        )
        schema = f"doc_id {docs.dtypes[0][1]}, copies bigint, scores {_SCORES_SQL}"
        return (
            chunks.cogroup(responses)
            .applyInArrow(score_chunk, schema)
            .selectExpr("*", "explode(sequence(1, copies))")
        )
