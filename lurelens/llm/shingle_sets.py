"""Shingle sets for the distinct texts in a corpus, pruned for a set similarity join.

Document frequencies are computed over the whole corpus. A shingle unique to one text counts towards that text's set
size but never towards an intersection, so it is not stored. A text with too few shared shingles cannot match, so none
of its shingles are stored. The rest are sorted in a global order, rarest first, for prefix filtering: two matching sets
must share a shingle in their prefixes (Chaudhuri, Ganti and Kaushik, "A primitive operator for similarity joins in data
cleaning", 2006).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurelens.llm.arrays import (
    distinct_pairs,
    enumerate_lists,
    lengths_to_offsets,
    sorted_distinct,
)
from lurelens.llm.batches import PIECE_BYTES, lists_by_owner, iter_batch_slices
from lurelens.llm.documents import digest_of
from lurelens.llm.exchange import (
    ShuffleRoute,
    partition_by_shard,
    pack_array,
    pack_like,
    unpack_array,
)
from lurelens.llm.stretches import SliceTokenizer

_SETS_SCHEMA = (
    "digest binary, vertex bigint, n_shingles bigint, tokens binary, probes array<bigint>, family bigint, "
    "typicality double"
)
_LOW_32_MASK = 0xFFFFFFFF
_DEDUP_CACHE_SIZE = 100_000


@dataclass(frozen=True)
class LinkRule:
    """Two texts match if their ``shingle_words``-word shingle sets have a Jaccard similarity of ``percent`` or more."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need at least one word, and the similarity must be from 1 to 100 percent"
            )

    def least_overlap(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum number of shingles that a set of this size must share with any match."""
        return -(-self.percent * size // 100)

    def holds(
        self, overlap: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def _with_offsets(parts: Iterable[bytes], offsets: np.ndarray) -> pa.Array:
    """Concatenate ``parts`` and split at ``offsets``, bypassing Arrow's pool, which is slow to release memory."""
    return pack_array(np.frombuffer(b"".join(parts), np.uint8), offsets)


def _split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split texts into rows of bounded size, skipping duplicates recently seen by this task."""
    seen: set[bytes] = set()
    for batch in batches:
        for batch_slice in iter_batch_slices(batch["text"]):
            encoded = (
                batch["text"][batch_slice]
                .fill_null("")
                .cast(pa.large_binary())
                .to_pylist()
            )
            texts = dict(zip(map(digest_of, encoded), encoded))
            unseen = {
                digest: text for digest, text in texts.items() if digest not in seen
            }
            sizes = np.fromiter(map(len, unseen.values()), np.int64)
            text_idx, piece_idx = enumerate_lists(-(-sizes.clip(1) // PIECE_BYTES))
            starts = (piece_idx * PIECE_BYTES).astype(np.int32)
            pieces = _with_offsets(
                unseen.values(),
                lengths_to_offsets(np.minimum(sizes[text_idx] - starts, PIECE_BYTES)),
            )
            digests = pa.array(list(unseen), pa.binary()).take(text_idx)
            rows = pa.record_batch(
                {"digest": digests, "start": starts, "piece": pieces}
            )
            yield from (rows[bounds] for bounds in iter_batch_slices(rows["piece"]))
            if len(seen) > _DEDUP_CACHE_SIZE:
                seen.clear()
            seen.update(texts)


def _reassemble_texts(pieces: pa.Table) -> pa.Table:
    """Reassemble a chunk's texts from their pieces, sorted by digest."""
    order = pc.sort_indices(
        pieces, [("digest", "ascending"), ("start", "ascending")]
    ).to_numpy()
    is_first = pieces["start"].to_numpy()[order] == 0
    offsets = lengths_to_offsets(pc.binary_length(pieces["piece"]).to_numpy()[order])[
        np.append(is_first, True)
    ]
    texts = _with_offsets(pieces["piece"].to_numpy()[order], offsets).view(pa.string())
    return (
        pieces.select(["chunk", "digest"])
        .take(order[is_first])
        .append_column("text", texts)
    )


def _build_shingle_incidence(
    chunk: pa.Table, rule: LinkRule
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a chunk's sorted distinct shingles and its distinct (text index, shingle index) pairs."""
    parts = []
    for text_slice in SliceTokenizer(overlap=rule.shingle_words).stretches(
        chunk["text"]
    ):
        text_idx, shingles = text_slice.words.shingles(rule.shingle_words)
        tokens, codes = np.unique(shingles, return_inverse=True)
        parts.append((tokens, *distinct_pairs(text_slice.first_text + text_idx, codes)))
    if len(parts) == 1:
        return parts[0]
    tokens = sorted_distinct(
        np.concatenate([part_tokens for part_tokens, _, _ in parts])
    )
    for i, (part_tokens, text_idx, codes) in enumerate(parts):
        parts[i] = text_idx << 32 | np.searchsorted(tokens, part_tokens)[codes]
    pairs = sorted_distinct(np.concatenate(parts))
    return tokens, pairs >> 32, pairs & _LOW_32_MASK


def _compute_frequency_buckets(requests: pa.Table) -> pa.Table:
    """Return floor(log2(document frequency)) for the shingles that each chunk requested from this shard.

    Only 32 additional bits of each hash are shuffled. A collision overestimates the frequency of both shingles, which
    cannot cause a missed match.
    """
    codes, _ = pd.factorize(unpack_array(requests["keys"], np.uint32))
    buckets = np.log2(
        np.bincount(codes, unpack_array(requests["counts"], np.uint8))
    ).astype(np.uint8)
    responses = pack_like(buckets[codes], requests["keys"], np.uint32)
    return requests.select(["chunk", "shard"]).append_column("classes", responses)


def _build_reduced_sets(
    chunk: pa.Table, responses: pa.Table, rule: LinkRule
) -> pa.Table:
    tokens, text_idx, codes = _build_shingle_incidence(chunk, rule)
    buckets = unpack_array(responses.sort_by("shard")["classes"], np.uint8)[
        codes
    ].astype(np.int64)
    sizes = np.bincount(text_idx, minlength=len(chunk))
    n_shared = np.bincount(text_idx[buckets > 0], minlength=len(chunk))
    probe_counts = np.where(
        sizes > 0, n_shared - rule.least_overlap(sizes) + 1, 0
    ).clip(0)
    can_match = probe_counts > 0

    keep_mask = can_match[text_idx] & (buckets > 0)
    sort_keys = np.sort(
        text_idx[keep_mask] << 38 | buckets[keep_mask] << 32 | codes[keep_mask]
    )
    sorted_tokens = tokens[sort_keys & _LOW_32_MASK].view(np.int64)
    offsets = lengths_to_offsets(n_shared * can_match)
    probe_rows, probe_idx = enumerate_lists(probe_counts)

    # Co-locate texts that would join on frequent probes: the family is the first probe in the last probe's bucket.
    family = np.zeros(len(chunk), np.int64)
    last_probes = sort_keys[(offsets[:-1] + probe_counts - 1)[can_match]]
    family[can_match] = sorted_tokens[
        np.searchsorted(sort_keys, last_probes >> 32 << 32)
    ]
    return pa.table(
        {
            "digest": chunk["digest"],
            "vertex": chunk["chunk"].to_numpy().astype(np.int64) << 32
            | np.arange(len(chunk)),
            "n_shingles": sizes,
            "tokens": pack_array(sorted_tokens, offsets),
            "probes": lists_by_owner(
                probe_rows,
                len(chunk),
                pa.array(sorted_tokens[offsets[probe_rows] + probe_idx]),
            ),
            "family": pa.array(family, mask=~can_match),
            "typicality": np.bincount(text_idx, buckets, len(chunk)) / sizes.clip(1),
        }
    )


def shingle_sets(docs: DataFrame, num_chunks: int, rule: LinkRule) -> DataFrame:
    """Return one row per distinct text with its ``digest``, a unique ``vertex`` ID and ``n_shingles``.

    A text that can match also has its shared shingles packed in ``tokens``, the rarest of them in ``probes``, a
    ``family`` key that its near-duplicates tend to share, and a ``typicality`` score that is high when few of its
    shingles are rare. Callers should materialise the result.
    """
    request_route = ShuffleRoute.to_shards(docs, num_chunks, "keys", "counts")
    response_route = request_route.back("classes")

    def build_requests(pieces: pa.Table) -> pa.Table:
        tokens, _, codes = _build_shingle_incidence(_reassemble_texts(pieces), rule)
        keys = tokens.astype(np.uint32)
        counts = np.bincount(codes).clip(max=255).astype(np.uint8)
        return request_route.sent(
            partition_by_shard(
                tokens, num_chunks, pieces["chunk"][0].as_py(), keys=keys, counts=counts
            )
        )

    def build_responses(requests: pa.Table) -> pa.Table:
        return response_route.sent(
            _compute_frequency_buckets(request_route.received(requests))
        )

    def build_sets(pieces: pa.Table, responses: pa.Table) -> pa.Table:
        return _build_reduced_sets(
            _reassemble_texts(pieces), response_route.received(responses), rule
        )

    # Texts are shuffled once and deduplicated before and after the shuffle. Both passes reuse its output.
    pieces = docs.select("text").mapInArrow(
        _split_texts, "digest binary, start int, piece binary"
    )
    pieces = (
        pieces.withColumn("chunk", F.pmod(F.hash("digest"), F.lit(num_chunks)))
        .repartition("chunk")
        .distinct()
    )
    by_chunk = pieces.groupBy("chunk")
    requests = request_route.delivered(
        by_chunk.applyInArrow(build_requests, request_route.schema)
    )
    responses = response_route.delivered(
        requests.applyInArrow(build_responses, response_route.schema)
    )
    return by_chunk.cogroup(responses).applyInArrow(build_sets, _SETS_SCHEMA)
