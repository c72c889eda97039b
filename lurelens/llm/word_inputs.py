"""Input features for the toxicity network: whole words and their character n-grams.

Character n-grams let an out-of-vocabulary word share features with words that have the same stem or similar spelling.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from lurelens.llm.arrays import enumerate_lists, hash_spans, lengths_to_offsets
from lurelens.llm.batches import iter_batch_slices
from lurelens.llm.words import TokenizedTexts

# Sizes are in bytes. N-grams are taken at every position in a word, along with prefixes up to the maximum length.
_CHAR_NGRAM_SIZES = (4, 6)
_MAX_PREFIX_LENGTH = 12


@dataclass(frozen=True)
class FeatureLists:
    """Feature lists for distinct words. The features of word ``w`` are ``values[offsets[w]:offsets[w + 1]]``."""

    offsets: np.ndarray
    values: np.ndarray

    def of(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index into ``word_ids`` and the value of every feature of the given words."""
        word_idx, feature_idx = enumerate_lists(
            self.offsets[word_ids + 1] - self.offsets[word_ids]
        )
        return word_idx, self.values[self.offsets[word_ids][word_idx] + feature_idx]

    def known_to(self, vocabulary: pd.Index) -> FeatureLists:
        """Map each hash to its vocabulary index, dropping out-of-vocabulary features."""
        codes = vocabulary.get_indexer(self.values)
        return FeatureLists(
            lengths_to_offsets(codes >= 0)[self.offsets],
            codes[codes >= 0].astype(np.int32),
        )


def _hash_char_ngrams(words: TokenizedTexts, positions: np.ndarray) -> FeatureLists:
    starts = words.starts[positions] - 1
    lengths = words.lengths[positions] + 2
    prefix_counts = (np.minimum(lengths - 2, _MAX_PREFIX_LENGTH) - 2).clip(0)
    counts = np.column_stack(
        [prefix_counts, *((lengths - size).clip(0) for size in _CHAR_NGRAM_SIZES)]
    )
    flat_idx, ngram_idx = enumerate_lists(counts.ravel())
    word_idx, ngram_type = np.divmod(flat_idx, counts.shape[1])
    sizes = np.where(
        ngram_type == 0, ngram_idx + 3, np.array([0, *_CHAR_NGRAM_SIZES])[ngram_type]
    )
    hashes = hash_spans(
        words.data,
        starts[word_idx] + np.where(ngram_type == 0, 0, ngram_idx + 1),
        sizes,
    )
    return FeatureLists(lengths_to_offsets(counts.sum(axis=1)), hashes)


@dataclass(frozen=True)
class EncodedTexts:
    """Texts encoded as word ids, with each distinct word's features in the word and character n-gram channels."""

    codes: np.ndarray
    offsets: np.ndarray
    channels: Sequence[FeatureLists]

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedTexts:
        return cls.of_words(TokenizedTexts.folded(texts))

    @classmethod
    def of_words(cls, words: TokenizedTexts) -> EncodedTexts:
        codes, unique_hashes = pd.factorize(words.hashes)
        word_positions = np.zeros(len(unique_hashes), np.int64)
        word_positions[codes] = np.arange(len(codes))
        word_channel = FeatureLists(np.arange(len(unique_hashes) + 1), unique_hashes)
        return cls(
            codes,
            words.offsets,
            [word_channel, _hash_char_ngrams(words, word_positions)],
        )

    @classmethod
    def with_vocabularies(cls, texts: pa.Array) -> tuple[EncodedTexts, list[pd.Index]]:
        """Encode texts in batches and return them with each channel's vocabulary of feature hashes."""
        word_vocab = np.zeros(0, np.uint64)
        codes = []
        word_counts = []
        ngrams = []
        ngram_counts = []
        for batch_slice in iter_batch_slices(texts):
            batch = cls.of(texts[batch_slice])
            prev_vocab_size = len(word_vocab)
            ids, word_vocab = pd.factorize(
                np.concatenate([word_vocab, batch.channels[0].values])
            )
            new_words = np.flatnonzero(ids[prev_vocab_size:] >= prev_vocab_size)
            codes.append(ids[prev_vocab_size:][batch.codes].astype(np.int32))
            word_counts.append(np.diff(batch.offsets))
            ngrams.append(batch.channels[1].of(new_words)[1])
            ngram_counts.append(np.diff(batch.channels[1].offsets)[new_words])
        ids, ngram_vocab = pd.factorize(
            np.concatenate(ngrams), size_hint=len(word_vocab)
        )
        word_channel = FeatureLists(
            np.arange(len(word_vocab) + 1), np.arange(len(word_vocab))
        )
        channels = [
            word_channel,
            FeatureLists(
                lengths_to_offsets(np.concatenate(ngram_counts)), ids.astype(np.int32)
            ),
        ]
        encoded = cls(
            np.concatenate(codes),
            lengths_to_offsets(np.concatenate(word_counts)),
            channels,
        )
        return encoded, [pd.Index(word_vocab), pd.Index(ngram_vocab)]

    @property
    def distinct(self) -> int:
        return len(self.channels[0].offsets) - 1

    def known_to(self, vocabularies: Sequence[pd.Index]) -> EncodedTexts:
        channels = [
            channel.known_to(vocabulary)
            for channel, vocabulary in zip(self.channels, vocabularies)
        ]
        return EncodedTexts(self.codes, self.offsets, channels)
