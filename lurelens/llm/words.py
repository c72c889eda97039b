"""Tokenize batches of texts into arrays of 64-bit word hashes without creating a Python object per word."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from lurelens.llm.arrays import chain, enumerate_lists, hash_spans, lengths_to_offsets
from lurelens.llm.batches import apply_text_kernel


def _build_translation_table(separator_pattern: bytes) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps separators to spaces."""
    return re.sub(separator_pattern, b" ", bytes(range(256)).lower())


# Split words on ASCII whitespace.
WHITESPACE_DELIMITED = _build_translation_table(rb"[\x09-\x0D]")

# Split words on any non-alphanumeric ASCII character.
ALPHANUMERIC = _build_translation_table(rb"[^0-9a-z\x80-\xFF]")

# Scripts written without spaces, and Unicode punctuation and spaces from U+2000 onwards.
_UNSPACED_SCRIPTS = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]"
)
_WIDE_SEPARATORS = r"[\x{2000}-\x{206F}\x{3000}-\x{3004}\x{3008}-\x{3020}\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}]"


def _has_wide_characters(texts: pa.Array) -> bool:
    """Return whether any character may take three or more bytes in UTF-8."""
    return np.frombuffer(texts.buffers()[2], np.uint8).max(initial=0) >= 0xE0


def _find_word_spans(
    texts: pa.Array, translation: bytes
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    encoded = texts.fill_null("").cast(pa.large_binary()).to_pylist()
    data = np.frombuffer(
        b" ".join([b"", *encoded, b" " * 8]).translate(translation), np.uint8
    )
    in_word = data != ord(" ")
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2].copy()
    text_starts = lengths_to_offsets(
        np.array([len(text) + 1 for text in encoded], np.int64)
    )
    return data, starts, boundaries[1::2] - starts, np.searchsorted(starts, text_starts)


def fold(texts: pa.Array) -> pa.Array:
    """Lowercase texts, replace wide punctuation with spaces, and add spaces around characters of unspaced scripts."""
    texts = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
    if _has_wide_characters(texts):
        texts = pc.replace_substring_regex(texts, _WIDE_SEPARATORS, " ")
        texts = pc.replace_substring_regex(texts, _UNSPACED_SCRIPTS, r" \0 ")
    return texts


@dataclass(frozen=True)
class TokenizedTexts:
    """The flattened words of a batch of texts. Text ``t`` spans word positions ``offsets[t]:offsets[t + 1]``.

    ``starts`` and ``lengths`` locate each word in ``data``, the translated bytes, where it has a space on either side.
    """

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, translation: bytes = WHITESPACE_DELIMITED
    ) -> TokenizedTexts:
        data, starts, lengths, offsets = _find_word_spans(texts, translation)
        return cls(data, starts, lengths, offsets, hash_spans(data, starts, lengths))

    @classmethod
    def folded(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize with case folding and punctuation removal, so the words are insensitive to formatting.

        In scripts written without spaces, each character is a word.
        """
        return cls.of(fold(texts), ALPHANUMERIC)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def runs(self, size: int) -> np.ndarray:
        """Hash the n-gram of ``size`` words at each position. N-grams that cross a text boundary are invalid."""
        hashes = self.hashes
        for shift in range(1, size):
            hashes = chain(hashes, np.roll(self.hashes, -shift))
        return hashes

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of every shingle of ``size`` words.

        A shorter text produces a single shingle, provided it has at least one word.
        """
        counts = self.counts
        text_idx, shingle_idx = enumerate_lists(
            np.maximum(counts - size + 1, counts > 0)
        )
        starts = self.offsets[text_idx] + shingle_idx
        hashes = self.runs(size)[starts]
        short_idx = np.flatnonzero((counts < size)[text_idx])
        hashes[short_idx] = self.hashes[starts[short_idx]]
        for shift in range(1, size):
            short_idx = short_idx[counts[text_idx[short_idx]] > shift]
            hashes[short_idx] = chain(
                hashes[short_idx], self.hashes[starts[short_idx] + shift]
            )
        return text_idx, hashes


def word_count(text: Column | str = "text") -> Column:
    """Count the words delimited by ASCII whitespace. A null text has a count of 0."""
    return apply_text_kernel(
        lambda texts: pa.array(
            np.diff(_find_word_spans(texts, WHITESPACE_DELIMITED)[-1])
        ),
        "bigint",
        text,
    )
