"""Tokenize texts of any length in slices of about one megabyte.

Per-word arrays use many times more memory than the text itself, so long texts are processed in overlapping slices. Any
computation whose context fits within the overlap gives the same result as it would on the full text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lurelens.llm import batches
from lurelens.llm.words import WHITESPACE_DELIMITED, TokenizedTexts


@dataclass(frozen=True)
class TextSlice:
    """Whole texts starting at index ``first_text``, or part of that text starting at word offset ``first_word``.

    If the text continues in another slice, that slice starts ``passed`` words into this one.
    """

    words: TokenizedTexts
    first_text: int
    first_word: int = 0
    passed: int | None = None

    @property
    def texts(self) -> np.ndarray:
        return self.first_text + np.arange(len(self.words.offsets) - 1)

    def own(self, left_context: int = 0) -> slice:
        """Return the positions owned by this slice when each requires ``left_context`` preceding words."""
        return slice(
            left_context if self.first_word else 0,
            None if self.passed is None else self.passed + left_context,
        )

    @property
    def own_counts(self) -> np.ndarray:
        """Word count per text, excluding the overlap with the next slice."""
        return self.words.counts if self.passed is None else np.array([self.passed])


def split_by_text_length(sizes: np.ndarray) -> Iterator[tuple[slice, bool]]:
    """Yield ``(rows, is_long)`` for each run of short texts and each individual long text, in input order."""
    start = 0
    for text_idx in np.flatnonzero(sizes > 2 * batches.PIECE_BYTES).tolist():
        if start < text_idx:
            yield slice(start, text_idx), False
        yield slice(text_idx, start := text_idx + 1), True
    if start < len(sizes) or not start:
        yield slice(start, len(sizes)), False


@dataclass(frozen=True)
class SliceTokenizer:
    """Tokenizes texts using ``alphabet`` after applying ``prepare``, which must be idempotent.

    Slices of a long text overlap by at least ``overlap`` words, and each starts at a multiple of ``stride``. Words are
    never split across slices.
    """

    alphabet: bytes = WHITESPACE_DELIMITED
    overlap: int = 0
    stride: int = 1
    prepare: Callable[[pa.Array], pa.Array] | None = None

    def stretches(self, texts: pa.Array | pa.ChunkedArray) -> Iterator[TextSlice]:
        """Yield one or more slices in input order, treating null texts as empty."""
        for rows, is_long in split_by_text_length(
            pc.binary_length(texts).fill_null(0).to_numpy()
        ):
            if is_long:
                yield from self._parts(
                    memoryview(texts[rows.start].as_buffer()), rows.start
                )
            else:
                yield TextSlice(self._words(texts[rows]), rows.start)

    def _words(self, texts: pa.Array) -> TokenizedTexts:
        return TokenizedTexts.of(
            self.prepare(texts) if self.prepare else texts, self.alphabet
        )

    def _parts(self, text: memoryview, text_idx: int) -> Iterator[TextSlice]:
        separators = bytes(
            byte
            for byte, mapped_byte in enumerate(self.alphabet)
            if mapped_byte == ord(" ")
        )
        separator_re = re.compile(b"[%s]" % re.escape(separators))
        start = 0
        first_word = 0
        carryover = b""
        while True:
            match = separator_re.search(text, start + batches.PIECE_BYTES)
            end = match.start() if match else len(text)
            words = self._words(
                pa.array([carryover + text[start:end]]).view(pa.string())
            )
            if not match:
                yield TextSlice(words, text_idx, first_word)
                return
            if (
                num_consumed := max(len(words.hashes) - self.overlap, 0)
                // self.stride
                * self.stride
            ):
                yield TextSlice(words, text_idx, first_word, num_consumed)
            overlap_spans = zip(
                words.starts[num_consumed:], words.lengths[num_consumed:]
            )
            carryover = b" ".join(
                words.data[offset : offset + length].tobytes()
                for offset, length in overlap_spans
            )
            start, first_word = end, first_word + num_consumed
