"""Candidate segment generation and segment-level feature extraction.

A token is a run of letters and digits, or any other single non-space character. A candidate spans at most
``MAX_TOKENS`` tokens on one line. It must contain a digit, an at sign, a given name or two consecutive capitalised
words, or follow a cue word. After its first word, at most three words may be neither capitalised nor contain a digit.
Plain lower-case prose produces no candidates.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa

from lurelens.llm import batches
from lurelens.llm.arrays import chain, hash_spans, lengths_to_offsets
from lurelens.llm.stretches import split_by_text_length
from lurelens.llm.words import TokenizedTexts

MAX_TOKENS = 18

# Words that can introduce a name or a password containing no digits.
CUE_WORDS = (
    "mr mrs ms dr prof herr frau madame monsieur name password passwd pwd secret token"
)

# Common given names in several languages, excluding those that are also ordinary words.
GIVEN_NAMES = """
adam ahmed aisha alejandro alexander ali alice amanda ana andrea andreas andrew anna anne anthony antoine antonio barbara
benjamin brian camille carlos carmen catherine charles charlotte christine christopher claire claudia daniel david diego
dmitri edward elena elizabeth emily emma eric fatima francesco francisco george giovanni giulia hannah hans hassan helen
henry hiroshi ibrahim isabel isabelle ivan jacques james jane javier jean jennifer jessica john jorge jose joseph joshua
juan julia julie karen katharina kevin klaus laura linda lisa louis lucia luis lukas manuel marco margaret maria marie
martin mary matthew michael michel michelle miguel mohammed monika nancy natalia nathalie nicolas olga oliver olivia
omar pablo patricia paul pedro peter philippe pierre priya rachel rahul rebecca richard robert sabine samuel sandra
sarah sergei sofia sophie stefan stephanie steven susan thomas ursula wei william wolfgang yuki
"""

_CUE_HASHES = TokenizedTexts.of(pa.array([CUE_WORDS])).hashes
_GIVEN_NAME_HASHES = TokenizedTexts.of(pa.array([GIVEN_NAMES])).hashes
_DIGIT = 1
_UPPER = 2
_LOWER = 4
_SYMBOL = 8
_BREAK = 16
_MAX_PLAIN_WORDS = 3
_START_BATCH_SIZE = 4096

# Added around each text so that context features never read from an adjacent text.
_PADDING = "\n" * 8

# Tokens needed to compute a segment's features, counted before its first token and from that token onwards.
_LEFT_CONTEXT_TOKENS = 4
_RIGHT_CONTEXT_TOKENS = MAX_TOKENS + 3


def _classify_char(character: str) -> int:
    if character.isspace():
        return _BREAK if character in "\r\n" else 0
    if character.isalpha():
        return _UPPER if character.isupper() else _LOWER
    return _DIGIT if "0" <= character <= "9" else _SYMBOL


# Code points beyond this table cover scripts written without spaces, so each is treated as a separate token.
_CHAR_CLASSES = np.array(
    [_classify_char(chr(code_point)) for code_point in range(0x2E81)], np.uint8
)


@dataclass(frozen=True)
class Candidates:
    """Candidate segments as token ranges [``starts``, ``ends``), each with a row of hashed ``features``."""

    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray


class Tokens:
    """Tokens of concatenated texts. ``starts``, ``ends`` and ``text_starts`` are code point offsets."""

    def __init__(self, texts: Sequence[str]) -> None:
        self.points = np.frombuffer(
            _PADDING.join(["", *texts, ""]).encode("utf-32-le"), np.uint32
        )
        self.text_starts = lengths_to_offsets(
            np.array([len(text) + len(_PADDING) for text in texts])
        ) + len(_PADDING)
        classes = _CHAR_CLASSES.take(self.points, mode="clip")
        in_word = classes & (_DIGIT | _UPPER | _LOWER) > 0
        is_boundary = ~(in_word[1:] & in_word[:-1])
        self.starts = np.flatnonzero((classes > 0) & np.append(True, is_boundary))
        self.ends = np.flatnonzero((classes > 0) & np.append(is_boundary, True)) + 1
        self.classes = np.bitwise_or.reduceat(classes, self.starts)
        self.capital = classes[self.starts] == _UPPER
        self.spaced = np.append(True, self.starts[1:] != self.ends[:-1])
        self.lowered = self.points.astype(np.uint8) | 32
        self.words = hash_spans(
            self.lowered,
            np.minimum(self.starts, len(classes) - 8),
            self.ends - self.starts,
        )
        self.titled = self.capital & (self.classes == _UPPER | _LOWER)
        self.given_name = self.titled.copy()
        self.given_name[self.titled] = np.isin(
            self.words[self.titled], _GIVEN_NAME_HASHES
        )

        self.digit_places = np.flatnonzero(classes == _DIGIT)
        digits = self.points[self.digit_places].astype(np.int64) - ord("0")
        doubled = 2 * digits - 9 * (digits > 4)
        odd = np.arange(len(digits)) % 2
        self.luhn_sums = np.array(
            [
                lengths_to_offsets(np.where(odd == parity, digits, doubled))
                for parity in (0, 1)
            ]
        )

    def _kind(self, token_idx: np.ndarray) -> np.ndarray:
        """Encode each token's type (number, word, line break or specific symbol) and whether it follows a space."""
        classes = self.classes[token_idx]
        kind = np.where(classes & (_UPPER | _LOWER), _LOWER, classes)
        return (
            np.where(classes == _SYMBOL, self.points[self.starts[token_idx]] + 32, kind)
            * 2
            + self.spaced[token_idx]
        )

    def _shape(self, token_idx: np.ndarray) -> np.ndarray:
        """Encode token type, character classes and length (exact for numbers, otherwise bucketed), ignoring spacing."""
        classes = self.classes[token_idx]
        length = self.ends[token_idx] - self.starts[token_idx]
        length_bucket = np.where(classes & _DIGIT, np.frexp(length)[1], 0)
        size = np.where(classes == _DIGIT, np.minimum(length, 24), length_bucket)
        return (
            self._kind(token_idx).astype(np.int64) // 2 << 12
            | size << 6
            | classes << 1
            | self.capital[token_idx]
        )

    def _above_byte(self, token_idx: np.ndarray) -> np.ndarray:
        """Return whether each token is a number above 255."""
        starts = self.starts[token_idx]
        length = self.ends[token_idx] - self.starts[token_idx]
        prefix_value = (
            self.points[starts[:, None] + np.arange(3)].astype(np.int64) - ord("0")
        ) @ [100, 10, 1]
        return (self.classes[token_idx] == _DIGIT) & (
            (length > 3) | (length == 3) & (prefix_value > 255)
        )

    def _anchors(self) -> np.ndarray:
        after_cue = (
            np.flatnonzero(np.isin(self.words, _CUE_HASHES))[:, None] + np.arange(1, 4)
        ).ravel()
        has_digit_or_at = (self.classes & _DIGIT > 0) | (
            self.points[self.starts] == ord("@")
        )
        is_name_like = self.given_name | self.titled & np.roll(self.titled, 1)
        return np.union1d(np.flatnonzero(has_digit_or_at | is_name_like), after_cue)

    def candidates(self) -> Iterator[Candidates]:
        """Yield all candidate entity segments in batches of bounded size."""
        anchors = self._anchors()
        near_anchor = np.zeros(len(self.starts), bool)
        for distance in range(MAX_TOKENS):
            near_anchor[np.maximum(anchors - distance, 0)] = True
        starts = np.flatnonzero(near_anchor)
        is_number_prefix = np.isin(
            self.points[self.starts[starts]], [ord("+"), ord("(")]
        )
        starts = starts[(self.classes[starts] < _SYMBOL) | is_number_prefix]
        for offset in range(0, len(starts), _START_BATCH_SIZE):
            batch_starts = starts[offset : offset + _START_BATCH_SIZE]
            yield from self._grow(
                batch_starts, anchors[np.searchsorted(anchors, batch_starts)]
            )

    def _grow(self, first: np.ndarray, anchor: np.ndarray) -> Iterator[Candidates]:
        """Extend segments one token at a time, maintaining running aggregates for each."""
        aggregates = np.zeros((7, len(first)), np.uint64)
        for offset in range(MAX_TOKENS):
            last = first + offset
            shapes, kinds, symbols, class_mask, spaces, plain_words, exceeds_byte = (
                aggregates
            )
            follows_space = self.spaced[last] & (offset > 0)
            shapes[:] = chain(shapes, self._shape(last) * 2 + follows_space)
            kinds[:] = chain(kinds, self._kind(last) // 2 * 2 + follows_space)
            symbols |= (self.classes[last] == _SYMBOL).astype(np.uint64) << self.points[
                self.starts[last]
            ] % 61
            class_mask |= self.classes[last]
            spaces += follows_space
            plain_words += (
                follows_space
                & (self.classes[last] & (_DIGIT | _SYMBOL) == 0)
                & ~self.titled[last]
            )
            exceeds_byte |= self._above_byte(last)

            is_active = (self.classes[last] != _BREAK) & (
                plain_words <= _MAX_PLAIN_WORDS
            )
            is_candidate = is_active & (last >= anchor) & (self.classes[last] < _SYMBOL)
            features = self._features(
                first[is_candidate], last[is_candidate], aggregates[:, is_candidate]
            )
            yield Candidates(first[is_candidate], last[is_candidate] + 1, features)
            first = first[is_active]
            anchor = anchor[is_active]
            aggregates = aggregates[:, is_active]

    def _features(
        self, first: np.ndarray, last: np.ndarray, aggregates: np.ndarray
    ) -> np.ndarray:
        shapes, kinds, symbols, class_mask, spaces, plain_words, exceeds_byte = (
            aggregates
        )
        start, end = self.starts[first], self.ends[last]
        low = np.searchsorted(self.digit_places, start)
        high = np.searchsorted(self.digit_places, end)
        passes_luhn = (
            self.luhn_sums[(high - 1) % 2, high] - self.luhn_sums[(high - 1) % 2, low]
        ) % 10 == 0
        num_digits = np.minimum(high - low, 34)
        has_letters = class_mask & (_UPPER | _LOWER) > 0
        kind = self._kind
        shape = self._shape
        words = self.words
        conjunctions = [
            [shapes],
            [kinds, exceeds_byte],
            [symbols, spaces > 0, has_letters],
            [symbols, last - first, spaces > 0],
            [num_digits, has_letters, passes_luhn],
            [num_digits, kind(first) // 2, has_letters],
            [spaces, plain_words, has_letters],
            [class_mask, np.frexp(end - start)[1], spaces > 0],
            [hash_spans(self.lowered, start, np.minimum(end - start, 3)) * has_letters],
            [shape(first), self.spaced[first + 1] & (last > first)],
            [shape(last), self.spaced[last] & (last > first)],
            [kind(last - 1) * (last > first), kind(last)],
            [shape(first - 1), self.spaced[first]],
            [kind(first - 2) // 2, kind(first - 1), kind(first)],
            [kind(last + 1), self.spaced[last + 2]],
            [kind(last) // 2, shape(last + 1), self.spaced[last + 1]],
            [kind(last + 1), kind(last + 2)],
            [words[first - 1]],
            [words[first - 2]],
            [words[first - 3]],
            [shapes, self.given_name[first]],
            [
                words[first] == words[first - 1],
                words[first] == words[first + 1],
                self.titled[first],
            ],
            [self.given_name[first - 1], self.given_name[first], last > first],
            [words[first - 2], words[first - 1], self.titled[first]],
        ]
        templates = (np.full(len(first), i + 1) for i in range(len(conjunctions)))
        return np.column_stack(
            [
                reduce(chain, parts, template)
                for parts, template in zip(conjunctions, templates)
            ]
        )


@dataclass(frozen=True)
class TokenSlice:
    """Tokens of whole texts starting at index ``first_text``, or of part of that text from code point ``first_point``.

    A slice owns the segments that start in its ``own`` token range, which continues from the previous slice's range.
    """

    tokens: Tokens
    own: range
    first_text: int
    first_point: int = 0

    def places(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each segment's text index and its start and end code point offsets within that text."""
        text_idx = (
            np.searchsorted(
                self.tokens.text_starts, self.tokens.starts[starts], "right"
            )
            - 1
        )
        shift = self.first_point - self.tokens.text_starts[text_idx]
        return (
            self.first_text + text_idx,
            self.tokens.starts[starts] + shift,
            self.tokens.ends[ends - 1] + shift,
        )


def _parts(text: str, text_idx: int) -> Iterator[TokenSlice]:
    start = 0
    size = batches.PIECE_BYTES
    first_token = len(_PADDING)
    while start + size < len(text):
        tokens = Tokens([text[start : start + size]])
        stop = len(tokens.starts) - len(_PADDING) - _RIGHT_CONTEXT_TOKENS
        if stop - _LEFT_CONTEXT_TOKENS <= len(_PADDING):
            size *= 2
            continue
        yield TokenSlice(tokens, range(first_token, stop), text_idx, start)
        start += int(tokens.starts[stop - _LEFT_CONTEXT_TOKENS]) - len(_PADDING)
        size = batches.PIECE_BYTES
        first_token = len(_PADDING) + _LEFT_CONTEXT_TOKENS
    tokens = Tokens([text[start:]])
    yield TokenSlice(tokens, range(first_token, len(tokens.starts)), text_idx, start)


def iter_token_slices(texts: Sequence[str]) -> Iterator[TokenSlice]:
    """Batch short texts together and split long ones into overlapping slices that preserve every segment's features."""
    for rows, is_long in split_by_text_length(np.array([len(text) for text in texts])):
        if is_long:
            yield from _parts(texts[rows.start], rows.start)
        else:
            tokens = Tokens(texts[rows])
            yield TokenSlice(tokens, range(len(tokens.starts)), rows.start)
