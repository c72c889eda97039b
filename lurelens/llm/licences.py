"""Licence notice detection using a positional index of each notice's rarest words.

Words are weighted by their inverse document frequency (IDF) in the corpus. The index stores the rarest words of each
notice (its anchors) with their offsets. Each anchor found in a document votes for a start position of its notice. Where
all anchors agree, the key phrases are verified and the match is scored as the weighted fraction of the notice's words
found nearby. Anchors come only from a key phrase, which every match must contain, so the index has no false negatives.

Documents are scanned twice and never shuffled. The amount of data collected to the driver and sent to executors
depends only on the notices.
"""

from __future__ import annotations

import tomllib
from collections.abc import Sequence
from dataclasses import dataclass
from importlib.resources import files

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurelens.llm.arrays import distinct_pairs, join_sorted
from lurelens.llm.batches import lists_by_owner, apply_text_kernel, to_struct_array
from lurelens.llm.stretches import SliceTokenizer, TextSlice
from lurelens.llm.words import ALPHANUMERIC, TokenizedTexts

# Number of words indexed per notice.
_NUM_ANCHORS = 3

# Maximum number of words inserted or deleted between a notice's first key phrase and any other part of it.
_POSITION_TOLERANCE = 6

# A text may consist entirely of key phrases, so candidate positions are verified in batches of this size.
_POSITION_BATCH_SIZE = 1024

_SCAN_SQL = "struct<n_words bigint, matches array<struct<word bigint, notice int, label string, score double>>>"


@dataclass(frozen=True)
class Notice:
    """A licence notice and its required key phrases. If none are given, the entire text is required."""

    label: str
    text: str
    key_phrases: Sequence[str] = ()


def common_notices() -> list[Notice]:
    """Load the built-in notices for common software and content licences."""
    config = tomllib.loads(
        files(__package__).joinpath("licence_notices.toml").read_text(encoding="utf-8")
    )
    return [Notice(**entry) for entry in config["notice"]]


def _word_hashes(text: str) -> np.ndarray:
    return TokenizedTexts.of(pa.array([text]), ALPHANUMERIC).hashes


@dataclass(frozen=True)
class _NoticeTemplate:
    """A notice's word hashes and the index ranges of its key phrases."""

    words: np.ndarray
    phrases: list[range]

    @classmethod
    def of(cls, notice: Notice) -> _NoticeTemplate:
        words, phrases = _word_hashes(notice.text), []
        for text in notice.key_phrases or [notice.text]:
            phrase = _word_hashes(text)
            starts = [
                i
                for i in range(len(words))
                if np.array_equal(words[i : i + len(phrase)], phrase)
            ]
            if not (starts and len(phrase)):
                raise ValueError(
                    f"{text!r} is not a phrase of the notice for {notice.label}"
                )
            phrases.append(range(starts[0], starts[0] + len(phrase)))
        return cls(words, phrases)

    def verify(
        self, words: TokenizedTexts, positions: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Score the notice with its first key phrase at each position, returning 0 where any key phrase is missing."""
        text_idx = words.text_of(positions)[:, None]
        window_idx = (
            positions[:, None]
            - self.phrases[0].start
            + np.arange(-_POSITION_TOLERANCE, len(self.words) + _POSITION_TOLERANCE)
        )
        in_bounds = (window_idx >= words.offsets[text_idx]) & (
            window_idx < words.offsets[text_idx + 1]
        )
        window_hashes = np.where(
            in_bounds, words.hashes.take(window_idx, mode="clip"), 0
        )
        equal_by_shift = (
            np.lib.stride_tricks.sliding_window_view(
                window_hashes, len(self.words), axis=1
            )
            == self.words
        )
        first_match, *other_matches = (
            equal_by_shift[:, :, phrase].all(axis=2) for phrase in self.phrases
        )
        has_all_phrases = np.all(
            [
                first_match[:, _POSITION_TOLERANCE],
                *(match.any(axis=1) for match in other_matches),
            ],
            axis=0,
        )
        return has_all_phrases * (
            1 - ~equal_by_shift.any(axis=1) @ weights / weights.sum()
        )


class _NoticeIndex:
    """Inverted index from anchor words to their notices and their offsets in the first key phrase."""

    def __init__(
        self,
        notices: Sequence[Notice],
        templates: Sequence[_NoticeTemplate],
        idf: pd.Series,
    ) -> None:
        self.labels = pa.array([notice.label for notice in notices])
        self.templates = templates
        self.reach = (
            max(len(template.words) for template in templates) + _POSITION_TOLERANCE
        )
        self.weights = [idf.loc[template.words].to_numpy() for template in templates]
        postings = []
        for notice_id, (template, weights) in enumerate(zip(templates, self.weights)):
            phrase = template.phrases[0]
            anchor_offsets = np.argsort(-weights[phrase], kind="stable")[:_NUM_ANCHORS]
            postings += [
                (template.words[phrase[offset]], notice_id, offset)
                for offset in anchor_offsets
            ]
        self.posted_word, self.posted_notice, self.posted_offset = map(
            np.array, zip(*sorted(postings))
        )
        self.anchors = pd.Index(np.unique(self.posted_word))

    def _candidates(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and notice ids where all of a notice's anchors match, ordered by position."""
        hits = np.flatnonzero(self.anchors.get_indexer(words.hashes) >= 0)
        hit_idx, posting_idx = join_sorted(self.posted_word, words.hashes[hits])
        candidate_keys = (hits[hit_idx] - self.posted_offset[posting_idx]) * len(
            self.templates
        ) + self.posted_notice[posting_idx]
        candidate_keys, votes = np.unique(
            candidate_keys[candidate_keys >= 0], return_counts=True
        )
        positions, notice_ids = np.divmod(candidate_keys, len(self.templates))
        has_all_anchors = votes == np.bincount(self.posted_notice)[notice_ids]
        return positions[has_all_anchors], notice_ids[has_all_anchors]

    def _matches(
        self, text_slice: TextSlice, min_score: float
    ) -> tuple[np.ndarray, ...]:
        """Return the text index, word offset, notice id and score of each match in the range this slice owns."""
        words = text_slice.words
        owned_range = range(len(text_slice.words.hashes))[text_slice.own(self.reach)]
        positions, notice_ids = self._candidates(words)
        scores = np.zeros(len(positions))
        for notice_id in np.unique(notice_ids):
            candidates = np.flatnonzero(notice_ids == notice_id)
            for batch in np.array_split(
                candidates, len(candidates) // _POSITION_BATCH_SIZE + 1
            ):
                scores[batch] = self.templates[notice_id].verify(
                    words, positions[batch], self.weights[notice_id]
                )
        is_match = (
            (scores > 0)
            & (scores >= min_score)
            & (positions >= owned_range.start)
            & (positions < owned_range.stop)
        )
        text_idx = words.text_of(positions[is_match])
        word_offsets = (
            text_slice.first_word + positions[is_match] - words.offsets[text_idx]
        )
        return (
            text_slice.first_text + text_idx,
            word_offsets,
            notice_ids[is_match],
            scores[is_match],
        )

    def scan(self, texts: pa.Array, min_score: float) -> pa.Array:
        word_counts = np.zeros(len(texts), np.int64)
        parts = []
        for text_slice in SliceTokenizer(
            ALPHANUMERIC, overlap=2 * self.reach
        ).stretches(texts):
            word_counts[text_slice.texts] += text_slice.own_counts
            parts.append(self._matches(text_slice, min_score))
        text_idx, word_offsets, notice_ids, scores = map(np.concatenate, zip(*parts))
        matches = to_struct_array(
            word=word_offsets,
            notice=notice_ids.astype(np.int32),
            label=self.labels.take(notice_ids),
            score=scores,
        )
        return to_struct_array(
            n_words=word_counts, matches=lists_by_owner(text_idx, len(texts), matches)
        )


def _compute_idf(docs: DataFrame, vocabulary: pd.Index) -> pd.Series:
    """Compute the smoothed inverse document frequency of each vocabulary word over all documents."""

    def extract_word_codes(texts: pa.Array) -> pa.Array:
        parts = []
        for text_slice in SliceTokenizer(ALPHANUMERIC).stretches(texts):
            codes = vocabulary.get_indexer(text_slice.words.hashes)
            hits = np.flatnonzero(codes >= 0)
            parts.append(
                distinct_pairs(
                    text_slice.first_text + text_slice.words.text_of(hits), codes[hits]
                )
            )
        text_idx, word_codes = distinct_pairs(*map(np.concatenate, zip(*parts)))
        return lists_by_owner(text_idx, len(texts), pa.array(word_codes))

    # Append a sentinel code to every document so the same aggregation also counts the documents.
    codes = F.explode(
        F.array_append(
            apply_text_kernel(extract_word_codes, "array<bigint>"), len(vocabulary)
        )
    ).alias("code")
    doc_freqs = np.zeros(len(vocabulary) + 1)
    for code, count in docs.select(codes).groupBy("code").count().collect():
        doc_freqs[code] = count
    return pd.Series(1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1])), vocabulary)


def scan_licences(
    docs: DataFrame, notices: Sequence[Notice] | None = None, min_score: float = 0.5
) -> DataFrame:
    """Find all licence notices, returning ``doc_id``, ``n_words`` and ``matches`` for each input row.

    Each match has ``word`` (the 0-based word offset of the first key phrase), ``notice`` (its index in the notice
    list), ``label`` and a ``score`` of at most 1. Matches are ordered by word, then by notice. Words are runs of
    letters, digits and non-ASCII characters, with A-Z lowercased. Null and empty texts have no words and no matches.
    Other columns are ignored regardless of their names, and empty input produces an empty result.
    """
    notices = notices or common_notices()
    templates = [_NoticeTemplate.of(notice) for notice in notices]
    vocabulary = pd.Index(
        np.unique(np.concatenate([template.words for template in templates]))
    )
    index = _NoticeIndex(notices, templates, _compute_idf(docs, vocabulary))
    scan_result = apply_text_kernel(
        lambda texts: index.scan(texts, min_score), _SCAN_SQL
    )
    return docs.select("doc_id", scan_result.alias("found")).select("doc_id", "found.*")
