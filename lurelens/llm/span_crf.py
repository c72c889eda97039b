"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A text is split into segments: entities of up to ``MAX_TOKENS`` tokens, and single non-entity tokens. A segmentation's
score is the sum of its entities' feature weights for their labels, plus a transition weight for each pair of adjacent
labels. Dynamic programming sums over all segmentations during training and finds the best one during inference, so
boundaries and labels are predicted jointly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd

from lurelens.llm.adam import Adam, Parameters
from lurelens.llm.span_features import MAX_TOKENS, Tokens, iter_token_slices

# Transition matrix index for tokens outside any entity. Entity kind k has index k + 1.
_OUTSIDE_LABEL = 0

_BATCH_SIZE = 100
_DECAY = 1e-3


class Span(NamedTuple):
    """A labelled text span. Offsets are in code points and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


Example = tuple[str, Sequence[Span]]


def expected_counts(
    potentials: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute segment marginals and expected transition counts with the forward-backward algorithm.

    ``potentials`` holds exponentiated scores indexed by (start token, length - 1, text, label), with 0 for impossible
    segments.
    """
    num_tokens, max_length, num_texts, num_labels = potentials.shape
    exp_transitions = np.exp(transitions)
    alpha, beta = np.zeros((2, num_tokens + max_length + 1, num_texts, num_labels))
    alpha[0, :, _OUTSIDE_LABEL], beta[num_tokens] = 1, 1
    incoming, outgoing = np.zeros((2, num_tokens, num_texts, num_labels))
    for token in range(num_tokens):
        incoming[token] = alpha[token] @ exp_transitions
        alpha[token + 1 : token + 1 + max_length] += incoming[token] * potentials[token]
    segments = np.zeros_like(potentials)
    for token in reversed(range(num_tokens)):
        segments[token] = potentials[token] * beta[token + 1 : token + 1 + max_length]
        outgoing[token] = segments[token].sum(axis=0)
        beta[token] = outgoing[token] @ exp_transitions.T
    normaliser = alpha[num_tokens].sum(axis=1, keepdims=True)
    label_pairs = (alpha[:num_tokens] / normaliser).reshape(
        -1, num_labels
    ).T @ outgoing.reshape(-1, num_labels)
    return segments * (incoming / normaliser)[:, None], label_pairs * exp_transitions


def best_segmentation(
    entities: Sequence[tuple[int, int, int, float]], transitions: np.ndarray
) -> list[tuple]:
    """Select the highest-scoring sequence of (start, end, label, score) candidates by Viterbi decoding.

    All other tokens get the outside label. Outside-to-outside transitions score zero, so only entity boundaries need
    to be visited.
    """
    weights, best_outside, position, adjacent, heap = (
        transitions.tolist(),
        (0.0, None),
        -1,
        [],
        [],
    )

    def get_best_outside_path(paths: list[tuple]) -> tuple:
        options = (
            (score + weights[path[0][2]][_OUTSIDE_LABEL], path)
            for _, _, score, path in paths
        )
        return max([best_outside, *options], key=lambda x: x[0])

    for i, (start, end, label, score) in enumerate(sorted(entities)):
        if start != position:
            while heap and heap[0][0] <= start:
                adjacent.append(heapq.heappop(heap))
            best_outside = get_best_outside_path(
                [path for path in adjacent if path[0] < start]
            )
            position, adjacent = start, [path for path in adjacent if path[0] == start]
        options = [
            (prev_score + weights[path[0][2]][label], path)
            for _, _, prev_score, path in adjacent
        ]
        prev_score, path = max(
            [
                (best_outside[0] + weights[_OUTSIDE_LABEL][label], best_outside[1]),
                *options,
            ],
            key=lambda x: x[0],
        )
        heapq.heappush(heap, (end, i, prev_score + score, ((start, end, label), path)))

    selected, path = [], get_best_outside_path(adjacent + heap)[1]
    while path:
        entity, path = path
        selected.append(entity)
    return selected[::-1]


class _Batch:
    """A training batch: candidate segments as lattice cells, with gold segment and transition counts."""

    def __init__(self, examples: Sequence[Example], kinds: Sequence[str]) -> None:
        tokens = Tokens([text for text, _ in examples])
        candidates = list(tokens.candidates())
        starts, ends, self.features = map(
            np.concatenate, zip(*(vars(part).values() for part in candidates))
        )
        first_tokens = np.searchsorted(tokens.starts, tokens.text_starts)
        text_idx = np.searchsorted(first_tokens, starts, "right") - 1
        self.cells = (starts - first_tokens[text_idx], ends - starts - 1, text_idx)
        self.shape = (
            (ends - first_tokens[text_idx]).max() + 1,
            MAX_TOKENS,
            len(examples),
            len(kinds) + 1,
        )

        row_by_bounds = {
            bounds: row
            for row, bounds in enumerate(
                zip(tokens.starts[starts], tokens.ends[ends - 1])
            )
        }
        self.true_segments = np.zeros((len(starts), len(kinds)))
        self.true_transitions = np.zeros((len(kinds) + 1, len(kinds) + 1))
        prev_labels, next_labels = np.zeros((2, len(tokens.starts)), np.int64)
        for (example, spans), offset in zip(examples, tokens.text_starts):
            for span in spans:
                if (
                    row := row_by_bounds.get((span.start + offset, span.end + offset))
                ) is None:
                    raise ValueError(
                        f"{example[span.start : span.end]!r} is not a segment that could be an entity"
                    )
                self.true_segments[row, kinds.index(span.kind)] = 1
                next_labels[starts[row]] = prev_labels[ends[row]] = (
                    kinds.index(span.kind) + 1
                )
        np.add.at(self.true_transitions, (prev_labels, next_labels), 1)

    def gradients(self, parameters: Parameters, feature_ids: np.ndarray) -> Parameters:
        """Compute the gradients of the negative conditional log-likelihood: expected counts minus gold counts."""
        weights = parameters["weights"]
        potentials = np.zeros(self.shape)
        potentials[:, 0, :, _OUTSIDE_LABEL] = 1
        potentials[*self.cells, 1:] = np.exp(weights[feature_ids].sum(axis=1))
        marginals, expected_transitions = expected_counts(
            potentials, parameters["transitions"]
        )
        residuals = np.repeat(
            marginals[*self.cells, 1:] - self.true_segments,
            feature_ids.shape[1],
            axis=0,
        )
        weight_grad = np.column_stack(
            [np.bincount(feature_ids.ravel(), col, len(weights)) for col in residuals.T]
        )
        transition_grad = expected_transitions - self.true_transitions
        transition_grad[_OUTSIDE_LABEL, _OUTSIDE_LABEL] = 0
        return {
            "weights": weight_grad + _DECAY * weights,
            "transitions": transition_grad,
        }


@dataclass(frozen=True)
class SpanModel:
    """CRF weights per feature and entity kind. The last row is shared by all features seen at most once."""

    kinds: Sequence[str]
    features: pd.Index
    parameters: Parameters

    @classmethod
    def train(
        cls, examples: Sequence[Example], epochs: int = 4, learning_rate: float = 0.1
    ) -> SpanModel:
        """Fit annotated spans by maximum likelihood. Expects short texts, such as sentences, in random order."""
        kinds = sorted({span.kind for _, spans in examples for span in spans})
        batch_starts = range(0, len(examples), _BATCH_SIZE)
        batches = [
            _Batch(examples[start : start + _BATCH_SIZE], kinds)
            for start in batch_starts
        ]
        counts = pd.Series(
            np.concatenate([pd.unique(batch.features.ravel()) for batch in batches])
        ).value_counts()
        features = counts.index[counts >= min(2, len(batches))].sort_values()
        weights = np.zeros((len(features) + 1, len(kinds)))
        transitions = np.zeros((len(kinds) + 1, len(kinds) + 1))
        model = cls(kinds, features, {"weights": weights, "transitions": transitions})
        optimiser = Adam(model.parameters)
        schedule = [(batch, model._codes(batch.features)) for batch in batches] * epochs
        for step, (batch, feature_ids) in enumerate(schedule):
            optimiser.step(
                batch.gradients(model.parameters, feature_ids),
                learning_rate * (1 - step / len(schedule)),
            )
        return model

    def _codes(self, features: np.ndarray) -> np.ndarray:
        return self.features.get_indexer(features.ravel()).reshape(features.shape) % (
            len(self.features) + 1
        )

    def _entities(self, texts: Sequence[str]) -> Iterator[tuple]:
        """Yield the candidate entities that pass score pruning.

        Each is (start token, end token, label, score, text index, start code point, end code point).
        """
        token_offset = 0
        transitions = self.parameters["transitions"]
        # Below min_scores, labelling an entity's tokens as outside scores higher regardless of its neighbours.
        in_gain = transitions - transitions[:, [_OUTSIDE_LABEL]]
        out_gain = transitions - transitions[_OUTSIDE_LABEL]
        min_scores = -in_gain.max(axis=0) - out_gain.max(axis=1)
        for token_slice in iter_token_slices(texts):
            shift = token_offset - token_slice.own.start
            for batch in token_slice.tokens.candidates():
                scores = self.parameters["weights"][self._codes(batch.features)].sum(
                    axis=1
                )
                is_owned = (batch.starts >= token_slice.own.start) & (
                    batch.starts < token_slice.own.stop
                )
                row, kind = np.nonzero((scores > min_scores[1:]) & is_owned[:, None])
                starts, ends = batch.starts[row], batch.ends[row]
                columns = (
                    starts + shift,
                    ends + shift,
                    kind + 1,
                    scores[row, kind],
                    *token_slice.places(starts, ends),
                )
                yield from zip(*(column.tolist() for column in columns))
            token_offset += len(token_slice.own)

    def spans(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the entity spans in each text's best segmentation, ordered by position."""
        entities = list(self._entities(texts))
        locations = {entity[:2]: entity[4:] for entity in entities}
        spans_by_text: list[list[Span]] = [[] for _ in texts]
        for start_token, end_token, label in best_segmentation(
            [entity[:4] for entity in entities], self.parameters["transitions"]
        ):
            text_idx, start, end = locations[start_token, end_token]
            spans_by_text[text_idx].append(Span(self.kinds[label - 1], start, end))
        return spans_by_text
