"""Toxicity scoring with a small recurrent network over word and character n-gram embeddings.

The network scores overlapping windows that cover the whole text. Window logits are pooled into a document logit with
softmax attention, so one clearly toxic passage is enough at any position, while non-toxic windows never accumulate
into a toxic score. Labels are per document, and training backpropagates through the same pooling.

Every word and character n-gram in the training sample has an embedding, initialized to zero, which is also the value
used for out-of-vocabulary features. The network gets no prior information about which features matter.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurelens.llm.adam import Adam, Parameters
from lurelens.llm.arrays import enumerate_lists, run_offsets, sum_rows_by_group
from lurelens.llm.batches import apply_text_kernel
from lurelens.llm.recurrent import RecurrentNetwork, init_parameters, sigmoid
from lurelens.llm.stretches import SliceTokenizer
from lurelens.llm.word_inputs import EncodedTexts
from lurelens.llm.words import ALPHANUMERIC, fold
from lurelens.sources.scratch import materialize

_WINDOW_WORDS = 32
_STRIDE = 24
_WINDOW_BATCH_SIZE = 1024

# Each slice of a long text starts on a window boundary and has a word not covered by the previous slice's windows.
_TOKENIZER_CONFIG = SliceTokenizer(
    ALPHANUMERIC, overlap=_WINDOW_WORDS - _STRIDE + 1, stride=_STRIDE, prepare=fold
)

# L1 shrinkage of the embeddings is accumulated over this many steps and then applied at once.
_SHRINKAGE_STEPS = 20


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. The sample is capped at ``max_documents`` untruncated texts and ``max_bytes``."""

    max_documents: int = 6000
    max_bytes: int = 24 << 20
    embedding_width: int = 4
    hidden: int = 8
    steps: int = 300
    batch_documents: int = 24
    rate: float = 0.01
    embedding_rate: float = 1.0
    shrinkage: float = 0.0005
    word_dropout: float = 0.1
    seed: int = 0


def _build_windows(
    encoded: EncodedTexts, text_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's index into ``text_ids`` and its word ids. An empty text gets one window of padding."""
    starts = encoded.offsets[text_ids]
    ends = encoded.offsets[text_ids + 1]
    doc_idx, window_idx = enumerate_lists(
        1 - np.minimum(0, (_WINDOW_WORDS - (ends - starts)) // _STRIDE)
    )
    positions = (
        starts[doc_idx] + window_idx * _STRIDE + np.arange(_WINDOW_WORDS)[:, None]
    )
    windows = np.full(positions.shape, encoded.distinct)
    in_bounds = positions < ends[doc_idx]
    windows[in_bounds] = encoded.codes[positions[in_bounds]]
    return doc_idx, windows


def _pool_logits(
    logits: np.ndarray, doc_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's attention-pooled logit and its derivative with respect to each window logit."""
    attention = np.exp(
        logits.astype(np.float64)
        - np.maximum.reduceat(logits, run_offsets(doc_idx)[:-1])[doc_idx]
    )
    attention /= np.bincount(doc_idx, attention)[doc_idx]
    pooled = np.bincount(doc_idx, attention * logits)
    return pooled, attention * (1 + logits - pooled[doc_idx])


def _batch_slices(windows: np.ndarray) -> list[slice]:
    return [
        slice(start, start + _WINDOW_BATCH_SIZE)
        for start in range(0, windows.shape[1], _WINDOW_BATCH_SIZE)
    ]


def _compute_logits(network: RecurrentNetwork, windows: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [network.logits(windows[:, batch]) for batch in _batch_slices(windows)]
    )


@dataclass(frozen=True)
class ToxicityModel:
    """The network weights and, for each channel, the features with non-zero embeddings."""

    vocabularies: list[pd.Index]
    embeddings: list[np.ndarray]
    parameters: Parameters

    @classmethod
    def train(
        cls,
        texts: pa.Array,
        labels: np.ndarray,
        config: TrainingConfig = TrainingConfig(),
    ) -> ToxicityModel:
        """Train on texts with 0/1 labels. One third of each batch is sampled from the toxic class."""
        rng = np.random.default_rng(config.seed)
        width = config.embedding_width
        parameters = init_parameters(2 * width, config.hidden, rng)
        if len(np.unique(labels)) < 2:
            parameters["offset"] *= -1 if labels.any() else 1
            return cls(
                [pd.Index([], np.uint64)] * 2,
                [np.zeros((0, width), np.float32)] * 2,
                parameters,
            )

        encoded, vocabularies = EncodedTexts.with_vocabularies(texts)
        model = cls(
            vocabularies,
            [np.zeros((len(vocab), width), np.float32) for vocab in vocabularies],
            parameters,
        )
        clean_ids = np.flatnonzero(labels == 0)
        toxic_ids = np.flatnonzero(labels)
        n_toxic = config.batch_documents // 3
        optimizer = Adam(parameters)
        pending_shrinkage = 0.0
        for steps_left in reversed(range(config.steps)):
            lr_scale = (steps_left + 1) / config.steps
            batch = np.concatenate(
                [rng.choice(toxic_ids, n_toxic), rng.choice(clean_ids, 2 * n_toxic)]
            )
            doc_idx, windows = _build_windows(encoded, batch)
            windows[rng.random(windows.shape) < config.word_dropout] = encoded.distinct
            network_grads, embedding_grads = model._gradients(
                encoded, doc_idx, windows, labels[batch]
            )
            optimizer.step(network_grads, lr_scale * config.rate)
            # With plain SGD, rare features get small updates and shrink back, which avoids overfitting to single texts.
            for embedding, (feature_ids, gradient) in zip(
                model.embeddings, embedding_grads
            ):
                embedding[feature_ids] -= (
                    lr_scale * config.embedding_rate * gradient
                ).clip(-0.3, 0.3)
            pending_shrinkage += lr_scale * config.shrinkage
            if steps_left % _SHRINKAGE_STEPS == 0:
                for embedding in model.embeddings:
                    embedding -= embedding.clip(-pending_shrinkage, pending_shrinkage)
                pending_shrinkage = 0.0
        return model._without_zeros()

    def _without_zeros(self) -> ToxicityModel:
        masks = [embedding.any(axis=1) for embedding in self.embeddings]
        vocabularies = [vocab[mask] for vocab, mask in zip(self.vocabularies, masks)]
        return ToxicityModel(
            vocabularies,
            [emb[mask] for emb, mask in zip(self.embeddings, masks)],
            self.parameters,
        )

    def _bind(self, encoded: EncodedTexts, word_ids: np.ndarray) -> RecurrentNetwork:
        """Build the network with an input vector for each of ``word_ids``, followed by one for padding."""
        channel_vectors = []
        for channel, embedding in zip(encoded.channels, self.embeddings):
            word_idx, feature_ids = channel.of(word_ids)
            channel_vectors.append(
                sum_rows_by_group(word_idx, embedding[feature_ids], len(word_ids) + 1)
            )
        return RecurrentNetwork(self.parameters, np.hstack(channel_vectors))

    def _gradients(
        self,
        encoded: EncodedTexts,
        doc_idx: np.ndarray,
        windows: np.ndarray,
        labels: np.ndarray,
    ) -> tuple[Parameters, list[tuple[np.ndarray, np.ndarray]]]:
        """Return a batch's mean cross-entropy gradients for the network and for each channel's active features."""
        word_ids, windows = np.unique(windows, return_inverse=True)
        word_ids = word_ids[word_ids < encoded.distinct]
        network = self._bind(encoded, word_ids)
        logits, pooling_grad = _pool_logits(_compute_logits(network, windows), doc_idx)
        logit_grad = (
            (sigmoid(logits) - labels)[doc_idx] * pooling_grad / len(labels)
        ).astype(np.float32)
        grads, input_grads = zip(
            *(
                network.gradients(windows[:, s], logit_grad[s])
                for s in _batch_slices(windows)
            )
        )
        embedding_grads = []
        for channel, channel_grad in zip(
            encoded.channels, np.hsplit(sum(input_grads), 2)
        ):
            word_idx, feature_ids = channel.of(word_ids)
            codes, unique_ids = pd.factorize(feature_ids)
            embedding_grads.append(
                (
                    unique_ids,
                    sum_rows_by_group(codes, channel_grad[word_idx], len(unique_ids)),
                )
            )
        return {
            name: sum(grad[name] for grad in grads) for name in self.parameters
        }, embedding_grads

    def scores(self, texts: pa.Array) -> pa.Array:
        logits, doc_indices = [], []
        for text_slice in _TOKENIZER_CONFIG.stretches(texts):
            encoded = EncodedTexts.of_words(text_slice.words).known_to(
                self.vocabularies
            )
            doc_idx, windows = _build_windows(encoded, np.arange(len(text_slice.texts)))
            window_slice = slice(text_slice.passed and text_slice.passed // _STRIDE)
            logits.append(
                _compute_logits(
                    self._bind(encoded, np.arange(encoded.distinct)),
                    windows[:, window_slice],
                )
            )
            doc_indices.append(text_slice.first_text + doc_idx[window_slice])
        return pa.array(
            sigmoid(
                _pool_logits(np.concatenate(logits), np.concatenate(doc_indices))[0]
            )
        )

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is toxic. Null and empty texts score like out-of-vocabulary text."""
        return apply_text_kernel(self.scores, "double", text)


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> pa.Table:
    """Draw a stratified random sample of labelled texts within the document and byte limits.

    A third of the document limit is reserved for toxic texts, however rare they are.
    """
    doc_labels = (
        labels.where("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.expr("int(max(toxic) > 0) AS toxic"))
    )
    sample_key = F.xxhash64(F.lit(config.seed), "doc_id")
    toxic = (
        doc_labels.where("toxic = 1")
        .orderBy(sample_key)
        .limit(config.max_documents // 3)
    )
    clean = (
        doc_labels.where("toxic = 0")
        .orderBy(sample_key)
        .limit(config.max_documents * 2 // 3)
    )
    texts = docs.selectExpr("doc_id", "coalesce(text, '') AS text").join(
        F.broadcast(toxic.union(clean)), "doc_id"
    )
    texts = materialize(
        texts.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    )
    texts = texts.withColumn("turn", F.xxhash64(sample_key))
    remaining_bytes = config.max_bytes
    selected_keys = []
    for sort_key, size in sorted(
        texts.select("turn", F.octet_length("text")).collect()
    ):
        if size <= remaining_bytes:
            remaining_bytes -= size
            selected_keys.append(f"{sort_key}L")
    return (
        texts.where(f"turn IN ({', '.join(selected_keys) or 'NULL'})")
        .toArrow()
        .sort_by("turn")
    )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on a bounded random sample of the documents that appear in ``labels`` (``doc_id``, ``toxic``).

    Null ids and null labels are ignored. An id with multiple labels is toxic if any label is, and an id with multiple
    texts uses the first in byte order. Unless both classes are present, all texts get about the same score, which is
    below 0.5 unless the sample is non-empty and entirely toxic.
    """
    sample = _sample_labelled_docs(docs, labels, config)
    return ToxicityModel.train(
        sample["text"].combine_chunks(), sample["toxic"].to_numpy(), config
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows whose toxicity score is below ``threshold``, preserving all columns."""
    return docs.where(model.score() < threshold)
