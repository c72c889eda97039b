"""Apply a user-supplied text encoder to a DataFrame in small batches on the executors."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurelens.operators import blocks
from lurelens.operators.knowledge import EMBEDDING_DIMENSIONS

ENCODER_BATCH = 32


class Encoder(NamedTuple):
    """A text encoder. ``encode`` returns one vector per text; ``name`` identifies its vectors in a cache."""

    name: str
    encode: Callable[[list[str]], Sequence[Sequence[float]]]


def _sum_word_hashes(texts: list[str]) -> list[np.ndarray]:
    def hash_word(word: str) -> np.ndarray:
        return (
            np.frombuffer(
                hashlib.shake_128(word.encode()).digest(EMBEDDING_DIMENSIONS), np.uint8
            )
            - 127.5
        )

    return [sum(map(hash_word, text.lower().split() or [""])) for text in texts]


def _sum_word_digests(texts: list[str]) -> list[np.ndarray]:
    def encode_text(text: str) -> np.ndarray:
        digests = b"".join(
            hashlib.sha256(word.encode()).digest()
            for word in re.findall(r"\w{2,}", text.lower())
        )
        return (np.frombuffer(digests, np.uint8).reshape(-1, 32) - 127.5).sum(axis=0)

    return list(map(encode_text, texts))


# Both encoders are deterministic, offline and lexical: similarity reflects only word overlap. HASHED_WORDS returns a
# non-zero vector for every text. WORD_DIGESTS ignores punctuation and single characters, and returns a zero vector
# for a text without words.
HASHED_WORDS = Encoder("hashed-words-32", _sum_word_hashes)
WORD_DIGESTS = Encoder("word-digests-32", _sum_word_digests)


def embed_texts(
    df: DataFrame, text_col: str, encoder: Encoder, batch_size: int = ENCODER_BATCH
) -> DataFrame:
    """Set ``embedding`` to the L2-normalised embedding of a text column, treating nulls as empty strings."""
    encode = encoder.encode

    @F.arrow_udf("array<double>")
    def embed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = batch.to_pylist()
            embeddings = [
                encode(texts[start : start + batch_size])
                for start in range(0, len(texts), batch_size)
            ]
            yield blocks.to_lists(
                blocks.normalize_rows(np.concatenate(embeddings, dtype=float))
            )

    return df.withColumn(
        "embedding", embed.asNondeterministic()(F.coalesce(text_col, F.lit("")))
    )
