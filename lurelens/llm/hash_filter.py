"""A fixed-size bitset for approximate membership tests on sets of hashes that are too large to broadcast."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NUM_BITS = 1 << 25


@dataclass(frozen=True)
class HashFilter:
    """A membership filter with no false negatives. The false positive rate grows with the number of hashes added."""

    words: np.ndarray

    @classmethod
    def of(cls, hashes: DataFrame) -> HashFilter:
        """Build a filter from a single column of 64-bit hashes. Spark aggregates them, so only bits are collected."""
        by_word_index = hashes.toDF("hash").groupBy(
            F.expr(f"shiftright(hash & {_NUM_BITS - 1}, 6)")
        )
        nonzero_words = by_word_index.agg(
            F.expr("bit_or(shiftleft(1L, int(hash & 63)))")
        ).toArrow()
        words = np.zeros(_NUM_BITS // 64, np.int64)
        words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
        return cls(words)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        hashes = hashes.view(np.int64)
        return self.words[(hashes & _NUM_BITS - 1) >> 6] >> (hashes & 63) & 1 == 1
