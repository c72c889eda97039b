"""Log-frequency Bloom filter for storing approximate counts (Talbot and Osborne, 2007)."""

from __future__ import annotations

import numpy as np

from lurelens.llm.arrays import chain, enumerate_lists

_NUM_HASHES = 5


def quantize_counts(counts: np.ndarray) -> np.ndarray:
    """Quantize each count to a log-scale level equal to its bit length."""
    return np.frexp(counts)[1]


def dequantize_levels(levels: np.ndarray) -> np.ndarray:
    """Return the midpoint of each level's count range."""
    return np.where(levels > 0, (3 * np.exp2(levels - 1.0) - 1) / 2, 0.0)


def _locate_bits(
    keys: np.ndarray, level: np.ndarray | int, num_blocks: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block index and bitmask of each ``(key, level)`` entry."""
    hashes = chain(keys, level)
    masks = np.zeros_like(hashes)
    for hash_idx in range(_NUM_HASHES):
        masks |= 1 << (hashes >> 6 * hash_idx & 63)
    return ((hashes >> 32) * num_blocks >> 32).view(np.int64), masks


def build_bloom_filter(
    keys: np.ndarray, counts: np.ndarray, bits_per_entry: int
) -> np.ndarray:
    """Build a blocked Bloom filter, inserting each key once per level up to its quantized count."""
    key_idx, level_idx = enumerate_lists(quantize_counts(counts))
    blocks = np.zeros(len(key_idx) * bits_per_entry // 64 + 1, np.uint64)
    np.bitwise_or.at(blocks, *_locate_bits(keys[key_idx], level_idx + 1, len(blocks)))
    return blocks


def probe_levels(
    keys: np.ndarray, blocks: np.ndarray, offsets: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Estimate each key's level by probing until the first miss. Never underestimates and rarely overestimates.

    ``blocks`` may hold several concatenated filters; ``offsets`` and ``sizes`` locate the filter for each key.
    """
    levels = np.zeros(len(keys), np.uint8)
    active_idx = np.arange(len(keys))
    for level in range(1, 65):
        block_idx, masks = _locate_bits(
            keys[active_idx], level, sizes[active_idx].view(np.uint64)
        )
        active_idx = active_idx[
            blocks[offsets[active_idx] + block_idx] & masks == masks
        ]
        if not len(active_idx):
            break
        levels[active_idx] = level
    return levels
