"""64-bit SimHash fingerprints of word windows, and an index that finds all fingerprints within a Hamming radius."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from lurelens.llm.arrays import distinct_pairs, enumerate_lists, lengths_to_offsets

_NUM_BLOCKS = 4
_BLOCK_VALUES = 1 << 16


def window_fingerprints(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute each window's SimHash as the bitwise majority of its word hashes (Charikar, 2002).

    Bit counts are differences of prefix sums, which are stored only for words covered by at least one window.
    """
    coverage_deltas = np.bincount(starts, minlength=len(hashes) + 1) - np.bincount(
        ends, minlength=len(hashes) + 1
    )
    covered = np.flatnonzero(np.cumsum(coverage_deltas))
    prefix_sums = np.zeros((len(covered) + 1, 64), np.int32)
    np.cumsum(
        np.unpackbits(hashes[covered].view(np.uint8)).reshape(-1, 64),
        axis=0,
        out=prefix_sums[1:],
    )
    offsets = np.searchsorted(covered, starts)
    sizes = (ends - starts).astype(np.int32)
    return np.packbits(
        prefix_sums[offsets + sizes] - prefix_sums[offsets] > sizes[:, None] // 2
    ).view(np.uint64)


def _block_keys(fingerprints: np.ndarray) -> np.ndarray:
    """Split fingerprints into 16-bit blocks and encode each block's position and value as a key."""
    return (
        fingerprints.view(np.uint16).reshape(-1, _NUM_BLOCKS)
        + np.arange(_NUM_BLOCKS, dtype=np.int32) * _BLOCK_VALUES
    )


def _block_error_masks(radius: int) -> np.ndarray:
    masks = np.arange(_BLOCK_VALUES, dtype=np.int32)
    return masks[np.bitwise_count(masks) <= radius // _NUM_BLOCKS]


@dataclass(frozen=True)
class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012).

    Fingerprints that differ in at most ``radius`` bits differ in at most ``radius // 4`` bits in one of their four
    blocks. Each is indexed under every block value within that distance, so four lookups find all matches.
    """

    fingerprints: np.ndarray
    radius: int
    offsets: np.ndarray
    filed: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray, radius: int) -> HammingIndex:
        keys = (
            _block_keys(fingerprints)[:, :, None] ^ _block_error_masks(radius)
        ).ravel()
        postings = np.argsort(keys) // cls.entries_per_fingerprint(radius)
        offsets = lengths_to_offsets(
            np.bincount(keys, minlength=_NUM_BLOCKS * _BLOCK_VALUES)
        )
        return cls(fingerprints, radius, offsets, postings.astype(np.int32))

    @staticmethod
    def entries_per_fingerprint(radius: int) -> int:
        return _NUM_BLOCKS * len(_block_error_masks(radius))

    def within_radius(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (probe index, fingerprint index) pairs within the Hamming radius."""
        keys = _block_keys(probes).ravel()
        key_idx, posting_idx = enumerate_lists(
            self.offsets[keys + 1] - self.offsets[keys]
        )
        probe_idx = key_idx // _NUM_BLOCKS
        candidate_idx = self.filed[self.offsets[keys][key_idx] + posting_idx]
        is_match = (
            np.bitwise_count(probes[probe_idx] ^ self.fingerprints[candidate_idx])
            <= self.radius
        )
        return distinct_pairs(probe_idx[is_match], candidate_idx[is_match])
