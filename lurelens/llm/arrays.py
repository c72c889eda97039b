"""NumPy helpers for hashing and for ragged arrays (variable-length lists stored in one flat array)."""

from __future__ import annotations

import numpy as np

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to uint64 values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def chain(hashes: np.ndarray, values: np.ndarray | int) -> np.ndarray:
    """Combine each sequence's running hash with its next value."""
    return mix64(
        hashes.astype(np.uint64, copy=False) * 0x9E3779B97F4A7C15
        + np.asarray(values).astype(np.uint64)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def enumerate_lists(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given list lengths, return each element's list index and its position within that list."""
    list_idx = np.repeat(np.arange(len(lengths)), lengths)
    return list_idx, np.arange(len(list_idx)) - lengths_to_offsets(lengths)[list_idx]


def run_offsets(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_boundary)


def sum_rows_by_group(
    group_ids: np.ndarray, rows: np.ndarray, num_groups: int
) -> np.ndarray:
    """Sum matrix rows by group id. Intended for matrices with few columns."""
    return np.column_stack(
        [np.bincount(group_ids, column, num_groups) for column in rows.T]
    ).astype(rows.dtype)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Sorts the input in place to save memory."""
    values.sort()
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ``(left, right)`` pairs. Values must fit in 31 bits."""
    pairs = sorted_distinct(left << 32 | right)
    return pairs >> 32, pairs & 0xFFFFFFFF


def join_sorted(
    sorted_keys: np.ndarray, probe_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Inner join ``probe_keys`` to ``sorted_keys``, returning the probe index and sorted index of every match."""
    first_match = np.searchsorted(sorted_keys, probe_keys)
    probe_idx, match_offset = enumerate_lists(
        np.searchsorted(sorted_keys, probe_keys, "right") - first_match
    )
    return probe_idx, first_match[probe_idx] + match_offset


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash variable-length byte spans to 64 bits. ``data`` needs at least seven padding bytes after the last span."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    num_tail_chunks = (lengths[long_spans] - 1) // 8
    long_span_idx, chunk_idx = enumerate_lists(num_tail_chunks)
    span_idx = long_spans[long_span_idx]
    offsets = 8 * (chunk_idx + 1)
    tails = (
        uint64_view[starts[span_idx] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - offsets, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        chain(mix64(tails), offsets), lengths_to_offsets(num_tail_chunks)[:-1]
    )
    return chain(hashes, lengths)
