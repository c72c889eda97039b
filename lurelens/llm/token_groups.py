"""Groups of similar token sets, each stored with the union of its tokens.

A query's overlap with the union is an upper bound on its overlap with any member, so one comparison can prune a group
(Li, Yu and Koudas, "LES3: learning-based exact set similarity search", 2021). A much smaller bitmap of the union
prunes most group pairs before either group is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from lurelens.llm.shingle_sets import LinkRule

GROUP_SQL = "struct<vertices binary, sizes binary, tokens binary, holders binary>"
GROUP_SUMMARY_SQL = (
    "struct<smallest bigint, largest bigint, tokens bigint, bitmap binary>"
)

_TOKEN_BATCH_SIZE = 8192


class GroupSummary(NamedTuple):
    """A group's minimum and maximum set size, its union size, and a bitmap indexed by the low bits of its tokens."""

    smallest: int
    largest: int
    tokens: int
    bitmap: bytes

    def may_link(self, other: GroupSummary, rule: LinkRule) -> bool:
        """Return False only if no pair of members can satisfy ``rule``.

        A bit set in only one bitmap implies at least one token that is missing from the other group.
        """
        min_bytes = min(len(self.bitmap), len(other.bitmap))
        left, right = (
            np.frombuffer(side.bitmap, np.uint64).reshape(-1, min_bytes // 8)
            for side in (self, other)
        )
        left, right = np.bitwise_or.reduce(left), np.bitwise_or.reduce(right)
        left_only, right_only = (
            int(np.bitwise_count(bits).sum()) for bits in (left & ~right, right & ~left)
        )
        max_overlap = min(
            self.tokens - left_only,
            other.tokens - right_only,
            self.largest,
            other.largest,
        )
        return rule.holds(
            max_overlap,
            max(self.smallest, max_overlap),
            max(other.smallest, max_overlap),
        )


@dataclass(frozen=True)
class TokenGroup:
    """Member vertices and set sizes, their sorted union of ``tokens``, and per-token member bitmaps (``holders``)."""

    vertices: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray
    holders: np.ndarray

    @classmethod
    def of(cls, members: list[dict]) -> TokenGroup:
        token_sets = [np.frombuffer(member["tokens"], np.int64) for member in members]
        union, token_idx = np.unique(np.concatenate(token_sets), return_inverse=True)
        membership = np.zeros((len(union), len(members)), bool)
        membership[
            token_idx,
            np.repeat(
                np.arange(len(token_sets)), [len(tokens) for tokens in token_sets]
            ),
        ] = True
        vertices, sizes = (
            np.array([member[name] for member in members])
            for name in ("vertex", "n_shingles")
        )
        return cls(vertices, sizes, union, np.packbits(membership, axis=1))

    @classmethod
    def from_row(cls, row: dict[str, bytes]) -> TokenGroup:
        vertices, sizes, tokens = (
            np.frombuffer(row[name], np.int64)
            for name in ("vertices", "sizes", "tokens")
        )
        return cls(
            vertices,
            sizes,
            tokens,
            np.frombuffer(row["holders"], np.uint8).reshape(len(tokens), -1),
        )

    def as_row(self) -> dict[str, bytes]:
        return {name: values.tobytes() for name, values in vars(self).items()}

    def outline(self) -> GroupSummary:
        """Build the summary used to prune group pairs.

        The bitmap has four to eight bits per token. Its length is a power of two, so it can be OR-folded to the
        length of any shorter bitmap.
        """
        bits = np.zeros(max(64, 4 << len(self.tokens).bit_length()), bool)
        bits[self.tokens & len(bits) - 1] = True
        return GroupSummary(
            int(self.sizes.min()),
            int(self.sizes.max()),
            len(self.tokens),
            np.packbits(bits).tobytes(),
        )

    def _matrix(self, token_idx: np.ndarray) -> np.ndarray:
        return np.unpackbits(self.holders[token_idx], axis=1, count=len(self.vertices))

    def search(
        self, queries: TokenGroup, rule: LinkRule
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query vertex, member vertex and Jaccard similarity of every pair that satisfies ``rule``."""
        _, query_rows, group_rows = np.intersect1d(
            queries.tokens, self.tokens, assume_unique=True, return_indices=True
        )
        query_matrix = queries._matrix(query_rows)
        max_overlap = query_matrix.sum(axis=0, dtype=np.int64)
        candidates = np.flatnonzero(
            rule.holds(
                max_overlap, queries.sizes, np.maximum(max_overlap, self.sizes.min())
            )
        )

        overlap = np.zeros((len(candidates), len(self.vertices)), np.int64)
        for start in range(
            0, len(group_rows) if len(candidates) else 0, _TOKEN_BATCH_SIZE
        ):
            batch = slice(start, start + _TOKEN_BATCH_SIZE)
            member_matrix = self._matrix(group_rows[batch]).astype(np.float32)
            overlap += (
                query_matrix[batch, candidates].astype(np.float32).T @ member_matrix
            ).astype(np.int64)
        query_sizes = queries.sizes[candidates]
        query_idx, member_idx = np.nonzero(
            rule.holds(overlap, query_sizes[:, None], self.sizes)
        )
        intersection_sizes = overlap[query_idx, member_idx]
        similarity = intersection_sizes / (
            query_sizes[query_idx] + self.sizes[member_idx] - intersection_sizes
        )
        return (
            queries.vertices[candidates[query_idx]],
            self.vertices[member_idx],
            similarity,
        )
