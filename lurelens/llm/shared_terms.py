"""Batch query scoring with common subexpression elimination, so that each shared term set is summed only once.

A query's score is a sum over its terms, so queries with common terms have common subexpressions. These are mined
greedily, as in Paar's method for linear circuits (1997): the operand pair that saves the most additions is merged into
a new operand, until no merge reduces the cost. The result is a DAG from terms through shared sets to queries.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

from lurelens.llm.arrays import enumerate_lists, lengths_to_offsets

# Adding one posting to an accumulator costs about as much as adding two accumulators for this many documents.
_POSTING_COST = 8

# Each operand is paired with only this many of a query's next most used operands, keeping mining linear in query length.
_PARTNERS = 12


class _SharedTermMiner:
    """Rewrites queries to use shared operands. Ids below ``len(doc_fractions)`` are terms; the rest are shared sets."""

    def __init__(
        self, queries: Sequence[Iterable[int]], doc_fractions: np.ndarray
    ) -> None:
        self.queries = [set(terms) for terms in queries]
        self.costs = (_POSTING_COST * doc_fractions).tolist()
        self.users: list[set[int]] = [set() for _ in self.costs]
        self.sets: list[Sequence[int]] = []
        for query_id, terms in enumerate(self.queries):
            for term in terms:
                self.users[term].add(query_id)

    def _saving(self, operands: Sequence[int], num_queries: int) -> float:
        """Estimate the per-document saving from summing a set once, net of clearing and adding its accumulator."""
        return (
            (num_queries - 1) * sum(self.costs[operand] for operand in operands)
            - num_queries
            - 1
        )

    def _share(self, operands: Sequence[int]) -> bool:
        query_ids = set.intersection(*(self.users[operand] for operand in operands))
        if self._saving(operands, len(query_ids)) <= 0:
            return False
        for query_id in query_ids:
            self.queries[query_id].difference_update(operands)
            self.queries[query_id].add(len(self.costs))
        for operand in operands:
            self.users[operand] -= query_ids
        self.sets.append(operands)
        self.users.append(query_ids)
        self.costs.append(1.0)
        return True

    def share_inseparable_terms(self) -> None:
        """Merge terms that occur in exactly the same queries, such as a common preamble, into one shared set."""
        terms_by_queries = defaultdict(list)
        for term, query_ids in enumerate(self.users):
            terms_by_queries[frozenset(query_ids)].append(term)
        for terms in terms_by_queries.values():
            self._share(terms)

    def share_best_pairs(self) -> bool:
        """Merge the pairs that save at least half as much as the best pair. Return whether any were merged."""
        pair_counts = Counter()
        for operands in self.queries:
            shared = [operand for operand in operands if len(self.users[operand]) > 1]
            shared.sort(
                key=lambda operand: (
                    -self.costs[operand] * len(self.users[operand]),
                    operand,
                )
            )
            for i, operand in enumerate(shared):
                pair_counts.update(
                    (operand, other) for other in shared[i + 1 : i + 1 + _PARTNERS]
                )
        savings = sorted(
            (self._saving(pair, count), pair)
            for pair, count in pair_counts.items()
            if count > 1
        )[::-1]
        return (
            sum(
                self._share(pair)
                for saving, pair in savings
                if 2 * saving >= savings[0][0]
            )
            > 0
        )


@dataclass(frozen=True)
class SharingDag:
    """A summation DAG with one accumulator per shared set, followed by one per query.

    Term ``t`` is added to the accumulators ``fed[offsets[t]:offsets[t + 1]]``. Each of the ``steps`` then adds
    completed accumulators to distinct downstream ones.
    """

    shared_sets: int
    queries: int
    offsets: np.ndarray
    fed: np.ndarray
    steps: Sequence[np.ndarray]

    @classmethod
    def mine(
        cls, queries: Sequence[Iterable[int]], doc_fractions: np.ndarray
    ) -> SharingDag:
        """Build the DAG from each query's term ids and the fraction of documents that contain each term."""
        miner = _SharedTermMiner(queries, doc_fractions)
        miner.share_inseparable_terms()
        while miner.share_best_pairs():
            pass

        num_terms = len(doc_fractions)
        term_edges = []
        steps = defaultdict(list)
        completion_steps = []
        for accumulator, operands in enumerate([*miner.sets, *miner.queries]):
            term_edges += [
                (operand, accumulator) for operand in operands if operand < num_terms
            ]
            step, sources = 0, [
                operand - num_terms for operand in operands if operand >= num_terms
            ]
            for source in sorted(sources, key=completion_steps.__getitem__):
                step = max(step, completion_steps[source]) + 1
                steps[step].append((source, accumulator))
            completion_steps.append(step)
        term_ids, targets = np.array(sorted(term_edges), np.int64).reshape(-1, 2).T
        offsets = lengths_to_offsets(np.bincount(term_ids, minlength=num_terms))
        return cls(
            len(miner.sets),
            len(queries),
            offsets,
            targets,
            [np.array(steps[step]).T for step in sorted(steps)],
        )

    @property
    def accumulators(self) -> int:
        return self.shared_sets + self.queries

    @property
    def additions(self) -> int:
        """Number of additions for a document containing every term. Without sharing, this is one per term per query."""
        return len(self.fed) + sum(step.shape[1] for step in self.steps)

    def sums(
        self,
        num_docs: int,
        doc_indices: np.ndarray,
        term_ids: np.ndarray,
        scores: np.ndarray,
    ) -> np.ndarray:
        """Compute the query-by-document score matrix from (document, term, score) postings."""
        totals = np.zeros((self.accumulators, num_docs), np.int64)
        posting_idx, edge_idx = enumerate_lists(
            self.offsets[term_ids + 1] - self.offsets[term_ids]
        )
        flat_indices = (
            self.fed[self.offsets[term_ids][posting_idx] + edge_idx] * num_docs
            + doc_indices[posting_idx]
        )
        np.add.at(totals.ravel(), flat_indices, scores[posting_idx])
        for sources, targets in self.steps:
            totals[targets] += totals[sources]
        return totals[self.shared_sets :]
