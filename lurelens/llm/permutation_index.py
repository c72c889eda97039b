"""Approximate Euclidean nearest neighbour search with a permutation index (Amato and Savino, 2008).

Each vector is represented by its nearest pivots in order of distance; nearby vectors have similar permutations. The
permutation, without the vector, is stored in the inverted files of its first few pivots, and the files are partitioned
by pivot. A query probes only the files of its nearest pivots, each of which ranks its postings by Spearman's footrule.
The top candidates are then reranked by exact distance, and the search depth grows while the results keep improving.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from lurelens.functions.vectors import hash_to_uniform
from lurelens.limits import Limit
from lurelens.llm.batches import to_struct_array
from lurelens.llm.exchange import pack_array, short_lived_shuffles, unpack_array
from lurelens.operators.lookup import look_up, salted_join
from lurelens.operators.relational import top_n_per_group
from lurelens.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    materialize_result,
)
from lurelens.sources.tables import empty_table

# Target limit on the postings, and on the queries, in one cogroup. Larger inverted files are split into several groups.
SHARD_VECTORS = Limit("spark.lurelens.shardVectors", 8192)

_MAX_PIVOTS = 1 << 16
_ROW_BATCH_SIZE = 256
_ROWS_PER_TASK = 1 << 18
_SAMPLED_NEIGHBOURS = 10

# Initial candidates per requested neighbour from each file, and the shortlist size as a multiple of the per-file depth.
_INITIAL_CANDIDATES = 4
_MAX_LISTED_CANDIDATES = 16

_HITS_SCHEMA = "query_id bigint, vec_id bigint, distance double"
_HITS_ARROW_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "distance": pa.float64()}
)
_CANDIDATE_COLUMNS = ("query_id", "vec_id", "footrule", "place")
_DISTANCE_EXPR = "sqrt(aggregate(zip_with(query, vector, (x, y) -> (x - y) * (x - y)), 0D, (total, own) -> total + own))"


@dataclass(frozen=True)
class IndexConfig:
    """Index settings. Each row stores its ``length`` nearest ``pivots`` and is indexed under the first ``postings``.

    The pivot count defaults to eight times the square root of the row count, with a minimum of 1,024. Queries probe
    enough inverted files to cover a fraction ``coverage`` of the true neighbours of ``sample`` random vectors.
    """

    pivots: int | None = None
    length: int = 256
    postings: int = 4
    sample: int = 256
    coverage: float = 0.99
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0
            < self.postings
            <= self.length
            <= (self.pivots or _MAX_PIVOTS)
            <= _MAX_PIVOTS
        ):
            raise ValueError(
                "postings, length and pivots must ascend from 1 to at most 65,536"
            )
        if self.sample < 1 or not 0 < self.coverage <= 1:
            raise ValueError(
                "the sample must be positive, and the coverage above 0 and at most 1"
            )

    def pivots_for(self, num_rows: int) -> int:
        return self.pivots or min(max(8 * isqrt(num_rows), 1024), _MAX_PIVOTS)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(embedding AS array<double>) AS vector"
    )
    return rows.filter(
        "vec_id IS NOT NULL AND forall(vector, x -> abs(x) < double('infinity')) AND exists(vector, x -> x != 0)"
    )


def _matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    combined = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return combined.flatten().to_numpy().reshape(len(vectors), width)


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of each vector's ``count`` nearest pivots, nearest first."""
    centroid = pivots.mean(axis=0)
    pivots, permutations = pivots - centroid, []
    squared_norms = (pivots**2).sum(axis=1)
    for batch in np.array_split(
        vectors - centroid, len(vectors) * len(pivots) // (1 << 20) + 1
    ):
        distance_scores = squared_norms - 2 * batch @ pivots.T
        nearest = np.argpartition(distance_scores, count - 1, axis=1)[:, :count]
        order = np.argsort(np.take_along_axis(distance_scores, nearest, axis=1), axis=1)
        permutations.append(
            np.take_along_axis(nearest, order, axis=1).astype(np.uint16)
        )
    return np.concatenate(permutations)


def footrule_distances(
    rows: np.ndarray, queries: np.ndarray, pivots: int
) -> np.ndarray:
    """Compute Spearman's footrule for each row-query pair. A pivot missing from a permutation ranks just past its end."""
    length = rows.shape[1]
    rank_weights = np.zeros((pivots, len(queries)), np.min_scalar_type(length))
    rank_weights[queries, np.arange(len(queries))[:, None]] = np.arange(length, 0, -1)
    overlap = np.zeros(
        (len(rows), len(queries)), np.min_scalar_type(length * (length + 1) + 1)
    )
    for position, pivot_ids in enumerate(rows.T):
        overlap += np.minimum(rank_weights.take(pivot_ids, axis=0), length - position)
    return length * (length + 1) - 2 * overlap


def _sample_vectors(
    rows: DataFrame, width: int, num_rows: int, count: int, seed: int
) -> np.ndarray:
    """Sample up to ``count`` distinct vectors, downsampling first to shuffle only a small multiple of that number."""
    sampled = rows.filter(
        hash_to_uniform(F.struct("vec_id", "vector"), seed) <= 2 * count / num_rows
    )
    distinct = (rows if sampled.isEmpty() else sampled).select("vector").distinct()
    return _matrix(
        distinct.orderBy(F.xxhash64("vector")).limit(count).toArrow()["vector"], width
    )


def _with_permutations(
    rows: DataFrame, pivots: np.ndarray, length: int, files: int
) -> DataFrame:
    """Add each vector's ``length`` nearest pivots as a packed ``permutation``, and its leading pivots as ``files``."""
    broadcast_pivots = rows.sparkSession.sparkContext.broadcast(pivots)

    @F.arrow_udf("permutation binary, files array<int>")
    def compute_permutations(vectors: pa.Array) -> pa.Array:
        nearest = nearest_pivots(
            _matrix(vectors, broadcast_pivots.value.shape[1]),
            broadcast_pivots.value,
            length,
        )
        row_offsets = np.arange(len(vectors) + 1, dtype=np.int32)
        file_ids = pa.ListArray.from_arrays(
            row_offsets * files, nearest[:, :files].ravel().astype(np.int32)
        )
        return to_struct_array(
            permutation=pack_array(nearest, row_offsets * length), files=file_ids
        )

    return rows.withColumn("listed", compute_permutations("vector")).select(
        *rows.columns, "listed.*"
    )


def _estimate_num_probes(
    entries: DataFrame, pivots: np.ndarray, sample: np.ndarray, coverage: float
) -> int:
    """Estimate, in one full scan, how many files to probe to reach ``coverage`` of the sample's true neighbours."""
    broadcast_ranks = entries.sparkSession.sparkContext.broadcast(
        np.argsort(nearest_pivots(sample, pivots, len(pivots)), axis=1).astype(
            np.uint16
        )
    )
    centroid = sample.mean(axis=0)
    queries = sample - centroid

    def find_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            vectors = _matrix(batch["vector"], len(centroid)) - centroid
            squared_norms = (queries**2).sum(axis=1)[:, None] + (vectors**2).sum(axis=1)
            squared_dists = squared_norms - 2 * queries @ vectors.T
            squared_dists[squared_dists <= 1e-12 * squared_norms] = (
                np.inf
            )  # Skip duplicates, which are always found.
            nearest = np.argpartition(
                squared_dists, min(_SAMPLED_NEIGHBOURS, len(batch)) - 1
            )[:, :_SAMPLED_NEIGHBOURS]
            query_idx = np.arange(len(queries)).repeat(nearest.shape[1])
            row_idx = nearest.ravel()
            file_rank = (
                broadcast_ranks.value[
                    query_idx[:, None], _matrix(batch["files"], -1)[row_idx]
                ]
                .min(axis=1)
                .astype(np.int64)
            )
            yield pa.record_batch(
                {
                    "probe": query_idx,
                    "square": squared_dists[query_idx, row_idx],
                    "turn": file_rank,
                }
            )

    hits = entries.select("vector", "files").mapInArrow(
        find_neighbours, "probe bigint, square double, turn bigint"
    )
    hits = top_n_per_group(
        hits.filter("square < double('infinity')"),
        ["probe"],
        ["square"],
        _SAMPLED_NEIGHBOURS,
        "rank",
    )
    cutoff_rank = hits.agg(F.ceil(F.percentile("turn", coverage))).first()[0]
    broadcast_ranks.unpersist()
    return len(pivots) if cutoff_rank is None else cutoff_rank + 1


def _cap_duplicate_vectors(entries: DataFrame, k: int) -> DataFrame:
    """Keep the k + 1 smallest ids per distinct vector. Further duplicates add cost but cannot reach any top k."""
    smallest_ids = top_n_per_group(
        entries.select("digest", "vec_id").distinct(),
        ["digest"],
        ["vec_id"],
        k + 1,
        "place",
    )
    cutoffs = smallest_ids.filter(f"place = {k + 1}").selectExpr(
        "digest", "vec_id AS last_id"
    )
    return look_up(entries, cutoffs, "digest", "left").filter(
        "last_id IS NULL OR vec_id <= last_id"
    )


def _by_file(
    visits: DataFrame, postings: DataFrame, kernel: Callable[..., pa.Table], schema: str
) -> DataFrame:
    """Cogroup queries and postings by ``file`` and apply ``kernel``, salting both sides to bound the group size.

    Postings of unprobed files are not shuffled. The broadcast table of split counts has at most one row per pivot.
    """

    def count_splits(rows: DataFrame, count: str, splits_col: str) -> DataFrame:
        file_counts = rows.groupBy("file").agg(F.count("*").alias(count))
        return file_counts.withColumn(
            splits_col, F.ceil(F.col(count) / SHARD_VECTORS.of(rows))
        )

    splits = count_splits(visits, "visitors", "blocks").join(
        count_splits(postings, "posted", "parts"), "file"
    )
    splits, shuffle_rows = materialize_with_metrics(
        splits, F.expr("sum(visitors * parts + posted * blocks)")
    )
    num_partitions = max(
        visits.sparkSession.sparkContext.defaultParallelism,
        (shuffle_rows or 0) // _ROWS_PER_TASK,
    )

    def salt_and_group(rows: DataFrame, salt_col: str, replica_col: str) -> GroupedData:
        salt = F.pmod(F.xxhash64(*rows.columns), F.col(salt_col))
        replica = F.expr(f"explode(sequence(0L, {replica_col} - 1))")
        salted = rows.join(F.broadcast(splits), "file").select(
            *rows.columns, salt.alias(salt_col), replica.alias(replica_col)
        )
        return salted.repartition(num_partitions, "file", "blocks", "parts").groupBy(
            "file", "blocks", "parts"
        )

    cogrouped = salt_and_group(visits, "blocks", "parts").cogroup(
        salt_and_group(postings, "parts", "blocks")
    )
    return cogrouped.applyInArrow(
        lambda visitors, file_postings: kernel(
            visitors, file_postings.sort_by("vec_id")
        ),
        schema,
    )


def _brute_force_search(
    queries: pa.Table, rows: pa.Table, width: int, k: int
) -> pa.Table:
    ids = rows["vec_id"].to_numpy()
    vectors = _matrix(rows["vector"], width)
    hits = []
    for query_id, query in zip(
        queries["query_id"].to_pylist(), _matrix(queries["query"], width)
    ):
        distances = np.sqrt(((vectors - query) ** 2).sum(axis=1))
        ranking = np.argsort(distances, kind="stable")
        for row_idx in ranking[ids[ranking] != query_id][:k]:
            hits.append(
                {
                    "query_id": query_id,
                    "vec_id": ids[row_idx],
                    "distance": distances[row_idx],
                }
            )
    return pa.Table.from_pylist(hits, _HITS_ARROW_SCHEMA)


@dataclass(frozen=True)
class InvertedFiles:
    """One inverted file per pivot. Each row is indexed in ``postings`` files, and each query probes ``visits`` files."""

    pivots: int
    length: int
    postings: int
    visits: int

    @property
    def query_length(self) -> int:
        return max(self.length, self.visits)

    def offers(
        self, visitors: pa.Table, file_postings: pa.Table, depth: int
    ) -> pa.Table:
        """Return one file's top ``depth`` candidates by footrule distance for each query that probes it.

        To avoid duplicates, a row in several probed files is returned only from the one whose pivot is nearest to it.
        """
        ids = file_postings["vec_id"].to_numpy()
        query_ids = visitors["query_id"].to_numpy()
        rows = unpack_array(file_postings["permutation"], np.uint16).reshape(
            -1, self.length
        )
        queries = unpack_array(visitors["permutation"], np.uint16).reshape(
            -1, self.query_length
        )
        files = rows[:, : self.postings]
        candidates = [np.zeros((len(_CANDIDATE_COLUMNS), 0), np.int64)]
        is_nearer = (
            np.cumsum(files == file_postings["file"].to_numpy()[:, None], axis=1) == 0
        )
        for start in range(0, len(queries), _ROW_BATCH_SIZE):
            batch = queries[start : start + _ROW_BATCH_SIZE]
            batch_ids = query_ids[start : start + _ROW_BATCH_SIZE]
            is_probed = np.zeros((self.pivots, len(batch)), bool)
            is_probed[batch[:, : self.visits], np.arange(len(batch))[:, None]] = True
            is_excluded = (is_probed[files] & is_nearer[:, :, None]).any(axis=1) | (
                ids[:, None] == batch_ids
            )
            distances = footrule_distances(rows, batch[:, : self.length], self.pivots)
            distances[is_excluded] = np.iinfo(distances.dtype).max
            ranking = np.argsort(distances, axis=0, kind="stable")[:depth]
            rank, query_idx = np.nonzero(
                ~np.take_along_axis(is_excluded, ranking, axis=0)
            )
            row_idx = ranking[rank, query_idx]
            candidates.append(
                np.stack(
                    [
                        batch_ids[query_idx],
                        ids[row_idx],
                        distances[row_idx, query_idx],
                        rank + 1,
                    ]
                )
            )
        return pa.table(dict(zip(_CANDIDATE_COLUMNS, np.hstack(candidates))))


@dataclass(frozen=True)
class _VectorSpaceIndex:
    """An index over vectors of the same dimension."""

    pivots: np.ndarray
    files: InvertedFiles
    entries: DataFrame

    @classmethod
    def build(
        cls, rows: DataFrame, width: int, num_rows: int, config: IndexConfig
    ) -> _VectorSpaceIndex:
        rows = rows.filter(F.size("vector") == width)
        num_pivots = config.pivots_for(num_rows)
        sample = _sample_vectors(
            rows, width, num_rows, num_pivots + config.sample, config.seed
        )
        # Calibrate on held-out vectors: pivots have their own files and would make the estimate too optimistic.
        holdout_size = min(config.sample, (len(sample) + 1) // 2)
        pivots = sample[: max(len(sample) - holdout_size, 1)][:num_pivots]
        length = min(config.length, len(pivots))
        postings = min(config.postings, len(pivots))
        digest = F.struct(
            F.xxhash64("vector").alias("high"),
            F.xxhash64(F.lit(1), "vector").alias("low"),
        )
        entries = materialize(
            _with_permutations(rows, pivots, length, postings).withColumn(
                "digest", digest
            )
        )
        num_probes = _estimate_num_probes(
            entries, pivots, sample[-holdout_size:], config.coverage
        )
        return cls(
            pivots,
            InvertedFiles(len(pivots), length, postings, max(num_probes, postings)),
            entries,
        )

    def hits(self, queries: DataFrame, k: int, exhaustive: bool) -> DataFrame:
        """Return at least the top k hits per query of this dimension, using exact search if its files yield fewer."""
        queries = queries.filter(F.size("vector") == self.pivots.shape[1])
        entries = _cap_duplicate_vectors(self.entries, k)
        query_df = _with_permutations(
            queries, self.pivots, self.files.query_length, self.files.visits
        )
        query_df = query_df.withColumnsRenamed(
            {"vec_id": "query_id", "vector": "query"}
        )
        if exhaustive:
            return self._exact_hits(
                materialize(query_df.select("query_id", "query")), entries, k
            )
        query_df = materialize(query_df)
        hits = reduce(DataFrame.union, self._settled_hits(query_df, entries, k))
        complete_ids = hits.filter(f"rank = {k}").select("query_id")
        incomplete, num_incomplete = materialize_with_count(
            query_df.join(complete_ids, "query_id", "left_anti")
        )
        hits = hits.select("query_id", "vec_id", "distance")
        return (
            hits.join(complete_ids, "query_id").union(
                self._exact_hits(incomplete, entries, k)
            )
            if num_incomplete
            else hits
        )

    def _exact_hits(self, query_df: DataFrame, entries: DataFrame, k: int) -> DataFrame:
        single_file = F.lit(0).alias("file")
        kernel = partial(_brute_force_search, width=self.pivots.shape[1], k=k)
        probes = query_df.select(single_file, "query_id", "query")
        postings = entries.select(single_file, "vec_id", "vector")
        return _by_file(probes, postings, kernel, _HITS_SCHEMA)

    def _settled_hits(
        self, query_df: DataFrame, entries: DataFrame, k: int
    ) -> Iterator[DataFrame]:
        """Yield converged hits. Each shortlist grows, uncapped, until its second half adds at most 10% of the top k."""
        depth, pending = _INITIAL_CANDIDATES * k, True
        while pending:
            top_hits = materialize_result(
                query_df.sparkSession,
                partial(self._reranked, query_df, entries, k, depth),
            )
            unconverged = (
                top_hits.filter("is_deep")
                .groupBy("query_id")
                .count()
                .filter(f"count > {k // 10}")
            )
            yield top_hits.join(unconverged, "query_id", "left_anti")
            query_df, pending = materialize_with_count(
                query_df.join(unconverged, "query_id", "left_semi")
            )
            depth *= 8

    def _reranked(
        self, query_df: DataFrame, entries: DataFrame, k: int, depth: int
    ) -> DataFrame:
        """Return each query's top k candidates by exact distance. ``is_deep`` flags those from a ranking's second half."""
        file = F.explode("files").alias("file")
        probes = query_df.select(file, "query_id", "permutation")
        postings = entries.select(file, "vec_id", "permutation")
        schema = ", ".join(f"{name} bigint" for name in _CANDIDATE_COLUMNS)
        shortlist_size = _MAX_LISTED_CANDIDATES * depth
        candidates = _by_file(
            probes, postings, partial(self.files.offers, depth=depth), schema
        )
        shortlist = top_n_per_group(
            candidates, ["query_id"], ["footrule", "vec_id"], shortlist_size, "overall"
        )
        is_deep = F.expr(
            f"min(2 * place > {depth} OR 2 * overall > {shortlist_size}) AS is_deep"
        )
        with short_lived_shuffles(query_df.sparkSession):
            shortlist = materialize(
                shortlist.groupBy("query_id", "vec_id").agg(is_deep)
            )
        with_vectors = salted_join(
            shortlist,
            entries.select("vec_id", "vector"),
            ["vec_id"],
            spread_by=["query_id"],
        )
        pairs = with_vectors.join(query_df.select("query_id", "query"), "query_id")
        scored = pairs.selectExpr(
            "query_id", "vec_id", f"{_DISTANCE_EXPR} AS distance", "is_deep"
        )
        return top_n_per_group(scored, ["query_id"], ["distance", "vec_id"], k, "rank")


@dataclass(frozen=True)
class PermutationIndex:
    """An index over rows of ``vec_id`` and ``embedding``; other columns are ignored.

    Rows and queries are dropped if their id is null, or if their vector is null, all zeros, or contains a null or
    non-finite value. All other rows are indexed, including duplicates. Distances require equal dimensions, so each
    vector dimension has its own pivots. A search returns no rows if the index or the query set is empty.
    """

    spaces: list[_VectorSpaceIndex]

    @classmethod
    def build(
        cls, vectors: DataFrame, config: IndexConfig = IndexConfig()
    ) -> PermutationIndex:
        """Build the index by sampling distinct vectors as pivots and storing each row's nearest pivots."""
        rows = _filter_valid_vectors(vectors)
        counts_by_width = rows.groupBy(F.size("vector")).count().collect()
        return cls(
            [
                _VectorSpaceIndex.build(rows, width, num_rows, config)
                for width, num_rows in counts_by_width
            ]
        )

    def search(
        self, queries: DataFrame, k: int = 10, exhaustive: bool = False
    ) -> DataFrame:
        """Return the nearest neighbours found as ``query_id``, 1-based ``rank``, ``vec_id`` and exact ``distance``.

        Ties go to the smaller id, and rows with the query's own id are excluded. Queries are deduplicated, and
        different vectors with the same id share one ranking. Set ``exhaustive`` for an exact brute-force search.
        """
        if k < 1:
            raise ValueError("at least one neighbour must be wanted")
        query_df = _filter_valid_vectors(queries).distinct()
        empty_hits = empty_table(queries.sparkSession, _HITS_SCHEMA)
        hits = reduce(
            DataFrame.union,
            (space.hits(query_df, k, exhaustive) for space in self.spaces),
            empty_hits,
        )
        top_hits = top_n_per_group(
            hits, ["query_id"], ["distance", "vec_id"], k, "rank"
        )
        return top_hits.select("query_id", "rank", "vec_id", "distance")

    def recall(self, queries: DataFrame, k: int = 10) -> float:
        """Compute recall@k of ``search`` for these queries, or 1 if they have no true neighbours."""
        exact, num_exact = materialize_with_count(
            self.search(queries, k, exhaustive=True).select("query_id", "vec_id")
        )
        return (
            exact.intersectAll(self.search(queries, k).select(*exact.columns)).count()
            / num_exact
            if num_exact
            else 1.0
        )
