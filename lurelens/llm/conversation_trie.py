"""Build a prefix trie of conversations to find shared prefixes and the tokens that prefix sharing would save.

Nodes are identified by grouping on a cumulative hash of the turns, so only hashes are shuffled, never text. Subtree
sums use the Euler tour technique (Tarjan and Vishkin, 1985): each node has an entry arc and an exit arc, each arc's
successor is derived from the node's first child or next sibling, and list ranking computes prefix sums along the tour.
A subtree's sum is the difference between the prefix sums at its two arcs, so no step depends on trie depth,
conversation length or node fan-out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurelens.limits import LIST_REQUESTS
from lurelens.llm.list_ranking import required_partitions, exclusive_prefix_sums
from lurelens.operators.lookup import look_up
from lurelens.operators.ordering import number_rows, running_sums, split_skewed_groups
from lurelens.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_result,
)

_WORD = r"[^\x20\x09-\x0D]+"

# A prefix is keyed by two 60-bit sums (lanes) of its turn hashes, which include the turn position. The root's are 0.
_LANES = ("high", "low")
_PARENT_LANES = tuple(f"parent_{lane}" for lane in _LANES)
_LANE_DIGITS = 15
_LANE_VALUES = 16**_LANE_DIGITS


def _explode_prefixes(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Return one row per conversation prefix, including the empty prefix, with its hash and its parent's hash."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    turn_hash = F.unhex(
        F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    ).substr(1, 16)
    word_count = F.regexp_count(text, F.lit(_WORD)).cast("bigint")
    conv_id = F.col("conv_id").cast("bigint").alias("conv_id")
    turns = turns.select(
        conv_id,
        "turn",
        role.alias("role"),
        turn_hash.alias("content"),
        word_count.alias("words"),
    )
    turns = materialize(turns.filter("conv_id IS NOT NULL")).withColumn("one", F.lit(1))

    numbered = running_sums(
        turns, ["conv_id"], ["turn", "role", "content"], {"depth": "one"}
    )
    numbered = numbered.withColumn(
        "digest", F.expr("sha2(concat(content, binary(string(depth))), 256)")
    )
    lane_hex = {
        lane: F.substring("digest", 1 + i * _LANE_DIGITS, _LANE_DIGITS)
        for i, lane in enumerate(_LANES)
    }
    increments = {
        f"step_{lane}": F.conv(digits, 16, 10).cast("decimal(27)")
        for lane, digits in lane_hex.items()
    }
    hashed_turns = numbered.withColumns(increments).select(
        "conv_id", "depth", "words", *increments
    )
    prefixes = running_sums(
        hashed_turns, ["conv_id"], ["depth"], dict(zip(_LANES, increments))
    ).selectExpr(
        "conv_id",
        "depth",
        "words",
        *(f"bigint({lane} % {_LANE_VALUES}) AS {lane}" for lane in _LANES),
        *(
            f"bigint(({lane} - step_{lane}) % {_LANE_VALUES}) AS parent_{lane}"
            for lane in _LANES
        ),
    )
    ids = turns.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.select(conv_id))
    roots = (
        ids.dropna()
        .distinct()
        .selectExpr(
            "conv_id", *(f"0L AS {name}" for name in ("depth", "words", *_LANES))
        )
    )
    return prefixes.unionByName(roots, allowMissingColumns=True)


def _build_trie_nodes(prefixes: DataFrame) -> DataFrame:
    """Deduplicate prefixes into nodes, each with its parent and child id range. Siblings get consecutive ids."""
    nodes = prefixes.groupBy(*_LANES, *_PARENT_LANES, "depth", "words")
    nodes = nodes.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    nodes = number_rows(nodes, [*_PARENT_LANES, "conv_id"], "node")
    child_ranges = nodes.groupBy(
        *(F.col(f"parent_{lane}").alias(lane) for lane in _LANES)
    )
    child_ranges = child_ranges.agg(
        F.min("node").alias("first_child"), F.max("node").alias("last_child")
    )
    nodes = materialize(nodes.join(child_ranges, list(_LANES), "left"))
    parents = nodes.filter("first_child IS NOT NULL").selectExpr(
        *(f"{lane} AS parent_{lane}" for lane in _LANES),
        "node AS parent",
        "conv_id AS parent_conv_id",
        "last_child AS last_sibling",
    )
    return look_up(nodes, parents, _PARENT_LANES, "left").drop(*_PARENT_LANES)


def _subtree_sums(nodes: DataFrame, num_nodes: int) -> DataFrame:
    """Compute each node's Euler tour entry and exit positions, and its subtree's leaf count and saved tokens.

    Arc ``2 * node`` is the entry arc and carries the node's weights; arc ``2 * node + 1`` is the exit arc.
    """
    arcs_expr = """inline(array(
        struct(
            2 * node AS id, coalesce(2 * first_child, 2 * node + 1) AS next, 1L AS steps,
            bigint(first_child IS NULL) AS leaves, (n_convs - 1) * words AS saved),
        struct(
            2 * node + 1 AS id, if(node < last_sibling, 2 * node + 2, 2 * parent + 1) AS next, 1L AS steps,
            0L AS leaves, 0L AS saved)))"""
    # Nodes with the same minimum conv_id are consecutive in the tour, so range partitioning co-locates them.
    num_partitions = max(
        required_partitions(nodes, 2 * num_nodes),
        nodes.sparkSession.sparkContext.defaultParallelism,
    )
    tour = nodes.repartitionByRange(num_partitions, "conv_id", "depth").selectExpr(
        arcs_expr
    )
    return (
        exclusive_prefix_sums(tour, ["steps", "leaves", "saved"])
        .groupBy(F.expr("id div 2 AS node"))
        .agg(
            F.min("steps").alias("entered"),
            F.max("steps").alias("exited"),
            (F.max("leaves") - F.min("leaves")).alias("n_leaves"),
            (F.max("saved") - F.min("saved")).alias("saved_tokens"),
        )
    )


def _stream_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Incrementally hash each node's id list. Slices must arrive in order."""
    hashers = {}
    for batch in batches:
        for node, ids in zip(batch["node"].to_pylist(), batch["ids"]):
            if node in hashers:
                hashers[node].update(b",")
            hashers.setdefault(node, hashlib.sha256()).update(ids.as_buffer())
    if hashers:
        yield pa.record_batch(
            {
                "node": list(hashers),
                "ends_sha256": [h.hexdigest() for h in hashers.values()],
            }
        )


@dataclass(frozen=True)
class ConversationTrie:
    """Prefix trie in which each node is a distinct turn prefix, whose members are the conversations starting with it.

    ``nodes`` has one row per node: its id ``node``, its ``parent`` id, its ``depth``, its minimum member ``conv_id``,
    the same for its parent (``parent_conv_id``), and the counts ``n_convs`` and ``n_children``. Two columns aggregate
    over the subtree, including the node itself: ``n_leaves`` counts leaf nodes, and ``saved_tokens`` counts the words
    saved by processing each turn once for all its members. A node is a descendant of another if and only if its
    ``entered`` position lies strictly between the other's ``entered`` and ``exited``.

    ``ends`` maps each ``conv_id`` to its terminal ``node``. Exact duplicates share the same terminal node.
    """

    nodes: DataFrame
    ends: DataFrame

    @classmethod
    def build(
        cls, turns: DataFrame, conversations: DataFrame | None = None
    ) -> ConversationTrie:
        """Build the trie from rows with ``conv_id``, ``turn``, ``role`` and ``text``. Other columns are ignored.

        Turns are compared by role and text, treating null as empty. Null ``turn`` values sort first. Rows with the same
        ``turn``, including duplicates, are separate turns, ordered by role and then by text hash. Rows with a null
        ``conv_id`` are dropped. ``conversations`` can supply additional ids; those with no turns end at the root.
        If there are no conversations, the trie is empty and has no root.
        """
        spark = turns.sparkSession
        prefixes = materialize_result(
            spark, lambda: _explode_prefixes(turns, conversations)
        )
        linked_nodes, num_nodes = materialize_with_count(_build_trie_nodes(prefixes))
        nodes = linked_nodes.join(
            _subtree_sums(linked_nodes, num_nodes), "node"
        ).selectExpr(
            *("node", "parent", "conv_id", "depth", "parent_conv_id", "n_convs"),
            "coalesce(last_child - first_child + 1, 0) AS n_children",
            *("n_leaves", "saved_tokens", "entered", "exited"),
        )
        end_hashes = prefixes.groupBy("conv_id").agg(
            *(F.max_by(lane, "depth").alias(lane) for lane in _LANES)
        )
        return cls(
            nodes,
            look_up(end_hashes, linked_nodes.select(*_LANES, "node"), _LANES).select(
                "conv_id", "node"
            ),
        )

    def with_end_digests(self) -> DataFrame:
        """Return ``nodes`` with ``ends_sha256``, the hash of the sorted, comma-separated ids ending at each node.

        SHA-256 cannot be parallelized, so long id lists are built in slices by many tasks and streamed through one.
        """
        ids_csv = F.expr(
            "array_join(CAST(sort_array(collect_list(conv_id)) AS array<string>), ',')"
        )
        unskewed, skewed = split_skewed_groups(
            materialize(self.ends), ["node"], ["conv_id"], LIST_REQUESTS
        )
        digests = unskewed.groupBy("node").agg(
            F.sha2(ids_csv, 256).alias("ends_sha256")
        )
        if skewed is not None:
            slices = skewed.groupBy("node", "slice").agg(ids_csv.alias("ids"))
            slices = slices.repartition("node").sortWithinPartitions("node", "slice")
            digests = digests.union(
                slices.mapInArrow(_stream_digests, "node bigint, ends_sha256 string")
            )
        return self.nodes.join(digests, "node", "left").fillna(
            {"ends_sha256": hashlib.sha256().hexdigest()}
        )
