"""Tests for the conversation trie and list ranking. All chat turns are synthetic."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

from lurelens.limits import SLICE_ROWS
from lurelens.llm.conversation_trie import ConversationTrie
from lurelens.llm.list_ranking import exclusive_prefix_sums
from lurelens.sources.tables import create_local_df
from tests.failures import losing_shuffle_output
from tests.llm.support import CONFLICTING_COLUMNS, sort_rows, words_of
from tests.support import collect_sorted_tuples

COLUMNS = "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens ends_sha256".split()
LINK_SCHEMA = "id bigint, next bigint, weight bigint"


def make_turns_df(spark, rows):
    df = create_local_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return df.withColumns(
        {
            name: F.lit("own")
            for name in {*CONFLICTING_COLUMNS, "node", "depth", "words", "one"}
            - {"turn"}
        }
    )


def build_reference_trie(conversations: dict[int, list[tuple]]) -> list[tuple]:
    """Return the expected trie nodes by enumerating all prefixes and aggregating subtrees bottom-up."""
    conv_ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            conv_ids_by_prefix[
                tuple((role or "", text or "") for role, text in turns[:depth])
            ].append(conv_id)
    child_counts = defaultdict(int)
    leaf_counts = defaultdict(int)
    saved_tokens = defaultdict(int)
    rows = []
    for prefix in sorted(conv_ids_by_prefix, key=len, reverse=True):
        conv_ids, parent = conv_ids_by_prefix[prefix], prefix[:-1] if prefix else None
        leaf_counts[prefix] = leaf_counts[prefix] or 1
        saved_tokens[prefix] += (
            (len(conv_ids) - 1) * len(words_of(prefix[-1][1])) if prefix else 0
        )
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(prefix)
        )
        stats = (
            len(conv_ids),
            child_counts[prefix],
            leaf_counts[prefix],
            saved_tokens[prefix],
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
        )
        rows.append(
            (
                conv_ids[0],
                len(prefix),
                conv_ids_by_prefix[parent][0] if prefix else None,
                *stats,
            )
        )
        child_counts[parent] += 1
        leaf_counts[parent] += leaf_counts[prefix]
        saved_tokens[parent] += saved_tokens[prefix]
    return sort_rows(rows)


def build_trie(spark, conversations: dict[int, list[tuple]]) -> ConversationTrie:
    rows = [
        (conv_id, 3 * index or None, *turn)
        for conv_id, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]
    Random(0).shuffle(rows)
    ids_df = create_local_df(
        spark, [(conv_id,) for conv_id in [*conversations, None]], "conv_id bigint"
    )
    return ConversationTrie.build(
        make_turns_df(spark, [*rows, (None, 0, "user", "in no conversation")]), ids_df
    )


def generate_conversations(count: int) -> dict[int, list[tuple]]:
    rng = Random(1)
    turns = [
        ("user", "hi you"),
        ("bot", "hi you"),
        ("user", "a\tb\nc d"),
        (None, None),
        ("", ""),
        ("userhi", " you"),
    ]
    return {
        7 * index - 20: rng.choices(turns, k=rng.randint(0, 4))
        for index in range(count)
    }


def test_nodes_match_reference_trie(any_session):
    any_session.conf.set(
        SLICE_ROWS.setting, max(SLICE_ROWS.of(any_session.range(0)), 90)
    )
    conversations = generate_conversations(40)
    conversations |= {
        1000 + index: [("user", "one question"), ("bot", "the same answer")]
        for index in range(95)
    }
    conversations |= {
        5000: [("user", "again")] * 100,
        5001: [("user", "again")] * 60 + [("user", "word " * 60_000)],
    }
    result_df = (
        build_trie(any_session, conversations).with_end_digests().select(*COLUMNS)
    )
    assert sort_rows(result_df.collect()) == build_reference_trie(conversations)


def test_euler_tour_and_terminal_nodes_are_correct_after_shuffle_output_loss(spark):
    conversations = generate_conversations(30) | {
        900: [("user", "x"), ("bot", "y")],
        901: [("user", "x"), ("bot", "y")],
    }
    with losing_shuffle_output(spark):
        trie = build_trie(spark, conversations)
        nodes = {row.node: row for row in trie.nodes.collect()}
        terminal_nodes = dict(trie.ends.collect())
    assert sorted(
        position for row in nodes.values() for position in (row.entered, row.exited)
    ) == list(range(2 * len(nodes)))
    for row in (row for row in nodes.values() if row.depth):
        assert (
            nodes[row.parent].entered
            < row.entered
            < row.exited
            < nodes[row.parent].exited
        )
    assert [nodes[terminal_nodes[conv_id]].depth for conv_id in conversations] == list(
        map(len, conversations.values())
    )
    assert terminal_nodes[900] == terminal_nodes[901]


def test_tied_and_duplicate_turns_are_ordered_deterministically(spark):
    turns = [(0, "user", "a"), (0, "user", "b"), (0, "user", "b"), (0, "bot", "c")]
    rows = [(1, *turn) for turn in turns] + [(2, *turn) for turn in reversed(turns)]
    nodes_df = ConversationTrie.build(make_turns_df(spark, rows)).nodes
    assert collect_sorted_tuples(nodes_df, "depth", "n_convs", "saved_tokens") == [
        (0, 2, 4),
        (1, 2, 4),
        (2, 2, 3),
        (3, 2, 2),
        (4, 2, 1),
    ]


@pytest.mark.parametrize("conversations", [{}, {3: [], 10: []}])
def test_trie_without_turns_has_at_most_a_root_node(spark, conversations):
    result_df = build_trie(spark, conversations).with_end_digests().select(*COLUMNS)
    assert sort_rows(result_df.collect()) == build_reference_trie(conversations)


def test_prefix_sums_handle_linked_lists_spanning_partitions(tight):
    rng, rows, expected = Random(2), [], []
    tight.conf.set(SLICE_ROWS.setting, 400)
    ids = rng.sample(range(-(10**15), 10**15), 1499) + [0]
    rng.shuffle(ids)
    for node_ids in (ids[:1], ids[1:1200], ids[1200:]):
        weights = [rng.randint(-5, 10**12) for _ in node_ids]
        rows += zip(node_ids, [*node_ids[1:], None], weights)
        expected += zip(node_ids, accumulate(weights, initial=0))
    assert collect_sorted_tuples(
        exclusive_prefix_sums(
            create_local_df(tight, rows, LINK_SCHEMA).repartition(5, "id"), ["weight"]
        )
    ) == sorted(expected)


def test_prefix_sums_raise_on_cycle(spark):
    with pytest.raises(Exception, match="cycle"):
        exclusive_prefix_sums(
            create_local_df(spark, [(1, 2, 0), (2, 3, 0), (3, 1, 0)], LINK_SCHEMA),
            ["weight"],
        )
