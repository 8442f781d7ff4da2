"""Test the conversation trie against a reference implementation. All chat turns are synthetic."""

import random

import pytest
from pyspark.sql.functions import lit, size, split

from shelfscout.llm.prefix_trie import (
    build_prefix_trie,
    drop_prefix_conversations,
    with_ending_digests,
    with_turns,
)
from tests.llm.plain_trie import COLUMNS, build_reference_nodes
from tests.llm.samples import CONFLICTING_COLUMNS, to_multiset

TURNS = [
    ("user", "hi"),
    ("user", "héllo 😀"),
    ("bot", "hi"),
    ("", ""),
    ("a:", "b"),
    ("a", ":b"),
]


def _make_turns_df(spark, rows):
    turns_df = spark.createDataFrame(
        rows, "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
    )
    extra_columns = (*CONFLICTING_COLUMNS, "digest", "tokens", "depth", "position")
    return turns_df.select("*", *(lit(name).alias(name) for name in extra_columns))


def _build_trie(spark, conversations, **options):
    rows = [
        (conv_id, 10 * turn_index, *turn)
        for conv_id, turns in conversations.items()
        for turn_index, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    conv_ids_df = spark.createDataFrame(
        [(conv_id,) for conv_id in conversations], "conv_id BIGINT"
    )
    return build_prefix_trie(_make_turns_df(spark, rows), conv_ids_df, **options)


def _collect_nodes(trie):
    return to_multiset(with_ending_digests(trie).select(*COLUMNS))


def _make_branching_conversations(count):
    """Generate conversations that branch from, truncate or duplicate an earlier one."""
    rng, conversations = random.Random(1), [[]]
    for _ in range(count):
        parent = rng.choice(conversations)
        prefix = parent[: rng.randint(len(parent) // 2, 12)]
        conversations.append(prefix + rng.choices(TURNS, k=rng.randint(0, 3)))
    return dict(zip(rng.sample(range(-50, 2000), len(conversations)), conversations))


@pytest.mark.parametrize("block_turns", [1, 4, 50])
def test_nodes_are_independent_of_block_size(spark, scattered, block_turns):
    conversations = _make_branching_conversations(150)
    trie = _build_trie(spark, conversations, block_turns=block_turns)
    assert _collect_nodes(trie) == to_multiset(build_reference_nodes(conversations))


def test_handles_skew_from_long_and_heavily_duplicated_conversations(spark, scattered):
    long_conversation = random.Random(2).choices(TURNS, k=600)
    conversations = {
        5: long_conversation,
        3: long_conversation[:401] + TURNS,
        4: long_conversation[:77],
    }
    conversations |= {conv_id: TURNS[:2] for conv_id in range(8, 208)}
    assert _collect_nodes(_build_trie(spark, conversations)) == to_multiset(
        build_reference_nodes(conversations)
    )


def test_reordered_turns_form_distinct_prefixes(spark):
    conversations = {
        1: TURNS[:4] * 2,
        2: TURNS[3::-1] + TURNS[:4],
        3: [TURNS[4]],
        4: [TURNS[5]],
    }
    assert _collect_nodes(_build_trie(spark, conversations)) == to_multiset(
        build_reference_nodes(conversations)
    )


def test_handles_nulls_ties_duplicate_rows_and_long_texts(spark):
    long_text = "x" * 300_000
    rows = [
        *[
            (1, 0, "user", long_text),
            (1, None, None, None),
            (2, 1, "", ""),
            (2, 2, "user", long_text),
        ],
        *[(3, 1, "", None), (3, 2, "user", long_text[:-1] + "y")],
        *[
            (4, 1, "user", "a"),
            (4, 1, "user", "b"),
            (5, 7, "user", "b"),
            (5, 7, "user", "a"),
        ],
        *[(6, 1, "bot", "again")] * 2,
        (None, 0, "user", "nobody's"),
    ]
    expected = {
        **dict.fromkeys([1, 2], [("", ""), ("user", long_text)]),
        3: [("", ""), ("user", long_text[:-1] + "y")],
        **dict.fromkeys([4, 5], [("user", "a"), ("user", "b")]),
        6: [("bot", "again")] * 2,
    }
    assert _collect_nodes(
        build_prefix_trie(_make_turns_df(spark, rows))
    ) == to_multiset(build_reference_nodes(expected))


def test_endings_report_reused_tokens_per_conversation(spark):
    prefix = [("system", "be brief now"), ("user", "one two")]
    conversations = {1: prefix, 2: [*prefix, ("bot", "yes")], 3: prefix[:1], 4: []}
    trie = _build_trie(spark, conversations, tokens=size(split("text", " ")))
    assert to_multiset(trie.endings) == to_multiset(
        [(1, 1, 2, 0), (2, 2, 3, 5), (3, 1, 1, 3), (4, 1, 0, 0)]
    )
    assert trie.nodes.filter("depth = 0").first().saved_tokens == 8


def test_reconstructs_conversations_and_drops_redundant_prefixes(spark):
    conversations = {
        conv_id: turns
        for conv_id, turns in _make_branching_conversations(80).items()
        if turns
    }
    conversations |= {5000: [("", "")] * 2, 5001: [("user", "x" * 300_000)]}
    rows = [
        (conv_id, None if conv_id == 5000 else turn_index, role or None, text or None)
        for conv_id, turns in conversations.items()
        for turn_index, (role, text) in enumerate(turns)
    ]
    turns_df = _make_turns_df(spark, [*rows, (None, 0, "user", "nobody's")])
    trie = build_prefix_trie(turns_df)

    nodes = {
        (row.conv_id, row.depth): row for row in with_turns(trie, turns_df).collect()
    }

    def reconstruct_turns(node):
        if node.depth == 0:
            return []
        return [
            *reconstruct_turns(nodes[node.parent_conv_id, node.depth - 1]),
            (node.role, node.text),
        ]

    endings = trie.endings.collect()
    assert {
        row.conv_id: reconstruct_turns(nodes[row.node_conv_id, row.depth])
        for row in endings
    } == conversations
    assert len(nodes) == len(build_reference_nodes(conversations)) < len(rows)

    def is_prefix_or_duplicate(conv_id, turns):
        return any(
            other_turns[: len(turns)] == turns
            and (len(other_turns) > len(turns) or other_id < conv_id)
            for other_id, other_turns in conversations.items()
        )

    deduplicated_df = drop_prefix_conversations(trie, turns_df)
    expected = [
        row for row in rows if not is_prefix_or_duplicate(row[0], conversations[row[0]])
    ]
    assert deduplicated_df.columns == turns_df.columns
    assert to_multiset(deduplicated_df.select(*turns_df.columns[:4])) == to_multiset(
        expected
    )


def test_empty_table_has_no_nodes(spark):
    trie = build_prefix_trie(turns_df := _make_turns_df(spark, []))
    assert not _collect_nodes(trie)
    assert (
        with_turns(trie, turns_df).isEmpty()
        and drop_prefix_conversations(trie, turns_df).isEmpty()
    )
