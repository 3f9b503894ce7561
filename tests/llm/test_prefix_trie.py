"""Test the conversation trie against a dictionary-based reference. All chat turns here are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size, split

from cohortmill.llm import prefix_trie
from cohortmill.sources.tables import read_table
from tests.llm.support import table
from tests.support.frames import assert_same_rows, create_dataframe, records
from tests.support.outages import lost_shuffle_files

TYPES = {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"}


def group_turns_by_conversation(rows):
    """Map each conversation ID to its (role, text) pairs in turn order."""
    turns_by_id = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns_by_id[conv_id].append(
                (turn is not None, turn or 0, role or "", text or "")
            )
    return {
        conv_id: [entry[2:] for entry in sorted(turns)]
        for conv_id, turns in turns_by_id.items()
    }


def brute_force_nodes(conversations):
    """Yield the expected ``Trie.nodes`` rows, each with the IDs of conversations ending at that node appended."""
    ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
    leaf_counts, saved_tokens = {}, {}
    for node in sorted(ids_by_prefix, key=len, reverse=True):
        ids, child_nodes = ids_by_prefix[node], children[node]
        leaf_counts[node] = sum(map(leaf_counts.get, child_nodes)) or 1
        saved_tokens[node] = sum(map(saved_tokens.get, child_nodes)) + (
            len(ids) - 1
        ) * len(node[-1][1].encode() if node else b"")
        parent_id = min(ids_by_prefix[node[:-1]]) if node else None
        ending_ids = sorted(
            conv_id for conv_id in ids if len(conversations[conv_id]) == len(node)
        )
        yield min(ids), len(node), parent_id, len(ids), len(child_nodes), leaf_counts[
            node
        ], saved_tokens[node], ending_ids


def digest(ids):
    return sha256(",".join(map(str, ids)).encode()).hexdigest()


def assert_trie_matches_reference(trie, conversations):
    expected = list(brute_force_nodes(conversations))
    assert_same_rows(trie.nodes, [node[:-1] for node in expected])
    assert_same_rows(
        prefix_trie.compute_ending_digests(trie.endings),
        [(*n[:2], digest(n[-1])) for n in expected if n[-1]],
    )


def generate_conversation_log(seed, n_conversations):
    rng = random.Random(seed)
    return [
        (
            conv_id,
            rng.choice([turn, turn, turn, 0, None]),
            rng.choice(["user", "user", None]),
            text,
        )
        for conv_id in rng.sample(range(-500, 5000), n_conversations)
        for turn, text in enumerate(
            rng.choices(["a", "a", "a", "é😀", "", None], k=rng.randint(1, 6))
        )
    ]


def test_sample_conversations_match_reference(spark, large_dir):
    rows = [tuple(row.values()) for row in table(large_dir, "conversations")]
    assert_trie_matches_reference(
        prefix_trie.build(
            prefix_trie.paths(read_table(spark, large_dir, "conversations"))
        ),
        group_turns_by_conversation(rows),
    )


@pytest.mark.parametrize(
    "bounds", [{}, {"shard_turns": 20}, {"skeleton_turns": 16}, {"skeleton_turns": 0}]
)
def test_handles_nulls_ties_and_duplicates_regardless_of_shard_boundaries(
    spark, no_broadcast, bounds
):
    rows = generate_conversation_log(len(str(bounds)), 300)
    rows += [*rows[:20], (None, 0, "user", "a")]
    turns_df = create_dataframe(spark, TYPES, rows).withColumns(
        dict.fromkeys(["path", "step", "steps", "depth"], lit("own"))
    )
    assert_trie_matches_reference(
        prefix_trie.build(prefix_trie.paths(turns_df), **bounds),
        group_turns_by_conversation(rows),
    )


def test_heavily_duplicated_conversation_is_distributed_across_shards(spark):
    rows = [
        (n, turn, "user", "same" if n % 4 else f"own {n}")
        for n in range(4000)
        for turn in range(2)
    ]
    trie = prefix_trie.build(prefix_trie.paths(create_dataframe(spark, TYPES, rows)))
    assert_trie_matches_reference(trie, group_turns_by_conversation(rows))
    assert trie.endings.agg(F.max(size("ends"))).first()[0] < 1000


def test_long_texts_deep_paths_and_role_text_boundary(spark):
    rows = [
        (1, 0, "ab", "c"),
        (2, 0, "a", "bc"),
        (3, 0, "a", "x" * 2_000_000),
        (4, 0, "a", "x" * 2_000_000 + "y"),
    ]
    rows += [
        (conv_id, turn, "user", "on")
        for conv_id in (5, 6)
        for turn in range(1200 + conv_id)
    ]
    assert_trie_matches_reference(
        prefix_trie.build(prefix_trie.paths(create_dataframe(spark, TYPES, rows))),
        group_turns_by_conversation(rows),
    )


def test_custom_token_count_expression(spark):
    turns_df = create_dataframe(
        spark, TYPES, [(n, 0, "user", "three short words") for n in range(3)]
    )
    trie = prefix_trie.build(prefix_trie.paths(turns_df, size(split("text", " "))))
    assert_same_rows(trie.nodes.select("depth", "saved_tokens"), [(0, 6), (1, 6)])


def test_empty_conversations_and_empty_table(spark):
    empty_paths_df = create_dataframe(
        spark, {"conv_id": "bigint", "path": "binary"}, [(7, b""), (3, None)]
    )
    assert_trie_matches_reference(prefix_trie.build(empty_paths_df), {7: [], 3: []})
    assert_trie_matches_reference(
        prefix_trie.build(prefix_trie.paths(create_dataframe(spark, TYPES, []))), {}
    )


def test_trie_is_unchanged_after_shuffle_file_loss(spark, no_broadcast):
    rows = generate_conversation_log(0, 300)
    with lost_shuffle_files(spark):
        nodes = records(
            prefix_trie.build(
                prefix_trie.paths(create_dataframe(spark, TYPES, rows))
            ).nodes
        )
    assert_same_rows(
        nodes,
        [node[:-1] for node in brute_force_nodes(group_turns_by_conversation(rows))],
    )
