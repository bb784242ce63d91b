import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size

from pitchledger.llm.digests import with_ending_digests
from pitchledger.llm.double_array import ABSENT, ROOT, DoubleArray
from pitchledger.llm.prefix_trie import build_prefix_trie
from pitchledger.llm.words import lengths_to_offsets
from tests.llm.corpus import spaced_words
from tests.support.tables import assert_same_rows

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
SEQUENCES = st.lists(
    st.lists(st.sampled_from([0, 1, 2, 3, 40, 300]), max_size=5), max_size=40
)


def pack_token_sequences(sequences):
    return np.array(sum(sequences, []), np.int64), lengths_to_offsets(
        list(map(len, sequences))
    )


def list_prefixes(sequences):
    return [
        tuple(sequence[: depth + 1])
        for sequence in sequences
        for depth in range(len(sequence))
    ]


@settings(deadline=None)
@given(stored=SEQUENCES, others=SEQUENCES)
def test_double_array_assigns_unique_slots_to_stored_prefixes_only(stored, others):
    trie = DoubleArray(*pack_token_sequences(stored))
    slots = {(): ROOT} | dict(
        zip(list_prefixes(stored), trie.walk(*pack_token_sequences(stored)))
    )
    assert (
        len(set(slots.values()) - {ABSENT})
        == len(slots)
        == 1 + np.count_nonzero(trie.check >= 0)
    )
    assert all(
        trie.check[slot] == slots[prefix[:-1]]
        for prefix, slot in slots.items()
        if prefix
    )
    assert trie.walk(*pack_token_sequences(others)).tolist() == [
        slots.get(prefix, ABSENT) for prefix in list_prefixes(others)
    ]


def test_branching_sequences_are_packed_tightly():
    rng = random.Random(23)
    sequences = [
        [rng.randrange(2000), rng.randrange(5000), rng.randrange(5000)]
        for _ in range(6000)
    ]
    trie = DoubleArray(*pack_token_sequences(sequences))
    assert np.flatnonzero(trie.check >= 0).max() < 1.5 * len(
        set(list_prefixes(sequences))
    )


def brute_force_trie(conversations):
    conv_ids_by_node = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            conv_ids_by_node[turns[:depth]].append(conv_id)
            children[turns[:depth]] |= {turns[: depth + 1]} - {turns[:depth]}
    for node, conv_ids in conv_ids_by_node.items():
        subtree = [prefix for prefix in conv_ids_by_node if prefix[: len(node)] == node]
        ending_ids = ",".join(
            str(conv_id) for conv_id in conv_ids if conversations[conv_id] == node
        )
        yield {
            "conv_id": conv_ids[0],
            "depth": len(node),
            "parent_conv_id": conv_ids_by_node[node[:-1]][0] if node else None,
            "n_convs": len(conv_ids),
            "n_children": len(children[node]),
            "n_leaves": sum(not children[prefix] for prefix in subtree),
            "saved_tokens": sum(
                (len(conv_ids_by_node[prefix]) - 1) * len(spaced_words(prefix[-1][1]))
                for prefix in subtree
                if prefix
            ),
            "ends_sha256": hashlib.sha256(ending_ids.encode()).hexdigest(),
        }


@pytest.mark.parametrize("shard_turns", [1, 25, 10**6])
def test_nodes_match_brute_force_regardless_of_shard_size(spark, shard_turns):
    rng = random.Random(24)
    # Synthetic chat turns. The last two differ only in the boundary between role and text.
    sample_turns = [
        ("user", "one"),
        ("bot", "one"),
        ("bot", " two\twords\xa0here "),
        ("", ""),
        ("a:", "b"),
        ("a", ":b"),
    ]
    common_turns = (sample_turns[0], sample_turns[2], sample_turns[0])
    conversations = {
        conv_id: (
            common_turns
            if conv_id % 3 == 0
            else tuple(
                rng.choices(sample_turns, [9, 3, 9, 1, 1, 1], k=rng.randrange(7))
            )
        )
        for conv_id in rng.sample(range(-200, 2000), 400)
    }
    rows = [
        (conv_id, 10 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    turns_df = spark.createDataFrame(rng.sample(rows, len(rows)), TURN_SCHEMA).coalesce(
        2
    )
    conv_ids_df = spark.createDataFrame(
        [(conv_id,) for conv_id in conversations], "conv_id int"
    ).coalesce(1)
    trie = build_prefix_trie(turns_df, conv_ids_df, shard_turns)
    assert_same_rows(with_ending_digests(trie), brute_force_trie(conversations))
    assert (
        trie.endings.filter("depth > 0").agg(F.max(size("conv_ids"))).first()[0]
        <= shard_turns
    )


def test_handles_nulls_ties_duplicates_long_rows_and_column_collisions(spark):
    # Synthetic chat turns.
    long_text = "word " * 200_000
    tied_rows = [(5, "x", "left"), (5, "x", "right")]
    rows = [
        (1, 0, "user", long_text),
        (1, None, None, "hi there"),
        (2, -3, "", "hi there"),
        (2, 7, "user", long_text),
    ]
    rows += [(3, 1, "user", None)] * 2 + [
        (None, 0, "user", "lost"),
        *((6, i, "", "on") for i in range(300)),
    ]
    rows += [(4, *turn) for turn in tied_rows] + [
        (5, *turn) for turn in reversed(tied_rows)
    ]
    colliding_columns = dict.fromkeys(
        ["depth", "path", "words", "step", "key", "n_convs"], lit("mine")
    )
    actual_df = with_ending_digests(
        build_prefix_trie(
            spark.createDataFrame(rows, TURN_SCHEMA)
            .coalesce(2)
            .withColumns(colliding_columns)
        )
    )
    greeting = (("", "hi there"), ("user", long_text))
    tied_turns = tuple(turn[1:] for turn in tied_rows)
    expected = {
        1: greeting,
        2: greeting,
        3: (("user", ""),) * 2,
        4: tied_turns,
        5: tied_turns,
        6: (("", "on"),) * 300,
    }
    assert_same_rows(actual_df, brute_force_trie(expected))


def test_empty_input_returns_no_nodes(spark):
    assert (
        with_ending_digests(
            build_prefix_trie(spark.createDataFrame([], TURN_SCHEMA).coalesce(1))
        ).collect()
        == []
    )
