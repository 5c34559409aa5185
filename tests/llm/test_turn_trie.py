"""The prefix trie of conversations against one built from tuples, on rows made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from arboretum.llm import turn_trie

SCHEMA = "conv_id bigint, turn int, role string, text string, depth int, parent string"


def brute_nodes(conversations: dict[int, list[tuple[str, str]]]) -> dict[tuple, tuple]:
    """Figures of every node, keyed by its turns."""
    members: dict[tuple, list[int]] = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out, continued = {}, {n[:-1] for n in members if n}
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        ends = sorted(c for c in ids if len(conversations[c]) == len(node))
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        leaves = sum(n not in continued for n in below)
        out[node] = (min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children), leaves, saved,
                     hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest())
    return out


def figures(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                                               "saved_tokens", "ends_sha256").collect()), key=str)


@pytest.fixture(scope="module")
def conversations() -> dict[int, list[tuple[str, str]]]:
    rng = random.Random(3)
    made = {i: [(rng.choice(["user", "bot"]), rng.choice(["", "hi", "hi there", "a\tb\nc", "é ü"])) for _ in range(rng.randint(1, 6))]
            for i in range(150)}
    made |= {i: [("user", "hi"), ("bot", "the same answer")] for i in range(150, 230)}  # copies over several shards
    made[230] = [("user", f"turn {i}") for i in range(300)]
    made[231] = [*made[230][:280], ("bot", "another end")]
    return made


@pytest.mark.parametrize("turns_per_shard", [7, 100, turn_trie.TURNS_PER_SHARD])
def test_nodes_match_brute_force(spark, conversations, turns_per_shard):
    rows = [(c, t if t else None, role or None, text or None, 9, "x") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame([*rows, (None, 1, "user", "nobody's turn", 9, "x")], SCHEMA)
    sequences = turn_trie.turn_sequences(df)
    bare = spark.createDataFrame([(900, []), (901, [])], sequences.schema)  # conversations without turns
    found = turn_trie.prefix_nodes(sequences.union(bare).repartition(5), turns_per_shard)
    assert figures(found) == sorted(brute_nodes(conversations | {900: [], 901: []}).values(), key=str)


def test_turns_of_one_number_have_a_fixed_order(spark):
    rows = [(1, 5, "a", "x", 0, ""), (1, 5, "b", "y", 0, ""), (2, 5, "b", "y", 0, ""), (2, 5, "a", "x", 0, "")]
    nodes = turn_trie.prefix_nodes(turn_trie.turn_sequences(spark.createDataFrame(rows, SCHEMA)))
    assert [(r.depth, r.n_convs) for r in nodes.orderBy("depth").collect()] == [(0, 2), (1, 2), (2, 2)]


def test_no_conversations_have_no_nodes(spark):
    assert turn_trie.prefix_nodes(turn_trie.turn_sequences(spark.createDataFrame([], SCHEMA))).count() == 0


def test_double_array_finds_what_it_holds():
    rng = np.random.default_rng(0)
    trie, parents, held = turn_trie.DoubleArray(), np.zeros(1, np.int64), {}
    for _ in range(4):
        pairs = np.unique(np.stack([np.repeat(parents, 5), rng.integers(0, 50, 5 * len(parents))], 1), axis=0)
        trie.add(pairs[:, 0], pairs[:, 1])
        parents = trie.step(pairs[:, 0], pairs[:, 1])
        held |= {tuple(p): s for p, s in zip(pairs.tolist(), parents.tolist(), strict=True)}
    assert -1 not in held.values() and len(set(held.values())) == len(held)
    slots, ids = np.divmod(np.arange(trie.size * 50), 50)
    assert {(s, i) for s, i, t in zip(slots.tolist(), ids.tolist(), trie.step(slots, ids).tolist(), strict=True) if t >= 0} == set(held)
