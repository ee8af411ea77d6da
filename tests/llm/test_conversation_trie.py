"""The prefix trie against one that is built turn by turn from small made-up conversations."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from prairie.llm.conversation_trie import branch_off, conversation_turns, prefix_trie
from prairie.llm.parentheses import RangeMinimum, Tree

SCHEMA = "conv_id long, turn long, role string, text string, key string"


def _by_hand(rows, rebuilt=True):
    turns = defaultdict(list)
    for conv_id, turn, role, text, _ in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [t[2:] for t in sorted(found)] for c, found in turns.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for c, own in turns.items():
        h = zlib.crc32(str(c).encode()) % 6
        path = turns.get(c - c % 100, [])[:h] + own[h:] if rebuilt else own
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append(c)
        ends[tuple(path)].append(c)
    leaves, saved, children = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, found in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(found) - 1) * len(node[-1][1]) if node else 0
    for node, found in members.items():
        ids = ",".join(map(str, sorted(ends[node])))
        yield (min(found), len(node), min(members[node[:-1]]) if node else None, len(found), children[node], leaves[node],
               saved[node], hashlib.sha256(ids.encode()).hexdigest())


def _sorted(rows):
    return sorted(map(tuple, rows), key=str)


@pytest.mark.parametrize("shards", [1, 7, 40])
def test_trie_equals_one_built_by_hand(spark, shards):
    pick = random.Random(shards)
    rows = [(c, t, pick.choice(["user", None, "x"]), pick.choice(["é", "long " * 9, "", None, "b"]), "x")
            for c in [*range(0, 12), *range(95, 140), 205, 1001] for t in range(pick.randint(0, 7))]
    rows += [(c, t, "user", "same", "x") for c in range(300, 400) for t in range(3)]  # copies in many shards
    rows += [(c, t, "user", "same", "x") for c in range(400, 404) for t in range(60)]  # nested and deep
    rows += [(7, None, "late", "null first", "x"), (7, 1, "tie", "b", "x"), (7, 1, "tie", "a", "x"), (None, 1, "a", "b", "x")]
    usual = {name: spark.conf.get(name) for name in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", shards)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        turns = conversation_turns(spark.createDataFrame(rows, SCHEMA).repartition(3))
        assert _sorted(prefix_trie(branch_off(turns)).collect()) == _sorted(_by_hand(rows))
        assert _sorted(prefix_trie(turns).collect()) == _sorted(_by_hand(rows, rebuilt=False))
    finally:
        for name, value in usual.items():
            spark.conf.set(name, value)


def test_conversation_without_turns_ends_at_the_root(spark):
    rows = [(100, 0, "user", "a", "x"), (next(c for c in range(1, 99) if zlib.crc32(str(c).encode()) % 6 > 2), 0, "user", "b", "x")]
    found = prefix_trie(branch_off(conversation_turns(spark.createDataFrame(rows, SCHEMA)))).collect()
    assert _sorted(found) == _sorted(_by_hand(rows))


def test_no_conversations(spark):
    assert prefix_trie(branch_off(conversation_turns(spark.createDataFrame([], SCHEMA)))).count() == 0


def test_block_minima_find_places():
    pick = np.random.default_rng(1)
    for n in (1, 2, 5, 64, 333):
        values = pick.integers(0, 30, n)
        first = pick.integers(0, n, 100)
        end = first + 1 + pick.integers(0, n - first)
        blocks = RangeMinimum(values)
        assert (blocks.least(first, end) == [values[a:b].min() for a, b in zip(first, end, strict=True)]).all()
        found = first[[(values[a:] < 9).any() for a in first]]
        assert (blocks.next_below(found, np.full(len(found), 9)) == [a + np.argmax(values[a:] < 9) for a in found]).all()


def test_tree_of_parentheses():
    tree = Tree(np.array([c == "(" for c in "(()(()()))"]))
    assert tree.parent.tolist() == [-1, 0, 0, 2, 2]
    assert tree.end.tolist() == [5, 2, 5, 4, 5]
    assert tree.subtree_sums(np.arange(5)).tolist() == [10, 1, 9, 3, 4]
