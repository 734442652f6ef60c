"""The trie of shared openings against a version that lists every prefix."""

from __future__ import annotations

import hashlib
import random

import pytest

from filingscan.llm import prefix_trie, radix_tree


def plain_trie(conversations):
    """The rows of ``prefix_trie`` for a dict of id to list of (role, text)."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    out = []
    for opening, ids in members.items():
        below = [o for o in members if o[: len(opening)] == opening]
        children = [o for o in below if len(o) == len(opening) + 1]
        leaves = [o for o in below if not any(len(p) == len(o) + 1 and p[:-1] == o for p in below)]
        ends = sorted(i for i in ids if len(conversations[i]) == len(opening))
        out.append((
            min(ids), len(opening), min(members[opening[:-1]]) if opening else None, len(ids), len(children), len(leaves),
            sum((len(members[o]) - 1) * len(o[-1][1]) for o in below if o),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return sorted(out, key=str)


def made_conversations(seed, count):
    """Made-up chats that branch off each other, with copies and one that is empty."""
    chance = random.Random(seed)
    made = {7: []}
    for i in range(10, 10 + count):
        base = made[chance.choice(list(made))]
        own = [(chance.choice(["user", "assistant"]), chance.choice(["", "a", "héllo", "b" * chance.randrange(300)])) for _ in range(chance.randrange(4))]
        made[i] = base[: chance.randrange(len(base) + 1)] + own if chance.random() < 0.8 else list(base)
    return made


def tables(spark, conversations, extra=()):
    rows = [(i, n, role, text, "clash") for i, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows + list(extra), "conv_id long, turn long, role string, text string, node string")
    return turns, spark.createDataFrame([(i,) for i in conversations], "conv_id long")


@pytest.mark.parametrize("tree_keys, block_ids", [(50_000, 8192), (3, 2)])
def test_equals_a_plain_trie(spark, monkeypatch, tree_keys, block_ids):
    monkeypatch.setattr(prefix_trie, "TREE_KEYS", tree_keys)  # small trees have many seams
    monkeypatch.setattr(prefix_trie, "BLOCK_IDS", block_ids)
    made = made_conversations(tree_keys, 120)
    got = prefix_trie.prefix_trie(*tables(spark, made)).collect()
    assert sorted(map(tuple, got), key=str) == plain_trie(made)


def test_odd_rows(spark):
    made = {1: [("", "x"), ("user", "")], 2: [("", "x"), ("user", ""), ("user", "")], 3: [("a", "bc")], 4: [("ab", "c")], 5: [("u", "w" * 100_000)] * 300}
    odd = [(1, None, None, "x", ""), (1, 4, "user", None, ""), (2, None, None, "x", ""), (2, 0, "user", None, ""), (2, 0, "user", None, ""), (None, 1, "user", "lost", "")]
    turns, _ = tables(spark, {i: made[i] for i in (3, 4, 5)}, odd)
    assert sorted(map(tuple, prefix_trie.prefix_trie(turns).collect()), key=str) == plain_trie(made)


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.prefix_trie(turns).collect() == []


def test_radix_tree_keeps_all_keys_in_order():
    chance = random.Random(2)
    keys = {bytes(chance.randrange(256) if n else i % 256 for n in range(chance.randrange(5))) for i in range(3000)}
    keys |= {b"middle" + bytes([i]) for i in range(30)}
    tree, layouts = radix_tree.Node(), set()
    for key in sorted(keys, key=hash):
        tree.insert(key, 0)
        tree.insert(key, key)

    def walk(node, above):
        layouts.add(type(node.children).__name__)
        if node.value is not None:
            yield above + node.path, node.value
        for byte, child in node.children:
            assert child.path[0] == byte
            yield from walk(child, above + node.path)

    assert list(walk(tree, b"")) == [(k, k) for k in sorted(keys)]
    assert layouts == {"_Sorted", "_Indexed", "_Full"}
