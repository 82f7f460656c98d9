"""The prefix trie against a plain one over small, made-up conversations."""

from __future__ import annotations

import hashlib
import random

from netkpi.llm.prefix_trie import conversation_trie, ordered_turns, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, a string, depth int"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    nodes = set()
    for node, ids in members.items():
        below = [other for other in members if other[: len(node)] == node]
        children = {other for other in below if len(other) == len(node) + 1}
        leaves = [n for n in below if not any(len(o) == len(n) + 1 and o[:-1] == n for o in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        nodes.add((min(ids), len(node), parent, len(ids), len(children), len(leaves), saved, digest))
    return nodes


def made_up(seed: int, n: int) -> dict[int, list[tuple[str, str]]]:
    chance = random.Random(seed)
    words = ["", "ja", "nein", "größer", "user", "é" * 40]
    return {
        i * 900 - 5000: [(chance.choice(["user", ""]), chance.choice(words)) for _ in range(chance.choice([0, 1, 2, 3, 9]))]
        for i in range(n)
    }


def rows_of(conversations: dict) -> list[tuple]:
    return [(c, i, role, text, "x", 1) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]


def test_trie_equals_a_plain_one(spark):
    for seed, stretch in ((1, 4), (2, 1 << 16)):
        conversations = made_up(seed, 60)
        turns = ordered_turns(spark.createDataFrame(rows_of(conversations), SCHEMA).repartition(3))
        everyone = spark.createDataFrame([(c, "x") for c in conversations], "conv_id long, ends string")
        found = [tuple(r) for r in prefix_trie(turns, everyone, stretch=stretch).collect()]
        assert len(found) == len(set(found))
        assert set(found) == plain_trie(conversations)


def test_nulls_ties_and_many_copies(spark):
    conversations = {i: [("user", "hallo"), ("", "")] for i in range(9000)} | {-3: [("", ""), ("", "b"), ("b", "a")]}
    rows = [(c, i, role or None, text or None, None, None) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    # The turns of -3 come as a null turn and two of the same number.
    rows = [r if r[0] != -3 else (-3, None if r[1] == 0 else 7, *r[2:]) for r in rows] + [(None, 1, "user", "lost", None, None)]
    found = conversation_trie(spark.createDataFrame(rows, SCHEMA))
    assert found.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert {tuple(r) for r in found.collect()} == plain_trie(conversations)


def test_empty_table(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).collect() == []
