"""The prefix tree of conversations against a count over all their openings."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from driftwood.llm import conversation_trie

TURNS = "conv_id long, turn long, role string, text string, name string"


def plain_tree(conversations):
    """Every node as a row, from lists of (role, text) per conversation."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    rows, leaves, saved, children = [], Counter(), Counter(), Counter()
    for node in sorted(members, key=len, reverse=True):
        own = members[node]
        leaves[node] = leaves[node] or 1
        if node:
            saved[node] += (len(own) - 1) * len(node[-1][1].split())
            children[node[:-1]] += 1
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node))
        above = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.append((min(own), len(node), above, len(own), children[node], leaves[node], saved[node], digest))
    return Counter(rows)


@pytest.mark.parametrize("tree_turns", [7, 400_000])
def test_nodes_equal_a_plain_count(spark, tree_turns, monkeypatch):
    monkeypatch.setattr(conversation_trie, "TREE_TURNS", tree_turns)
    draw = random.Random(6)
    # Turns made up for the test: few different ones, so that openings are shared.
    turn = lambda: (draw.choice(["user", "assistant", ""]), draw.choice(["yes", "tell me more", "", "two  words"]))
    conversations = {c: [turn() for _ in range(draw.choice([0, 1, 2, 3, 9]))] for c in range(-3, 120)}
    conversations |= {c: [("user", "the same question")] * 2 for c in range(200, 260)}
    conversations[300] = [("user", f"question {i}") for i in range(150)]
    rows = [(c, i or None, r or None, t or None, "x") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    draw.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 0, "user", "belongs to none", "x")], TURNS)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = conversation_trie.prefix_trie(turns, ["turn"], turnless=ids).collect()
    assert Counter(map(tuple, got)) == plain_tree(conversations)


def test_an_empty_table_has_no_nodes(spark):
    assert conversation_trie.prefix_trie(spark.createDataFrame([], TURNS), ["turn"]).count() == 0


def test_medians_first():
    assert list(conversation_trie.median_first(7)) == [3, 1, 5, 0, 2, 4, 6]
