"""The prefix trie against one built in memory."""

import hashlib
import random
import re

import pytest

from tidelog.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def built(conversations):
    """Nodes by plain dictionaries; conversations maps ids to lists of (role, text)."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    children = {}
    for node in members:
        if node:
            children[node[:-1]] = children.get(node[:-1], 0) + 1
    leaves, saved = dict.fromkeys(members, 0), dict.fromkeys(members, 0)
    for node, m in members.items():
        tokens = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for d in range(len(node) + 1):
            saved[node[:d]] += (len(m) - 1) * tokens
            leaves[node[:d]] += node not in children
    ends = {n: ",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(n)) for n, m in members.items()}
    return sorted((min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), children.get(n, 0), leaves[n], saved[n],
                   hashlib.sha256(ends[n].encode()).hexdigest()) for n, m in members.items())


def compare(spark, conversations, extra=()):
    rows = [(c, i if i % 3 else i, role, text, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame([*rows, *extra], SCHEMA).repartition(3)
    found = prefix_trie.prefix_trie(turns, spark.createDataFrame([(c,) for c in conversations], "conv_id long"))
    assert sorted((*r[:2], -1 if r[2] is None else r[2], *r[3:]) for r in map(tuple, found.collect())) == built(conversations)


@pytest.mark.parametrize("block_turns,cells", [(4096, 1 << 16), (2, 1 << 16), (3, 1)])
def test_equals_trie_in_memory(spark, monkeypatch, block_turns, cells):
    """Made-up chats; also with long conversations cut into blocks, and with a sketch so
    small that nothing is proven."""
    monkeypatch.setattr(prefix_trie, "BLOCK_TURNS", block_turns)
    if cells == 1:
        monkeypatch.setattr(prefix_trie, "CELLS", (8, 8))
        monkeypatch.setattr(prefix_trie, "SKETCH_BLOCK", 8)
    rng = random.Random(block_turns)
    parts = [("user", "a b"), ("user", "c"), ("assistant", ""), ("assistant", "a\tb  c\n")]
    chats = {rng.randint(-9, 10 ** 6): [rng.choice(parts) for _ in range(rng.choice([0, 1, 2, 3, 7]))] for _ in range(60)}
    hot = [rng.choice(parts) for _ in range(5)]
    compare(spark, chats | {2 * 10 ** 6 + i: hot for i in range(60)} | {-50: parts * 4, -40: parts * 4})


def test_odd_rows(spark):
    compare(spark, {1: [("", ""), ("", "a")], 2: [("", "")], 3: []}, extra=[(None, 1, "user", "nobody's", "x")])
    nulls = spark.createDataFrame([(1, None, None, None), (1, None, None, None), (2, 5, "", "")], "conv_id long, turn long, role string, text string")
    found = {tuple(r)[:5] for r in prefix_trie.prefix_trie(nulls).collect()}
    assert found == {(1, 0, None, 2, 1), (1, 1, 1, 2, 1), (1, 2, 1, 1, 0)}
    assert prefix_trie.prefix_trie(nulls.limit(0)).count() == 0
