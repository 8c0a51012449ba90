"""The prefix trie against plain Python, on chats made up for the test."""

import random
import re
from collections import Counter, defaultdict

import pytest

from viewpulse.llm import prefix_trie

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>, node string"


@pytest.fixture(scope="module")
def chats():
    rng = random.Random(8)
    made = [[]]
    for _ in range(400):
        start = rng.choice(made)[:rng.randint(0, 6)]
        made.append(start + [(rng.choice(["user", "bot", None]), rng.choice(["Hi", "yes  no", "", None, f"q {rng.random()}"]))
                             for _ in range(rng.randint(0, 3))])
    made += [made[5]] * 150 + [[("user", "again and again")] * 300, None]
    return [(i, turns, "x") for i, turns in enumerate(made)] + [(7, made[5], "x"), (None, made[9], "x")]


def expected(chats):
    members, children, ends = defaultdict(list), defaultdict(set), {}
    for at, (conv_id, turns, _) in enumerate(chats):
        whole = tuple((role or "", text or "") for role, text in turns or [])
        ends.setdefault(whole, []).append(conv_id)
        for d in range(len(whole) + 1):
            members[whole[:d]].append(conv_id)
            if d:
                children[whole[:d - 1]].add(whole[:d])
    leaves, saved = Counter(), Counter()
    for node, below in members.items():
        words = len(re.findall("[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(below) - 1) * words
    least = {n: min(i for i in x if i is not None) if any(i is not None for i in x) else None for n, x in members.items()}
    return (Counter((len(n), least[n], len(x), len(children[n]), leaves[n], saved[n]) for n, x in members.items()),
            Counter((len(n), least[n], i) for n, x in ends.items() for i in x))


@pytest.mark.parametrize("tree_turns", [prefix_trie.TREE_TURNS, 5])
def test_trie_equals_plain_python(spark, chats, tree_turns, monkeypatch):
    monkeypatch.setattr(prefix_trie, "TREE_TURNS", tree_turns)
    nodes, ends = prefix_trie.prefix_trie(spark.createDataFrame(chats, SCHEMA))
    rows = nodes.collect()
    found, ended = expected(chats)
    assert Counter((r.depth, r.conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens) for r in rows) == found
    known = {r.node: r for r in rows}
    assert len(known) == len(rows)
    assert all(r.parent is None if r.depth == 0 else known[r.parent].depth == r.depth - 1 for r in rows)
    assert Counter((known[r.node].depth, known[r.node].conv_id, r.conv_id) for r in ends.collect()) == ended


def test_no_conversations(spark):
    nodes, ends = prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA))
    assert nodes.count() == ends.count() == 0


def test_nodes_change_their_layout():
    tree, rng = prefix_trie.RadixTree(), random.Random(1)
    keys = {bytes([a, *rng.randbytes(rng.randint(0, 3))]) for a in range(256) for _ in range(20)} | {b"", b"\x00\x00"}
    for size, key in enumerate(keys):
        tree.insert(key, key)
    found, stack = {}, [(tree.top, b"")]
    while stack:
        node, above = stack.pop()
        path = above + node.prefix
        if node.value is not None:
            found[path] = node.value
        assert node.layout == next(n for n in prefix_trie.LAYOUTS if n >= len(node.children()))
        stack += [(kid, path) for _, kid in node.children()]
    assert found == {k: k for k in keys} and tree.top.layout == 256
