"""The trie against one built turn by turn, with shards so small that most nodes go on across them."""

import hashlib
import random
from collections import defaultdict

import pytest

from txnsentry.llm.turn_trie import end_digests, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, node string"


def by_rule(turns, ids):
    """Every node's figures, from all conversations one after another."""
    said = {i: [] for i in ids}
    for conv, turn, role, text, *_ in turns:
        if conv is not None:
            role, text = role or "", text or ""
            content = hashlib.md5(f"{len(role)} {role}{text}".encode()).hexdigest()
            said.setdefault(conv, []).append((turn is not None, turn or 0, content, role, text))
    paths = {c: tuple((r, t) for *_, r, t in sorted(rows)) for c, rows in said.items()}
    members = defaultdict(list)
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1]) if node else 0
    ended = lambda node: ",".join(str(c) for c in sorted(members[node]) if len(paths[c]) == len(node))
    return sorted((min(convs), len(node), min(members[node[:-1]]) if node else -1, len(convs), children[node], leaves[node], saved[node],
                   hashlib.sha256(ended(node).encode()).hexdigest() if ended(node) else "") for node, convs in members.items())


def found(nodes, ends):
    digests = {bytes(r["end"]): r["sha256"] for r in end_digests(ends).collect()}
    return sorted((r["conv_id"], r["depth"], -1 if r["parent_conv_id"] is None else r["parent_conv_id"], r["n_convs"], r["n_children"], r["n_leaves"],
                   r["saved_tokens"], digests.get(bytes(r["end"] or b""), "")) for r in nodes.collect())


@pytest.fixture(scope="module")
def turns():
    """Made-up turns: short ones that often agree, copies of one conversation, and a long one."""
    rng = random.Random(8)
    made = [(c, t, rng.choice(["user", "bot", None]), rng.choice(["a", "bb", "", None])) for c in range(300) for t in range(rng.randint(1, 6))]
    made += [(1000 + c, t, "user", "hello") for c in range(150) for t in range(4)]
    made += [(5000, t, "user", "x" * (t % 5)) for t in range(120)] + [(5001, t, "user", "x" * (t % 5)) for t in range(90)]
    made += [(7, None, "user", "first"), (8, 0, "user", "same number"), (None, 1, "user", "nobody's")]
    rng.shuffle(made)
    return [(*row, "x", "y") for row in made]


@pytest.mark.parametrize("shard_turns", [60, 10**6])
def test_nodes_match_a_trie_built_turn_by_turn(spark, turns, shard_turns):
    ids = spark.createDataFrame([(c,) for c in (3, 9000, 9001)], "conv_id long")
    nodes, ends = prefix_trie(spark.createDataFrame(turns, SCHEMA), ids, shard_turns=shard_turns)
    assert found(nodes, ends) == by_rule(turns, [3, 9000, 9001])


def test_tables_without_turns(spark, turns):
    nothing = spark.createDataFrame(turns, SCHEMA).limit(0)
    assert prefix_trie(nothing)[0].count() == 0
    ids = spark.createDataFrame([(4,), (2,)], "conv_id long")
    assert found(*prefix_trie(nothing, ids)) == by_rule([], [2, 4])
