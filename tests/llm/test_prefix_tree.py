"""The tree of openings against a dictionary of all prefixes, on conversations made up for the test."""

import hashlib
import random

import pytest

from skyway.llm import prefix_tree

TURNS = "conv_id long, turn long, role string, text string, key string"


def expected(conversations):
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    nodes = []
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        parents = [n for n in below if any(len(m) == len(n) + 1 and m[:len(n)] == n for m in members)]
        ends = ",".join(str(c) for c in sorted(c for c in ids if len(conversations[c]) == len(node)))
        nodes.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
                      sum(len(m) == len(node) + 1 for m in below), len(below) - len(parents),
                      sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(nodes, key=str)


@pytest.mark.parametrize("shard_bytes", [prefix_tree.SHARD_BYTES, 150])
def test_nodes_match_all_prefixes(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(prefix_tree, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(prefix_tree, "CHUNK", 3)
    rng = random.Random(8)
    says = [("user", "hi"), ("user", "hé"), ("assistant", "hi"), ("", ""), ("user", "x" * 400), ("userh", "i")]
    conversations = {i: [rng.choice(says[:2 + depth % 5]) for depth in range(rng.randrange(6))] for i in range(70)}
    conversations |= {1000 + i: [says[0], says[2]] for i in range(40)} | {7: [], 5: [says[0]] * 30}
    rows = [(c, 10 * i if i else None, r or None, t or None, "x") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in conversations] + [(None,), (7,)], "conv_id long")
    found = prefix_tree.prefix_nodes(spark.createDataFrame([*rows, (None, 1, "user", "no id", "x")], TURNS), ids).collect()
    assert sorted(map(tuple, found), key=str) == expected(conversations)


def test_no_conversations_and_no_turns(spark):
    turns, ids = spark.createDataFrame([], TURNS), spark.createDataFrame([], "conv_id long")
    assert prefix_tree.prefix_nodes(turns, ids).count() == 0
    only = prefix_tree.prefix_nodes(turns, spark.createDataFrame([(3,), (10,)], "conv_id long")).collect()
    assert [tuple(r)[:-1] for r in only] == [(3, 0, None, 2, 0, 1, 0)]
    assert only[0]["ends_sha256"] == hashlib.sha256(b"3,10").hexdigest()
