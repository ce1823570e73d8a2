"""The conversation trie against a dictionary of all beginnings. The chat turns are made up."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from shopstream.llm import prefix_trie

TURNS = "conv_id long, turn int, role string, text string, depth string"


def brute_force(conversations):
    members, children, leaves, saved = defaultdict(list), Counter(), Counter(), Counter()
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    children.update(path[:-1] for path in members if path)
    for path, convs in members.items():
        size = (len(convs) - 1) * len(path[-1][1].encode()) if path else 0
        for depth in range(len(path) + 1):
            saved[path[:depth]] += size
            leaves[path[:depth]] += children[path] == 0
    ends = {p: ",".join(str(c) for c in sorted(m) if conversations[c] == p) for p, m in members.items()}
    return sorted((min(m), len(p), str(min(members[p[:-1]]) if p else None), len(m), children[p], leaves[p],
                   saved[p], hashlib.sha256(ends[p].encode()).hexdigest()) for p, m in members.items())


def found(nodes):
    return sorted((r[0], r[1], str(r[2]), *tuple(r)[3:]) for r in nodes.collect())


@pytest.mark.parametrize(("shards", "ids_in_a_row"), [(1, 4096), (9, 3)])
def test_nodes_equal_brute_force(spark, monkeypatch, shards, ids_in_a_row):
    monkeypatch.setattr(prefix_trie, "_shards", lambda turns, partitions: shards)
    monkeypatch.setattr(prefix_trie, "IDS_IN_A_ROW", ids_in_a_row)
    rng = np.random.default_rng(shards)
    said = ["", "yes", "no", "größer", "x" * 5000, "42"]
    conversations = {i: tuple(("user", said[c]) for c in rng.integers(0, 6, rng.integers(0, 5)))
                     for i in range(300)}
    conversations |= {i: (("user", "hello"), ("", "yes")) for i in range(300, 420)}  # a third are copies
    rows = [(c, t, *turn, "clash") for c, turns in conversations.items() for t, turn in enumerate(turns)]
    every = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    table = spark.createDataFrame(rows, TURNS).repartition(5)
    assert found(prefix_trie.prefix_trie(table, every)) == brute_force(conversations)


def test_nulls_are_empty_and_come_first_and_rows_without_a_conversation_are_left_out(spark):
    rows = [(1, 0, "user", "b", ""), (1, None, None, None, ""), (2, 5, "", "", ""), (2, 5, "", "", ""),
            (None, 0, "user", "b", "")]
    nodes = prefix_trie.prefix_trie(spark.createDataFrame(rows, TURNS))
    assert found(nodes) == brute_force({1: (("", ""), ("user", "b")), 2: (("", ""), ("", ""))})
    assert prefix_trie.prefix_trie(spark.createDataFrame([], TURNS)).count() == 0


def test_double_array_leads_to_each_child_and_nowhere_else():
    rng = np.random.default_rng(8)
    paths = sorted({tuple(p) for p in rng.integers(0, 50, (3000, 3))})
    codes, starts = np.array(paths).ravel(), np.arange(0, 3 * len(paths) + 1, 3)
    trie = prefix_trie.build_trie(codes, starts)
    assert (trie.check >= 0).sum() == 1 + len({p[:d] for p in paths for d in (1, 2, 3)})
    known, root = {p[0] for p in paths}, np.zeros(60, dtype=np.int64)
    assert [s >= 0 for s in trie.step(root, np.arange(60))] == [c in known for c in range(60)]
