"""The prefix trie of conversations made up for the test, against one built turn by turn."""

from __future__ import annotations

import hashlib
import random

import pytest

from calora.llm.prefix_trie import prefix_trie, subtree_totals

SCHEMA = "conv_id bigint, turn bigint, role string, text string, source string"


def brute_force(rows, others=()):
    talks = {c: [] for c in others if c is not None}
    for c, turn, role, text, _ in rows:
        if c is not None:
            talks.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: [t[2:] for t in sorted(turns)] for c, turns in talks.items()}
    nodes = {}
    for c, path in paths.items():
        for d in range(len(path) + 1):
            nodes.setdefault(tuple(path[:d]), []).append(c)
    out = []
    for node, members in nodes.items():
        below = [m for m in nodes if m[: len(node)] == node]
        leaves = sum(not any(len(m) == len(b) + 1 and m[: len(b)] == b for m in below) for b in below)
        saved = sum((len(nodes[b]) - 1) * len(b[-1][1].encode()) for b in below if b)
        ends = ",".join(map(str, sorted(c for c in members if len(paths[c]) == len(node))))
        children = sum(len(m) == len(node) + 1 for m in below)
        out.append((min(members), len(node), min(nodes[node[:-1]]) if node else -1, len(members), children, leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out)


def found(trie):
    return sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in trie.collect())


def conversations():
    draw = random.Random(7)
    rows = [(c, t, draw.choice(["user", None, "assistant"]), draw.choice(["a", "bé", None, ""]), "x") for c in range(60) for t in range(draw.randint(1, 6))]
    rows += [(c, t, "user", "same words", "y") for c in range(100, 140) for t in range(12)]
    return rows + [(1, None, "user", "first", ""), (2, None, None, None, None), (None, 1, "user", "lost", "")]


@pytest.mark.parametrize("piece", [1, 10, 100, 100_000])
def test_equals_a_trie_built_turn_by_turn(spark, piece):
    rows = conversations()
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    silent = spark.createDataFrame([(500,), (501,), (3,), (None,)], "conv_id bigint")
    assert found(prefix_trie(table, silent, piece)) == brute_force(rows, [500, 501])


def test_few_or_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(none).collect() == []
    assert found(prefix_trie(none, spark.createDataFrame([(4,)], "conv_id bigint"))) == brute_force([], [4])
    one = [(1, 1, "user", "x" * 100_000, "")] * 3
    assert found(prefix_trie(spark.createDataFrame(one, SCHEMA))) == brute_force(one)


@pytest.mark.parametrize("kind", ["deep", "wide", "random"])
def test_subtree_totals_of_large_trees(kind):
    draw, n = random.Random(3), 20_000
    parent = [-1] + [{"deep": i, "wide": 0, "random": draw.randint(0, i)}[kind] for i in range(n - 1)]
    values = [draw.randint(-5, 5) for _ in parent]
    size, total = [1] * n, list(values)
    for i in range(n - 1, 0, -1):
        size[parent[i]] += size[i]
        total[parent[i]] += total[i]
    assert subtree_totals(parent, size, [values, [1] * n]) == [total, size]
