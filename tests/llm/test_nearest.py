"""Nearest neighbours of small vectors made up for the test, against brute force."""

from __future__ import annotations

import math

import numpy as np

from calora.llm.nearest import nearest

SCHEMA = "id bigint, vector array<float>"


def brute_force(rows, queries, k):
    out = {}
    for q, v in queries:
        near = sorted((math.dist(v, w), i) for i, w in rows if i != q)[:k]
        out[q] = [(i, round(d, 9)) for d, i in near]
    return out


def found(table):
    out = {}
    for r in sorted(table.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.id, round(r.distance, 9)))
        assert r.rank == len(out[r.query_id])
    return out


def test_whole_forest_equals_brute_force_with_ties_and_copies(spark):
    draw = np.random.default_rng(3)
    rows = [(i, [float(x) for x in draw.integers(-2, 3, 3)]) for i in range(300)]
    rows = [(i, v) for i, v in rows if any(v)] + [(1000 + i, [1.0, 1.0, 1.0]) for i in range(60)]
    odd = [(2000, None), (2001, [0.0] * 3), (2002, [float("nan"), 1.0, 1.0]), (2003, [None, 1.0, 1.0]), (None, [1.0] * 3), (2004, [math.inf, 0.0, 0.0]), rows[0]]
    table = spark.createDataFrame(rows + odd, SCHEMA)
    asked = table.where("id % 10 = 0")
    expected = brute_force(rows, [r for r in rows if r[0] % 10 == 0], 5)
    assert found(nearest(table, asked, k=5, depth=3, share=1.0, block=16)) == expected


def test_recall_of_a_part_of_the_forest(spark):
    draw = np.random.default_rng(4)
    rows = [(i, v.tolist()) for i, v in enumerate(draw.normal(size=(3000, 32)).astype(np.float32))]
    table = spark.createDataFrame(rows, SCHEMA)
    expected, got = brute_force(rows, rows[::100], 10), found(nearest(table, table.where("id % 100 = 0")))
    assert sum(len(set(expected[q]) & set(got[q])) for q in expected) >= 0.85 * 10 * len(expected)


def test_few_or_no_vectors(spark):
    assert nearest(spark.createDataFrame([], SCHEMA), spark.createDataFrame([], SCHEMA)).count() == 0
    one = spark.createDataFrame([(0, [1.0, 2.0]), (1, [1.0, 3.0])], SCHEMA)
    assert found(nearest(one, one)) == {0: [(1, 1.0)], 1: [(0, 1.0)]}


def test_one_longer_vector_changes_nothing_for_the_others(spark):
    draw = np.random.default_rng(5)
    rows = [(i, [float(x) for x in draw.integers(-2, 3, 3)] + [1.0]) for i in range(50)]
    table = spark.createDataFrame([*rows, (99, [1.0] * 5)], SCHEMA)
    assert found(nearest(table, table, k=3, depth=2, share=1.0)) == brute_force(rows, rows, 3)
