"""Near duplicates: links of the brute-force comparison, and no table of whole shingle sets."""

from __future__ import annotations

import random

import numpy as np
import pytest

from calora.llm import shingle_join


def test_groups_without_a_table_of_whole_sets(spark, monkeypatch):
    # Made-up texts: two near copies of each of three long texts, and one alone.
    texts = [" ".join(f"w{k}x{i}" for i in range(60)) for k in range(4)]
    rows = [(10 * k + j, text + f" end{j}") for k, text in enumerate(texts) for j in range(3 if k < 3 else 1)]
    tables, stored = [], shingle_join.stored
    monkeypatch.setattr(shingle_join, "stored", lambda df, name: tables.append(df.columns) or stored(df, name))
    found = shingle_join.near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string"), size=3, percent=90).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i // 10 * 10 for i, _ in rows}
    assert tables and not any("tokens" in columns for columns in tables)


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_have_a_part_in_common(percent):
    draw, classes = np.random.default_rng(percent), shingle_join.size_classes(percent)
    for n in [*range(1, 60), 200, 333, 1000]:
        for _ in range(20):
            a = np.unique(draw.integers(0, 2**64, n, np.uint64))
            more = int(draw.integers(0, 100 * n // percent - n + 1))
            fewer = int(draw.integers(0, n - -(-percent * (n + more) // 100) + 1))
            b = np.unique(np.concatenate([draw.permutation(a)[fewer:], draw.integers(0, 2**64, more, np.uint64)]))
            assert 100 * len(np.intersect1d(a, b)) >= percent * len(np.union1d(a, b))
            assert len(np.intersect1d(*(shingle_join.part_keys(x, percent, classes) for x in (a, b))))


@pytest.mark.parametrize("block", [3, 4096])
def test_variants_of_a_form_bring_few_pairs(spark, monkeypatch, block):
    # Made-up forms: each has one of two wordings at 24 places, so that no shingle is rare; every fourth has a near copy.
    draw, texts = random.Random(5), []
    for k in range(60):
        words = [f"w{i}" for i in range(240)]
        for i in range(5, 240, 10):
            words[i] = draw.choice("xy") + str(i)
        texts += [" ".join(words)] + [" ".join([*words, "end"])] * (k % 4 == 0)
    sets = [{tuple(t.split()[i : i + 3]) for i in range(len(t.split()) - 2)} for t in texts]
    group = list(range(len(texts)))
    links = [(a, b) for a in group for b in group if a < b and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b])]
    for _ in texts:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])

    pairs, linked = [], shingle_join._linked
    monkeypatch.setattr(shingle_join, "BLOCK", block)
    monkeypatch.setattr(shingle_join, "_linked", lambda docs, found, *rest: pairs.append(found.count()) or linked(docs, found, *rest))
    found = shingle_join.near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), size=3, percent=90)
    assert {r.doc_id: r.component_id for r in found.collect()} == dict(enumerate(group))
    assert sum(pairs) < len(texts) * (len(texts) - 1) // 8
