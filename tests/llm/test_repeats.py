"""Removal of repeated passages against brute force."""

from collections import Counter

import numpy as np
import pytest

from calora.llm import repeats


def expected(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[a : a + length] for t in data for a in range(len(t) - length + 1))
    out = []
    for t in data:
        gone = np.zeros(len(t) + 2, bool)
        for a in range(len(t) - length + 1):
            if seen[t[a : a + length]] > 1:
                gone[a + 1 : a + length + 1] = True
        edges = np.flatnonzero(gone[1:] != gone[:-1]).tolist()
        kept = bytes(b for b, g in zip(t, gone[1:]) if not g)
        out.append((len(t), kept, list(zip(edges[::2], edges[1::2]))))
    return out


def made_up_texts(seed, count=60):
    rng = np.random.default_rng(seed)
    text = lambda n: "".join(rng.choice(list("abcdefgh é\U0001F600"), n))
    shared = [text(70), text(25), "ab" * 40, "z" * 90]
    texts = ["".join(text(rng.integers(0, 60)) + shared[rng.integers(4)] for _ in range(rng.integers(0, 4))) for _ in range(count)]
    return [*texts, texts[0], texts[0], None, "", "short", "z" * 24, "z" * 23]


@pytest.mark.parametrize("group", [2048, 3])
def test_matches_brute_force(spark, monkeypatch, group):
    monkeypatch.setattr(repeats, "GROUP_PIECES", group)
    monkeypatch.setattr(repeats, "TRANSFORM_BYTES", 2000)
    texts = made_up_texts(group)
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(texts)], "doc_id int, text string, row string, start int").repartition(3)
    found = {r.doc_id: (r.n_bytes, bytes(r.kept), [tuple(x) for x in r.removed]) for r in repeats.remove_repeats(docs, 24, 8).collect()}
    assert found == dict(enumerate(expected(texts, 24)))


def test_intervals_find_every_repeated_string():
    rng = np.random.default_rng(5)
    for size in (1, 2, 30, 400):
        for letters in (1, 2, 5):
            text = rng.integers(0, letters, size).astype(np.uint8)
            ring = np.tile(text, 13)
            strings = [ring[a : a + 12].tobytes() for a in range(size)]
            seen = Counter(strings)
            assert repeats.repeated_starts(text, 12).tolist() == [seen[s] > 1 for s in strings]


def test_texts_longer_than_a_slice():
    data = np.random.default_rng(6).integers(0, 4, 5_000_000).astype(np.uint8)
    at = np.array([0, 100, 100, 4_700_000, 5_000_000])
    starts = np.zeros(len(data), int)
    for start, end, _, _ in repeats.cut_pieces(data, at, 200, 64):
        starts[repeats.ranges(start, end - start - 199)] += 1
    wanted = np.zeros(len(data), int)
    for a, b in zip(at[:-1], at[1:]):
        wanted[a : max(a, b - 199)] = 1
    assert (starts == wanted).all()


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id int, text string")).count() == 0
