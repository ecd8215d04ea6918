"""Likelihood of small texts made up for the test."""

from __future__ import annotations

import random

import numpy as np

from calora.llm.likelihood import learn, new_weights, predict, scored, train


def test_steps_follow_the_gradient():
    draw = np.random.default_rng(1)
    w, seen = new_weights(), {name: np.zeros_like(part) for name, part in new_weights().items()}
    codes, around = np.sort(draw.integers(0, 4096, 50)), draw.integers(0, 4097, (4, 50))
    before = predict(w, codes, around)[0].mean()
    assert abs(before + np.log(4096)) < 1e-3
    for _ in range(30):
        learn(w, seen, codes, around, 0.1)
    assert predict(w, codes, around)[0].mean() > before / 2


def test_held_out_order_beats_shuffled_words(spark):
    draw = random.Random(2)
    phrases = ["the cat sat on the mat", "a dog ran over the hill", "rain fell all day in town"]
    line = lambda: " ".join(draw.choice(phrases) for _ in range(40))
    docs = spark.createDataFrame([(i, line(), "x") for i in range(400)], "doc_id int, text string, score string")
    held_out = [line() for _ in range(20)]
    mixed = [" ".join(draw.sample(t.split(), len(t.split()))) for t in held_out]
    rows = [(i, t) for i, t in enumerate(held_out + mixed)] + [(100, None), (101, ""), (102, " \n"), (103, "the"), (104, "the cat " * 20_000)]
    found = {r.doc_id: r for r in scored(spark.createDataFrame(rows, "doc_id int, text string"), train(docs.repartition(2))).collect()}
    assert sum(found[i].score > found[i + 20].score for i in range(20)) == 20
    assert all(found[i].n_words == 0 and found[i].log_likelihood == 0 and found[i].score is None for i in (100, 101, 102))
    assert found[103].n_words == 1 and found[104].n_words == 40_000 and found[104].score < 0


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, None)], "doc_id int, text string")
    assert [r.n_words for r in scored(docs, train(docs)).collect()] == [0]
    assert scored(docs.limit(0), train(docs.limit(0))).count() == 0
