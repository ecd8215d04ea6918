"""Document operators against brute force on small rows made up for the tests."""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pytest

from calora.llm import decontamination, disclosure, packing, shingle_join, toxicity

WORDS = [f"word{k}" for k in range(400)]
BASE = " ".join(WORDS[:200])
TEXTS = [BASE, BASE, BASE.replace("word7 ", "other ").upper(), " ".join(WORDS[200:]), "two words", "Two  WORDS", "", None, " \t\n", "word " * 3000, "\U0001F600 ünï"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(k, t, "x", None) for k, t in enumerate(TEXTS)], "doc_id bigint, text string, n_shingles string, spans string").cache()


def test_groups_match_brute_force(docs):
    def shingles(text):
        words = re.findall(r"[^ \t-\r]+", (text or "").lower())
        return {tuple(words[a : a + 3]) for a in range(len(words) - 2)} if len(words) > 2 else {tuple(words)} - {()}

    sets, group = [shingles(t) for t in TEXTS], list(range(len(TEXTS)))
    for _ in TEXTS:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 90 * len(x | y):
                    group[a] = min(group[a], group[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.near_duplicate_groups(docs, 3, 90).collect()}
    assert found == {k: (len(x), group[k]) for k, x in enumerate(sets)}


def test_passages_and_short_items(spark, docs):
    items = [(7, " ".join(WORDS[50:62])), (8, "TWO, words"), (9, None), (None, "..."), (10, " ".join(WORDS[100:109]) + " no")]
    found = decontamination.benchmark_overlap(docs, spark.createDataFrame(items, "item_id bigint, text string"), block_chars=20)
    hits = {r.doc_id: (r.n_hit, r["items"]) for r in found.collect()}
    assert hits[0] == hits[1] == hits[2] == (12, ["7"])
    assert hits[4] == hits[5] == (2, ["8"])
    assert all(hits[k] == (0, []) for k in (3, 6, 7, 8, 9, 10))


def test_personal_data_is_replaced(spark):
    rows = [(1, "mail a@b.example now"), (2, "card 4111 1111 1111 1111, not 4111 1111 1111 1112"), (3, None), (4, "at 10.0.0.1 or 999.1.1.1"), (5, "")]
    found = {r.doc_id: r.clean_text for r in disclosure.sanitise(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert found == {1: "mail [email] now", 2: "card [card], not 4111 1111 1111 1112", 3: None, 4: "at [ip] or 999.1.1.1", 5: ""}


def test_a_term_that_stands_with_one_value_alone_goes(spark):
    rows = [(k, f"text {k} by Zorblatt a@b.example and others") for k in range(4)] + [(9 + k, f"others and more by {k} text") for k in range(9)]
    found = disclosure.sanitise(spark.createDataFrame(rows, "doc_id bigint, text string")).where("doc_id = 0").first()
    assert found.clean_text == "text 0 by [term] [email] and others"


def test_a_disclosing_term_goes_wherever_it_stands_in_the_text(spark):
    far = "filler and more of it " * 10
    texts = [f"\u0130 {k} by Zorblatt a@b.example, zorblatt! {far}ZORBLATT zorblatts" for k in range(4)] + [f"filler and more of it by {k}" for k in range(9)]
    found = disclosure.sanitise(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).where("doc_id = 0").first()
    assert found.clean_text == f"\u0130 0 by [term] [email], [term]! {far}[term] zorblatts"
    assert [texts[0][s.start : s.end].lower() for s in found.spans] == ["zorblatt", "a@b.example", "zorblatt", "zorblatt"]


def test_copies_of_a_text_count_once_for_a_term(spark):
    texts = [f"text {k} by Zorblatt a@b.example and others" for k in [0] * 50 + [1, 2]] + [f"others and more by {k} text" for k in range(9)]
    found = disclosure.sanitise(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).where("doc_id = 0").first()
    assert found.clean_text == "text 0 by [term] [email] and others"


def test_packing_round_trip(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, texts, sequences = Tokenizer.from_file(path), {}, {}
    for r in packing.pack(docs, path, end_id=2, capacity=512).collect():
        ids = np.frombuffer(r.tokens, "<u4").tolist()
        texts.setdefault(r.doc_id, []).append((r.start, ids))
        sequences.setdefault(r.sequence_id, []).append((r.offset, len(ids)))
    for k, text in enumerate(TEXTS):
        assert [i for _, ids in sorted(texts[k]) for i in ids] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    for pieces in sequences.values():
        total = 0
        for offset, length in sorted(pieces):
            assert offset == total
            total += length
        assert total <= 512


def test_fullest_window_matches_every_choice():
    for lengths, room in (([5, 5, 7, 9], 17), ([3, 3, 3, 8], 10), ([4], 3), ([2, 6, 6], 14)):
        counts = {n: lengths.count(n) for n in lengths}
        sums = {sum(n for k, n in enumerate(lengths) if pick >> k & 1) for pick in range(1 << len(lengths))}
        taken = packing.fullest(counts, room)
        assert sum(taken) == max(s for s in sums if s <= room) and all(taken.count(n) <= counts[n] for n in taken)


def test_toxicity_on_made_up_insults(spark):
    rng = np.random.default_rng(1)
    text = lambda bad: " ".join([*rng.choice(WORDS, 30), *(["blorgh"] if bad else [])])
    labels = np.arange(300) % 5 == 0
    model = toxicity.train([text(bad) for bad in labels], labels)
    rows = [(1, "a blorgh here"), (2, "a blor*gh here"), (3, "word1 word2"), (4, None), (5, "")]
    scores = {r.doc_id: r.toxicity for r in toxicity.toxicity(spark.createDataFrame(rows, "doc_id int, text string"), model).collect()}
    assert scores[1] >= 0.7 > scores[3] and scores[2] > scores[3] and scores[4] == scores[5] < 0.7


def test_a_text_full_of_words_that_others_hold_singly_is_toxic():
    rng = np.random.default_rng(1)
    text = lambda n: " ".join([*rng.choice(WORDS, 60), *(f"unkraut{end}" for end in rng.choice(WORDS, n))])
    labels = np.arange(600) % 5 == 0
    model = toxicity.train([text(4 if bad else int(k % 10 == 1)) for k, bad in enumerate(labels)], labels)
    scores = model.score(*toxicity.signals(model, pa.array([text(4), text(1), text(0), None])))
    assert scores[0] >= 0.7 > max(scores[1:])


def test_empty_table(docs):
    none = docs.where("doc_id < 0")
    assert shingle_join.near_duplicate_groups(none).count() == 0
    assert disclosure.sanitise(none).count() == 0
    assert packing.pack(none, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 2).count() == 0
    assert decontamination.benchmark_overlap(none, docs.selectExpr("doc_id item_id", "text")).count() == 0
