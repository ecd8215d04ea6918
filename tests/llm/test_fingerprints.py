"""Fingerprints of texts made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from calora.llm.arrays import ALPHANUMERIC, word_hashes
from calora.llm.fingerprints import alike, band_terms, fingerprinter, likeness

ODD = [None, "", " ", "?!", "?!", "...", "word", "WORD", "word word", "été \U0001f600", "long " * 60_000]


def corpus(n=300):
    draw = random.Random(2)
    words = ["".join(draw.choices("abcdefgh", k=6)) for _ in range(1500)]
    return [" ".join(draw.choices(words, k=draw.randint(60, 400))) for _ in range(n)]


def table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(4)


def test_band_holds_the_terms_that_a_count_of_documents_gives(spark):
    texts = [*corpus(), *ODD]
    found = Counter(word for text in texts for word in set(re.findall(r"[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", (text or "").lower())))
    expected = [w for w, n in found.items() if math.exp(-4.5) <= n / len(texts) <= math.exp(-2)]
    assert 0 < len(expected) < len(found)
    hashes = next(word_hashes(pa.array([" ".join(expected)]), ALPHANUMERIC))[1]
    assert sorted(hashes.tolist()) == band_terms(table(spark, texts), 2.0, 4.5).tolist()


def test_edited_texts_are_alike_and_others_are_not(spark):
    texts = corpus()
    docs = table(spark, texts)
    edited = {i: text[: len(text) * 3 // 4] + texts[i - 1][-len(text) // 4 :] for i, text in enumerate(texts)}
    pairs = spark.createDataFrame([(i, texts[i], edited[i], texts[i - 1]) for i in edited], "doc_id bigint, text string, edited string, other string")
    fingerprint = fingerprinter(docs)
    near = pairs.select(*(likeness(fingerprint("text"), fingerprint(c)).alias(c) for c in ("text", "edited", "other"))).toPandas()
    assert (near["text"] == 1).all()
    assert near["edited"].mean() > 0.35 and (near["edited"] > 0.1).mean() > 0.95
    assert near["other"].mean() < 0.2 and (near["edited"] > near["other"]).mean() > 0.95


def test_equal_texts_have_equal_fingerprints_whatever_stands_around_them(spark):
    docs = table(spark, [*corpus(50), *ODD])
    fingerprint = fingerprinter(docs)
    rows = {r.doc_id: r.f for r in docs.select("doc_id", fingerprint("text").alias("f")).collect()}
    again = {r.doc_id: r.f for r in docs.orderBy("text").coalesce(1).select("doc_id", fingerprint("text").alias("f")).collect()}
    assert rows == again
    none, empty, blank, marks, same, dots, word, upper, twice = (rows[50 + i] for i in range(9))
    assert none == empty and marks == same and word == upper == twice
    assert len({empty, blank, marks, dots, word}) == 5
    assert alike(marks, dots) == alike(word, marks) == 0


def test_empty_table(spark):
    docs = table(spark, [])
    assert docs.select(fingerprinter(docs)("text")).collect() == []


def test_likeness_of_columns_is_that_of_single_fingerprints(spark):
    texts = [*corpus(40), *ODD, *("word " * n + "other" for n in (1, 2, 3)), *(" ".join(corpus(1)[0].split()[:n]) for n in (2, 3, 5, 9, 20))]
    docs = table(spark, texts)
    prints = docs.select("doc_id", fingerprinter(docs)("text").alias("f")).localCheckpoint()
    pairs = prints.crossJoin(prints.select(F.col("f").alias("g"))).select("f", "g", likeness(F.col("f"), F.col("g")).alias("near"))
    assert "Python" not in pairs._jdf.queryExecution().executedPlan().toString()
    rows = pairs.collect()
    assert [r.near for r in rows] == [alike(r.f, r.g) for r in rows]
    assert len({r.near for r in rows}) > 3
