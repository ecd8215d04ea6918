"""Licence notices in small texts made up for the test."""

from __future__ import annotations

from calora.llm.licences import TEMPLATES, licence_notices


def found(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    return [[(n.licence, t[n.start : n.end], n.changed) for n in r.notices] for t, r in zip(texts, sorted(licence_notices(docs).collect()))]


def test_every_template_is_found_between_other_words(spark):
    texts = [f"Some words before it.\nThis is {wording}.\nAnd more words." for _, wording in TEMPLATES]
    for (licence, wording), got in zip(TEMPLATES, found(spark, texts)):
        assert [(n[0], n[2]) for n in got] == [(licence, "")], wording
        assert got[0][1] == wording


def test_versions_changes_and_odd_texts(spark):
    long = "word " * 50_000
    got = found(spark, [
        "",
        "We ask for permission and a license to drive.",
        "licensed under the GNU General Public License, version 4",
        "Permission is hereby granted, FREE of charge, to any person\n obtaining one copy of this software and associated documentation files",
        long + "Released under the MIT License. Licensed under CC BY-NC 4.0." + long,
        "license " * 300,
    ])
    assert got[:3] == [[], [], []]
    assert [(n[0], n[2]) for n in got[3]] == [("MIT", "-a +one")]
    assert [n[0] for n in got[4]] == ["MIT", "CC-BY-NC-4.0"]
    assert got[5] == []


def test_null_text_and_empty_table(spark):
    docs = spark.createDataFrame([(1, None, 5)], "doc_id int, text string, notices int")
    assert [r.notices for r in licence_notices(docs).collect()] == [[]]
    assert licence_notices(docs.limit(0)).count() == 0
