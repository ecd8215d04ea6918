"""Languages of small texts made up for the test."""

from __future__ import annotations

from calora.llm.language import draw, identify


def test_learned_languages_and_texts_without_letters(spark):
    known = [(f"the thing and the other {k}", "en") for k in range(9)] + [(f"der und die schöne {k}", "de") for k in range(9)] + [(None, "en"), ("x", None)]
    rows = [(1, "the other thing"), (2, "die und der"), (3, None), (4, ""), (5, "123 !?")]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    found = {r.doc_id: r.lang_pred for r in identify(docs, spark.createDataFrame(known, "text string, lang string")).collect()}
    assert found == {1: "en", 2: "de", 3: "und", 4: "und", 5: "und"}
    assert {r.lang_pred for r in identify(docs, docs.selectExpr("text", "cast(null as string) lang")).collect()} == {"und"}


def test_a_rare_language_is_learned_beside_a_large_one_and_many_copies(spark):
    rows = [(f"the old house number {k} stands on the hill", "en") for k in range(600)] + [("one and the same words over again", "en")] * 600
    known = spark.createDataFrame([*rows, ("żółć gęślą jaźń źdźbło", "pl")], "text string, lang string")
    found = identify(spark.createDataFrame([("gęślą jaźń",), ("a house on the hill",)], "text string"), known, sample=20).collect()
    assert [r.lang_pred for r in found] == ["pl", "en"]
    drawn = draw(known, 20).collect()
    assert len(drawn) == len({r.text for r in drawn}) < 300
