"""Column expressions on small made-up inputs, including odd text."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from calora.functions.hashing import java_string_hash, java_string_hash_py
from calora.functions.parsing import declared_csv, parse_for_ingest, parse_payload
from calora.functions.text import jvm_split, utf16_length
from calora.operators.udfs import jvm_split_py

TEXTS = ["", " ", "   ", "a", " a", "a ", " a  b ", "a\tb", "x__y_", "___", "é", "\U0001f600", "a ", "sensor_10"]


def test_split_matches_jvm_rules(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "s string")
    got = {r.s: list(r.t) for r in df.select("s", jvm_split(F.col("s"), " ").alias("t")).collect()}
    for t in TEXTS:
        assert got[t] == jvm_split_py(t, " "), t
    assert got[""] == [""] and got["   "] == [] and got[" a  b "] == ["", "a", "", "b"]


def test_utf16_length_and_hash(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "s string")
    rows = df.select("s", utf16_length(F.col("s")).alias("n"), java_string_hash(F.col("s"), 12).alias("h")).collect()
    for r in rows:
        assert r.n == len(r.s.encode("utf-16-le")) // 2
        assert r.h == java_string_hash_py(r.s, 12)
    by = {r.s: r.h for r in rows}
    assert by["sensor_10"] == 1355364656
    assert by["\U0001f600"] == 21274788
    assert java_string_hash_py("sensor_1", 12) == -2034488560


# Made-up payloads for the test, covering the malformed shapes a topic may carry.
PAYLOADS = [
    ("sensor_1,1772409600,30.5", ("sensor_1", 1772409600, 30.5, None)),
    (" sensor_1 , 1772409600 , 5.7 ", (None, None, None, "ts")),
    ("sensor_1,1772409600, 5.7 ", ("sensor_1", 1772409600, 5.7, None)),
    ("sensor_1,1772414757.556,5.4", (None, None, None, "ts")),
    ("sensor_1,1772409600,n/a", (None, None, None, "temperature")),
    ("sensor_1,1772409600,NaN", ("sensor_1", 1772409600, float("nan"), None)),
    ("sensor_1,1772409600,30.9e1", ("sensor_1", 1772409600, 309.0, None)),
    ("sensor_1,1772409600,18.7,,", ("sensor_1", 1772409600, 18.7, None)),
    ("sensor_1,1772409600,10.1,v2", ("sensor_1", 1772409600, 10.1, None)),
    ("sensor_1,1772409600", (None, None, None, "fields")),
    ("sensor_1;1772409600;13.5", (None, None, None, "fields")),
    (",,,", (None, None, None, "fields")),
    ("", (None, None, None, "fields")),
    (None, (None, None, None, "null")),
    ("﻿sensor_1,1772409600,1.0", ("﻿sensor_1", 1772409600, 1.0, None)),
    ("sensor_1,99999999999999999999,1.0", (None, None, None, "ts")),
    ("sensor_1,2026-03-02T01:01:00,13.7", (None, None, None, "ts")),
]


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def test_strict_parse(spark):
    df = spark.createDataFrame([(p,) for p, _ in PAYLOADS], "payload string")
    got = {r.payload: (r.sensor_id, r.ts, r.temperature, r.error) for r in parse_payload(df).collect()}
    for p, want in PAYLOADS:
        assert all(_same(x, y) for x, y in zip(got[p], want)), (p, got[p], want)


def test_declared_csv_and_ingest(spark):
    df = spark.createDataFrame([(" sensor_1 , 1772412350 , 5.7 ",), ("sensor_1,1772414757.556,n/a",), ("x",), (",1,2",)], "payload string")
    got = {r.payload: (r.id, r.time, r.temp) for r in declared_csv(df).collect()}
    assert got[" sensor_1 , 1772412350 , 5.7 "] == (" sensor_1 ", 1772412350.0, 5.7)
    assert got["sensor_1,1772414757.556,n/a"] == ("sensor_1", 1772414757.556, None)
    assert got["x"] == ("x", None, None)
    assert got[",1,2"] == (None, 1.0, 2.0)
    ing = {r.payload: (r.sensor_id, str(r.seconds), r.error) for r in parse_for_ingest(df).collect()}
    assert ing["sensor_1,1772414757.556,n/a"] == (None, "None", "temperature")


@pytest.mark.parametrize("text", TEXTS)
def test_split_py_keeps_inner_empty_parts(text):
    parts = jvm_split_py(text, "_")
    assert not parts or parts[-1] != "" or parts == [""]
