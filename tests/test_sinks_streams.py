"""Sinks, stream replays with restarts, and user functions against their native twins."""

from __future__ import annotations

import glob
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F
from calora.plans import functions, routing
from calora.sinks import relational
from calora.sinks.files import read_csv, write_csv
from calora.sinks.keyed import KeyedDeltaTable
from tests.compare import assert_same_rows, spark_rows


def test_hash_udf_agrees_with_native_and_sql(spark, small_dir):
    native = spark_rows(functions.id_hash_code(spark, small_dir))
    assert_same_rows(native, spark_rows(functions.id_hash_code_udf(spark, small_dir)))
    functions.id_hash_code(spark, small_dir)
    row = spark.sql("SELECT hash_code('sensor_1') AS h").first()
    assert row.h == -2034488560


def test_csv_round_trip_keeps_text_exactly(spark, tmp_path):
    # Made-up ids with the odd white space and quotes a feed may carry.
    df = spark.createDataFrame([(" sensor_1\t", 1.5), ('"q"', None), ("sensor_2 ", float("nan"))], "id string, t double")
    path = str(tmp_path / "csv")
    write_csv(df, path)
    back = read_csv(spark, path, "id string, t double")
    assert sorted(spark_rows(back), key=str) == sorted(spark_rows(df), key=str)


def test_keyed_delta_table_replay_is_idempotent(spark, tmp_path):
    table = KeyedDeltaTable(str(tmp_path / "t"), ["k"], ["n"])
    b0 = spark.createDataFrame([("a", 2), ("b", 1)], "k string, n long")
    b1 = spark.createDataFrame([("a", 3)], "k string, n long")
    table.write_delta(b0, 0)
    table.write_delta(b1, 1)
    table.write_delta(b1, 1)  # a replayed batch
    base = spark.createDataFrame([("a", 100), ("z", 7)], "k string, n long")
    got = sorted(spark_rows(table.read(spark, "k string, n long", base=base)))
    assert got == [("a", 5), ("b", 1), ("z", 7)]


def test_jdbc_merge_upsert_with_embedded_database(spark, tmp_path):
    # An embedded database in the test's own folder, with made-up rows.
    url = f"jdbc:derby:{tmp_path}/db;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    relational.create_if_missing(spark, url, "SENSOR_LATEST", "CREATE TABLE SENSOR_LATEST (SENSOR_ID VARCHAR(700) PRIMARY KEY, TEMPERATURE DOUBLE)", props)
    relational.create_if_missing(spark, url, "SENSOR_LATEST", "CREATE TABLE SENSOR_LATEST (SENSOR_ID VARCHAR(700) PRIMARY KEY, TEMPERATURE DOUBLE)", props)
    relational.append(spark.createDataFrame([("sensor_1", 1.0), ("sensor_9", None)], "SENSOR_ID string, TEMPERATURE double"), url, "SENSOR_LATEST", props)
    batch = spark.createDataFrame([("sensor_1", 30.9), ("sensor_2", 6.7)], "SENSOR_ID string, TEMPERATURE double")
    relational.merge_upsert(spark, batch, url, "SENSOR_LATEST", ["SENSOR_ID"], ["TEMPERATURE"], props)
    relational.merge_upsert(spark, batch, url, "SENSOR_LATEST", ["SENSOR_ID"], ["TEMPERATURE"], props)
    got = sorted(spark_rows(relational.read(spark, url, "SENSOR_LATEST", props)), key=str)
    assert got == sorted([("sensor_1", 30.9), ("sensor_2", 6.7), ("sensor_9", None)], key=str)


def test_user_row_filters_agree_with_the_native_chain(spark, small_dir):
    from calora.operators.udfs import ThresholdFilter, apply_row_function

    r = routing.dedupe_redeliveries(spark, small_dir).select("reading_id", "sensor_id", "temperature")
    schema = "reading_id long, sensor_id string, temperature double"
    kept = r
    native = routing.chained_threshold_filters(spark, small_dir)
    for t in (20, 30, 35):
        kept = apply_row_function(kept, ThresholdFilter("temperature", t), schema)
        want = sorted(x.reading_id for x in native.where(F.col("threshold") == t).collect())
        assert sorted(x.reading_id for x in kept.collect()) == want


def test_literal_rows_of_mixed_types(spark):
    from calora.sources.tables import from_rows

    # Made-up records of mixed shapes and types, for the test only.
    df = from_rows(spark, [("probe_a", 12, 1.5), ("probe_b",), (1, None, "x")])
    assert df.columns == ["c0", "c1", "c2"]
    assert [tuple(r) for r in df.collect()] == [("probe_a", "12", "1.5"), ("probe_b", None, None), ("1", None, "x")]
