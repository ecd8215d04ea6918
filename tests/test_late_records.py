"""Streams keep records that come long after newer ones, and jobs keep tables that were there before."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from calora.plans import topics


def test_payloads_of_any_length_of_seconds(spark):
    payloads = ["sensor_1," + "9" * 20 + ",20.5", "sensor_1," + "9" * 40 + ",20.5", "sensor_1,1772410000,20.5"]
    rows = [("t", 0, k, None, p, None) for k, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, "topic string, partition_no int, record_offset bigint, msg_key string, payload string, append_time timestamp")
    assert [r.reason is None for r in topics.ingest_parse(df).orderBy("record_offset").collect()] == [False, False, True]
    with pytest.raises(Exception, match="malformed payload"):
        topics.parse_records(df.withColumn("payload", F.lit("x")), strict=True).count()
