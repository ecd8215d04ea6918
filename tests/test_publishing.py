"""Output topics, quarantines and tables are read back from what the jobs wrote."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from calora.plans import functions, publishing, topics
from calora.sinks.files import read_csv, write_csv
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import duck


@pytest.mark.parametrize("slices,target_rows", [(1, 100), (4, 1_000_000)])
def test_output_topic_keeps_the_order_of_each_partition(spark, odd_dir, slices, target_rows):
    ledger = publishing.republished_text(spark, odd_dir, slices=slices, target_rows=target_rows)
    rows = ledger.read("topic", "partition_no int, record_offset bigint, value string, offset bigint")
    assert_same_rows(spark_rows(rows.drop("offset")), duck_rows(duck(odd_dir), topics.TOPIC_REPUBLISH_TEXT_SQL))
    for partition in {r.partition_no for r in rows.select("partition_no").distinct().collect()}:
        own = sorted((r.offset, r.record_offset) for r in rows.where(F.col("partition_no") == partition).collect())
        assert [o for o, _ in own] == list(range(len(own)))
        assert [s for _, s in own] == sorted(s for _, s in own)
    rejected = ledger.read("quarantine", publishing.REJECTED)
    records = topics.distinct_records(spark, odd_dir).where(F.col("topic") == topics.MAIN_TOPIC)
    assert rejected.where("reason is not null").count() == rejected.count() == records.count() - rows.count() > 0


def test_filtered_lines_reach_their_topic(spark, odd_dir):
    assert_same_rows(spark_rows(publishing.topic_sensor_filter_csv(spark, odd_dir)), duck_rows(duck(odd_dir), topics.TOPIC_SENSOR_FILTER_CSV_SQL))


def test_user_mean_is_callable_from_sql(spark, small_dir):
    functions.avg_temperature_udaf(spark, small_dir)
    assert spark.sql("SELECT avg_temp(t) AS mean FROM VALUES (1.0D), (2.0D), (6.0D), (NULL) AS v(t)").first().mean == 3.0


def test_byte_order_mark_survives_a_csv_file(spark, tmp_path):
    # Ids made up for the test: one begins with a byte-order mark.
    rows = [("\ufeffsensor_1", 1), ("sensor_1", 2)]
    write_csv(spark.createDataFrame(rows, "id string, count bigint").coalesce(1), f"{tmp_path}/csv", quote_all=True)
    assert sorted(map(tuple, read_csv(spark, f"{tmp_path}/csv", "id string, count bigint").collect())) == sorted(rows)
