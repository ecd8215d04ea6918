"""Work that must not grow faster than the readings."""

from __future__ import annotations

from calora.operators import ordered
from calora.plans import  functions, rolling, windows


def test_hash_is_worked_out_once_for_each_different_id(spark, small_dir):
    plan = functions.id_hash_code(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert -1 < plan.find("Join") < plan.find("lambdafunction")


def cooling(spark, n):
    """Made-up readings of a sensor that only gets colder."""
    return spark.range(n).selectExpr("id reading_id", "'sensor' sensor_id", "946684800 + id ts", "cast(5000 - id as double) temperature", "timestamp_seconds(id) arrived_at")


def test_sliding_windows_are_dealt_to_more_tasks_as_the_table_grows(spark, small_dir, monkeypatch):
    few = windows.slide_window_max(spark, small_dir)
    monkeypatch.setattr(ordered, "TASK_ROWS", 250)
    many = windows.slide_window_max(spark, small_dir)
    assert many.rdd.getNumPartitions() >= spark.read.parquet(f"{small_dir}/readings.parquet").where("ts > 0").count() // 300
    assert many.exceptAll(few).isEmpty() and many.count() == few.count()


def test_changelog_is_counted_without_collecting_ids(spark, small_dir):
    plan = rolling.retract_changelog(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan


def sorted_passes(rows):
    return rows._jdf.queryExecution().optimizedPlan().toString().count("Window [lag(reading_id")
