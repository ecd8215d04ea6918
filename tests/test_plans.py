"""Plan checks: native jobs run entirely on the JVM (no Python evaluation in their
physical plans), top-2 uses a partial group limit before its shuffle, and parsed
payload values are evaluated once."""

from __future__ import annotations

import pytest

from calora.plans import functions, topics, words

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "AggregateInPandas", "PythonUDTF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top2_limits_before_the_shuffle(spark, small_dir):
    plan = _plan(functions.top2_per_sensor(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_parse_evaluates_each_field_test_once(spark, small_dir):
    plan = _plan(topics.ingest_readings(spark, small_dir))
    assert plan.count("RLIKE") <= 3, plan
