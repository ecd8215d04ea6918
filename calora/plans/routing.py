"""Reading-level jobs: counts per sensor, redelivery collapse, validation, threshold
filters, SQL over a view, branch routing, merged branch shapes and bag union."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from calora.functions.parsing import SENSOR_ID_RX
from calora.functions.time import VALID_FROM, VALID_UNTIL, epoch_to_timestamp
from calora.operators.routing import above, chained_filters, side_output, split_select
from calora.operators.udfs import ThresholdFilter
from calora.plans.common import distinct_readings
from calora.sources.tables import readings

HIGH_AT = 30.0
READING_COLUMNS = ["reading_id", "sensor_id", "ts", "temperature", "arrived_at"]


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct readings per sensor id (exact text)."""
    r = readings(spark, data_dir)
    return r.groupBy(F.col("sensor_id").alias("id")).agg(F.count_distinct("reading_id").alias("count"))


def dedupe_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading once: redelivered copies (same ``reading_id``) collapsed."""
    return distinct_readings(spark, data_dir).select(*READING_COLUMNS)


def validity_reason() -> F.Column:
    """The first validity rule a reading breaks, or null when it is valid."""
    ts, t = F.col("ts"), F.col("temperature")
    return (
        F.when(~F.col("sensor_id").rlike(SENSOR_ID_RX), F.lit("sensor_id"))
        .when(ts.isNull(), F.lit("ts_null"))
        .when((ts < VALID_FROM) | (ts >= VALID_UNTIL), F.lit("ts_range"))
        .when(t.isNull(), F.lit("temperature_null"))
        .when(F.isnan(t), F.lit("temperature_nan"))
    )


def validate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct reading with the reason it fails validation (null when valid)."""
    return distinct_readings(spark, data_dir).select(*READING_COLUMNS, validity_reason().alias("reason"))


QUALITY_REASONS = ("sensor_id", "ts_null", "ts_range", "temperature_null", "temperature_nan")


def sensor_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data quality per sensor id (exact text): distinct readings, how many are valid,
    and how many fail on each validation rule (first failing rule counts). A grouped
    aggregate combined before its shuffle, so a hot sensor costs one row per task."""
    judged = validate_readings(spark, data_dir)
    reason = F.col("reason")
    counts = [F.count(F.lit(1)).alias("readings"), F.count(F.when(reason.isNull(), 1)).alias("valid")]
    counts += [F.count(F.when(reason == r, 1)).alias("bad_id" if r == "sensor_id" else r) for r in QUALITY_REASONS]
    return judged.groupBy("sensor_id").agg(*counts)


def chained_threshold_filters(spark: SparkSession, data_dir: str, thresholds: tuple[int, ...] = (20, 30, 35)) -> DataFrame:
    """Readings hotter than 20, then 30, then 35 degrees through chained user filters,
    one row per stage and kept reading. Each filter's native condition is chained, so
    the whole chain is one pass evaluated on the JVM."""
    r = distinct_readings(spark, data_dir).select("reading_id", "sensor_id", "temperature")
    stages = [(t, ThresholdFilter("temperature", t).condition()) for t in thresholds]
    return chained_filters(r, stages, "threshold").select(
        F.col("threshold").cast("int"), "reading_id", "sensor_id", "temperature"
    )


def sensor_filter_expr(spark: SparkSession, data_dir: str, sensor: str = "sensor_1") -> DataFrame:
    """``(id, temperature)`` of one sensor with column expressions."""
    r = readings(spark, data_dir).where(F.col("sensor_id") == F.lit(sensor)).dropDuplicates(["reading_id"])
    return r.select(F.col("sensor_id").alias("id"), "temperature")


def sensor_filter_sql(spark: SparkSession, data_dir: str, sensor: str = "sensor_1", view: str = "sensor_readings") -> DataFrame:
    """``(id, temperature)`` of one sensor through SQL over a registered view."""
    distinct_readings(spark, data_dir).select(F.col("sensor_id").alias("id"), "temperature").createOrReplaceTempView(view)
    return spark.sql(f"SELECT id, temperature FROM {view} WHERE id = :sensor", args={"sensor": sensor})


def _high_low_tags() -> F.Column:
    return F.array(F.when(above(F.col("temperature"), HIGH_AT), F.lit("high")).otherwise(F.lit("low")))


def split_select_tags(spark: SparkSession, data_dir: str, branches: tuple[str, ...] = ("high", "low", "all")) -> DataFrame:
    """Readings tagged high (> 30) or low and selected by tag name; 'all' names no tag."""
    r = distinct_readings(spark, data_dir).select("reading_id", "sensor_id", "temperature")
    return split_select(r, _high_low_tags(), list(branches))


def union_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bag union of the high, low and all branches of every stored row (copies included)."""
    r = readings(spark, data_dir)
    return split_select(r, _high_low_tags(), ["high", "low", "all"]).select(*READING_COLUMNS)


def side_output_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings above 30 degrees to 'main', all others to 'side'."""
    r = distinct_readings(spark, data_dir).select("reading_id", "sensor_id", "ts", "temperature")
    return side_output(r, above(F.col("temperature"), HIGH_AT))


def connect_warning_healthy(spark: SparkSession, data_dir: str) -> DataFrame:
    """High readings as (id, temperature, 'warning'), the others as (id, 'healthy')."""
    r = distinct_readings(spark, data_dir)
    high = above(F.col("temperature"), HIGH_AT)
    return r.select(
        "reading_id",
        F.col("sensor_id").alias("id"),
        F.when(high, F.col("temperature")).alias("temperature"),
        F.when(high, F.lit("warning")).otherwise(F.lit("healthy")).alias("status"),
    )


def event_time_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with ``event_time`` from epoch seconds, declared as event time (1 s delay)."""
    r = distinct_readings(spark, data_dir)
    out = r.select("reading_id", "sensor_id", "temperature", epoch_to_timestamp(F.col("ts")).alias("event_time"))
    return out.withWatermark("event_time", "1 second")


_D = "(SELECT DISTINCT * FROM readings)"
_HIGH = "coalesce(temperature > 30 AND NOT isnan(temperature), false)"

GROUP_COUNT_SQL = "SELECT sensor_id AS id, count(DISTINCT reading_id) AS count FROM readings GROUP BY sensor_id"
DEDUPE_REDELIVERIES_SQL = f"SELECT reading_id, sensor_id, ts, temperature, arrived_at FROM {_D}"
VALIDATE_READINGS_SQL = f"""
SELECT reading_id, sensor_id, ts, temperature, arrived_at,
  CASE WHEN NOT regexp_full_match(sensor_id, 'sensor_[0-9]+') THEN 'sensor_id'
       WHEN ts IS NULL THEN 'ts_null'
       WHEN ts < {VALID_FROM} OR ts >= {VALID_UNTIL} THEN 'ts_range'
       WHEN temperature IS NULL THEN 'temperature_null'
       WHEN isnan(temperature) THEN 'temperature_nan' END AS reason
FROM {_D}
"""
CHAINED_THRESHOLD_FILTERS_SQL = f"""
SELECT t.threshold, r.reading_id, r.sensor_id, r.temperature
FROM {_D} r, (VALUES (20), (30), (35)) t(threshold)
WHERE r.temperature > t.threshold AND NOT isnan(r.temperature)
"""
SENSOR_FILTER_SQL_SQL = f"SELECT sensor_id AS id, temperature FROM {_D} WHERE sensor_id = 'sensor_1'"
SPLIT_SELECT_TAGS_SQL = f"""
SELECT CASE WHEN {_HIGH} THEN 'high' ELSE 'low' END AS branch, reading_id, sensor_id, temperature FROM {_D}
"""
UNION_BRANCHES_SQL = "SELECT reading_id, sensor_id, ts, temperature, arrived_at FROM readings"
SIDE_OUTPUT_SPLIT_SQL = f"""
SELECT CASE WHEN {_HIGH} THEN 'main' ELSE 'side' END AS output, reading_id, sensor_id, ts, temperature FROM {_D}
"""
CONNECT_WARNING_HEALTHY_SQL = f"""
SELECT reading_id, sensor_id AS id, CASE WHEN {_HIGH} THEN temperature END AS temperature,
       CASE WHEN {_HIGH} THEN 'warning' ELSE 'healthy' END AS status FROM {_D}
"""
EVENT_TIME_TABLE_SQL = f"""
SELECT reading_id, sensor_id, temperature,
       CASE WHEN ts >= {VALID_FROM} AND ts < {VALID_UNTIL} THEN to_timestamp(ts) END AS event_time FROM {_D}
"""
SENSOR_QUALITY_REPORT_SQL = f"""
WITH v AS ({VALIDATE_READINGS_SQL})
SELECT sensor_id, count(*) AS readings, count(*) FILTER (WHERE reason IS NULL) AS valid,
       count(*) FILTER (WHERE reason = 'sensor_id') AS bad_id,
       count(*) FILTER (WHERE reason = 'ts_null') AS ts_null,
       count(*) FILTER (WHERE reason = 'ts_range') AS ts_range,
       count(*) FILTER (WHERE reason = 'temperature_null') AS temperature_null,
       count(*) FILTER (WHERE reason = 'temperature_nan') AS temperature_nan
FROM v GROUP BY sensor_id
"""
