"""Window jobs over the readings: hourly summaries, tumbling, processing-time, sliding,
session and count windows, the 10-second table window (table API and SQL) and the
three-row OVER frame (chunked form and SQL)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from calora.functions.time import valid_seconds
from calora.operators.ordered import OrderedKeys
from calora.operators.windows import (
    count_window_numbers,
    frame_values,
    max_and_last,
    session_starts,
    sliding_window_agg,
    time_window_agg,
    usable_value,
)
from calora.plans.common import DEFAULT_TARGET_ROWS, arrival_keys, distinct_readings
from calora.sources.tables import ARRIVAL_ORDER, readings

ARRIVAL = list(ARRIVAL_ORDER)


def _timed(spark: SparkSession, data_dir: str, collapse: bool = True) -> DataFrame:
    """Readings with a valid event time ``event_time``; copies collapsed unless the
    caller's aggregates are unchanged by exact copies (max, last-arrived value)."""
    r = (distinct_readings(spark, data_dir) if collapse else readings(spark, data_dir)).where(valid_seconds(F.col("ts")))
    return r.withColumn("event_time", F.timestamp_seconds("ts"))


def hourly_sensor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and UTC hour of event time: count, usable count, min/max/mean temperature."""
    r = _timed(spark, data_dir)
    t = usable_value(F.col("temperature"))
    out = time_window_agg(
        r,
        ["sensor_id"],
        "event_time",
        "1 hour",
        aggs=[
            F.count(F.lit(1)).alias("cnt"),
            F.count(t).alias("usable"),
            F.min(t).alias("min_temp"),
            F.max(t).alias("max_temp"),
            F.avg(t).alias("avg_temp"),
        ],
        start="hour_start",
        end="_hour_end",
    )
    return out.drop("_hour_end")


def tumble_window_max(spark: SparkSession, data_dir: str, size: str = "15 seconds") -> DataFrame:
    """Event-time tumbling windows: highest temperature and ts of the last-arrived reading.
    Both aggregates ignore exact copies, so redeliveries need no separate collapse."""
    r = _timed(spark, data_dir, collapse=False)
    return time_window_agg(r, ["sensor_id"], "event_time", size, aggs=max_and_last("temperature", "ts", ARRIVAL, df=r))


def proctime_window_max(spark: SparkSession, data_dir: str, size: str = "15 seconds") -> DataFrame:
    """Tumbling windows on the arrival clock: highest temperature and ts of the last reading
    (copies change neither)."""
    r = readings(spark, data_dir)
    return time_window_agg(r, ["sensor_id"], "arrived_at", size, aggs=max_and_last("temperature", "ts", ARRIVAL, df=r))


def slide_window_max(spark: SparkSession, data_dir: str, size: str = "15 seconds", slide: str = "5 seconds") -> DataFrame:
    """Event-time sliding windows: highest temperature and ts of the last-arrived reading
    (copies change neither)."""
    r = _timed(spark, data_dir, collapse=False)
    return sliding_window_agg(r, ["sensor_id"], "event_time", size, slide, aggs=max_and_last("temperature", "ts", ARRIVAL, df=r))


def _event_time_keys(df: DataFrame, target_rows: int) -> OrderedKeys:
    """Each sensor's readings in event-time order (ts, reading_id), chunked on ts."""
    return OrderedKeys.sized(df, ["sensor_id"], ["ts", "reading_id"], target_rows)


def session_window_max(spark: SparkSession, data_dir: str, gap: int = 5, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Session windows (``gap`` seconds) per sensor: highest temperature and last-arrived ts."""
    raw = readings(spark, data_dir).where(valid_seconds(F.col("ts")))
    seq = _event_time_keys(raw, target_rows)
    r = seq.drop_copies(raw, "reading_id")
    r = session_starts(r, seq, "ts", gap, raw=raw)
    out = r.groupBy("sensor_id", "session_start").agg(
        (F.max("ts") + gap).alias("_end"), *max_and_last("temperature", "ts", ARRIVAL, df=r)
    )
    return out.select(
        "sensor_id",
        F.timestamp_seconds("session_start").alias("session_start"),
        F.timestamp_seconds("_end").alias("session_end"),
        "max_temperature",
        "last_ts",
    )


def count_window_max(spark: SparkSession, data_dir: str, n: int = 5, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Count windows of ``n`` readings per sensor in arrival order; only complete windows."""
    raw = readings(spark, data_dir)
    seq = arrival_keys(raw, target_rows)
    r = seq.drop_copies(raw, "reading_id")
    r = count_window_numbers(r, seq, n, raw=raw, copies_id="reading_id")
    out = r.groupBy("sensor_id", "window_no").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(usable_value(F.col("temperature"))).alias("max_temperature"),
        F.max_by("ts", "_pos").alias("last_ts"),
        F.max_by("reading_id", "_pos").alias("last_reading_id"),
    )
    return out.where(F.col("_n") == n).select("sensor_id", "window_no", "max_temperature", "last_ts", "last_reading_id")


def table_tumble_count_avg(spark: SparkSession, data_dir: str, size: str = "10 seconds") -> DataFrame:
    """Per sensor and tumbling window: count, mean usable temperature and window end (table API)."""
    r = _timed(spark, data_dir)
    out = r.groupBy(F.col("sensor_id").alias("id"), F.window("event_time", size).alias("tw")).agg(
        F.count(F.lit(1)).alias("cnt"), F.avg(usable_value(F.col("temperature"))).alias("avg_temp")
    )
    return out.select("id", "cnt", "avg_temp", F.col("tw.end").alias("window_end"))


def table_tumble_count_avg_sql(spark: SparkSession, data_dir: str, view: str = "timed_readings") -> DataFrame:
    """The same with a tumbling group window in SQL."""
    _timed(spark, data_dir).createOrReplaceTempView(view)
    return spark.sql(
        f"""
        SELECT sensor_id AS id, count(*) AS cnt,
               avg(CASE WHEN NOT isnan(temperature) THEN temperature END) AS avg_temp,
               window(event_time, '10 seconds').end AS window_end
        FROM {view}
        GROUP BY sensor_id, window(event_time, '10 seconds')
        """
    )


def over_rows_count_avg(spark: SparkSession, data_dir: str, preceding: int = 2, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Per reading: count and mean usable temperature over it and the sensor's
    ``preceding`` readings before it in event-time order (chunked scan)."""
    r = readings(spark, data_dir).where(valid_seconds(F.col("ts")))
    seq = _event_time_keys(r, target_rows)
    r = seq.drop_copies(r, "reading_id")
    r = frame_values(r, seq, F.col("temperature"), preceding, "_frame")
    ok = F.filter("_frame", lambda x: x.isNotNull() & ~F.isnan(x))
    avg = F.when(F.size(ok) > 0, F.aggregate(ok, F.lit(0.0), lambda a, x: a + x) / F.size(ok))
    return r.select("reading_id", "sensor_id", "ts", F.size("_frame").cast("long").alias("cnt"), avg.alias("avg_temp"))


def over_rows_count_avg_sql(spark: SparkSession, data_dir: str, view: str = "timed_readings") -> DataFrame:
    """The same with a named SQL window (one window partition per sensor)."""
    _timed(spark, data_dir).createOrReplaceTempView(view)
    return spark.sql(
        f"""
        SELECT reading_id, sensor_id, ts, count(*) OVER ow AS cnt,
               avg(CASE WHEN NOT isnan(temperature) THEN temperature END) OVER ow AS avg_temp
        FROM {view}
        WINDOW ow AS (PARTITION BY sensor_id ORDER BY ts, reading_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
        """
    )


_VALID = "ts IS NOT NULL AND ts >= 946684800 AND ts < 4102444800"
_T = f"(SELECT DISTINCT * FROM readings WHERE {_VALID})"
_U = "CASE WHEN NOT isnan(temperature) THEN temperature END"
_LAST = "arg_max_null(ts, (epoch_us(arrived_at), reading_id))"

HOURLY_SENSOR_SUMMARY_SQL = f"""
SELECT sensor_id, to_timestamp(ts - ts % 3600) AS hour_start, count(*) AS cnt, count({_U}) AS usable,
       min({_U}) AS min_temp, max({_U}) AS max_temp, avg(CAST({_U} AS DECIMAL(38, 6)))::DOUBLE AS avg_temp
FROM {_T} GROUP BY sensor_id, ts - ts % 3600
"""
TUMBLE_WINDOW_MAX_SQL = f"""
SELECT sensor_id, to_timestamp(ts - ts % 15) AS window_start, to_timestamp(ts - ts % 15 + 15) AS window_end,
       max({_U}) AS max_temperature, {_LAST} AS last_ts
FROM {_T} GROUP BY sensor_id, ts - ts % 15
"""
PROCTIME_WINDOW_MAX_SQL = f"""
WITH r AS (SELECT *, epoch_us(arrived_at) // 15000000 * 15000000 AS ws FROM (SELECT DISTINCT * FROM readings))
SELECT sensor_id, make_timestamp(ws) AS window_start, make_timestamp(ws + 15000000) AS window_end,
       max({_U}) AS max_temperature, {_LAST} AS last_ts
FROM r GROUP BY sensor_id, ws
"""
SLIDE_WINDOW_MAX_SQL = f"""
WITH r AS (SELECT t.*, ts - ts % 5 - k * 5 AS ws FROM {_T} t, (VALUES (0), (1), (2)) v(k))
SELECT sensor_id, to_timestamp(ws) AS window_start, to_timestamp(ws + 15) AS window_end,
       max({_U}) AS max_temperature, {_LAST} AS last_ts
FROM r GROUP BY sensor_id, ws
"""
SESSION_WINDOW_MAX_SQL = f"""
WITH o AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY sensor_id ORDER BY ts, reading_id) <= 5 THEN 0 ELSE 1 END AS brk FROM {_T}),
s AS (SELECT *, sum(brk) OVER (PARTITION BY sensor_id ORDER BY ts, reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM o)
SELECT sensor_id, to_timestamp(min(ts)) AS session_start, to_timestamp(max(ts) + 5) AS session_end,
       max({_U}) AS max_temperature, {_LAST} AS last_ts
FROM s GROUP BY sensor_id, sid
"""
COUNT_WINDOW_MAX_SQL = f"""
WITH n AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY arrived_at, reading_id) AS pos FROM (SELECT DISTINCT * FROM readings))
SELECT sensor_id, (pos - 1) // 5 + 1 AS window_no, max({_U}) AS max_temperature,
       arg_max_null(ts, pos) AS last_ts, arg_max_null(reading_id, pos) AS last_reading_id
FROM n GROUP BY sensor_id, (pos - 1) // 5 + 1 HAVING count(*) = 5
"""
TABLE_TUMBLE_COUNT_AVG_SQL = f"""
SELECT sensor_id AS id, count(*) AS cnt, avg(CAST({_U} AS DECIMAL(38, 6)))::DOUBLE AS avg_temp,
       to_timestamp(ts - ts % 10 + 10) AS window_end
FROM {_T} GROUP BY sensor_id, ts - ts % 10
"""
OVER_ROWS_COUNT_AVG_SQL = f"""
SELECT reading_id, sensor_id, ts, count(*) OVER ow AS cnt, avg({_U}) OVER ow AS avg_temp
FROM {_T}
WINDOW ow AS (PARTITION BY sensor_id ORDER BY ts, reading_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""
