"""Jobs built on scalar, table and aggregate functions, each in a native form and a
user-function form that must agree: the scaled id hash, the lateral split of ids,
the mean temperature per sensor and the two highest temperatures per sensor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from calora.functions.hashing import java_string_hash
from calora.functions.text import jvm_split, utf16_length
from calora.operators.udfs import (
    MeanAggregate,
    SplitWords,
    TopTwo,
    aggregate_per_key,
    hash_code_udf,
    register_aggregate,
    register_hash_code,
    register_split_words,
    spread_buckets,
    table_aggregate_per_key,
)
from calora.plans.common import distinct_readings, usable_temperature
from calora.sources.tables import readings

HASH_FACTOR = 12


def id_hash_code(spark: SparkSession, data_dir: str, factor: int = HASH_FACTOR) -> DataFrame:
    """Every reading with the scaled JVM hash of its sensor id (native expression),
    worked out once for each different id.
    The same function is registered for SQL as ``hash_code``."""
    register_hash_code(spark, "hash_code", factor)
    r = readings(spark, data_dir)
    hashes = r.select("sensor_id").distinct().select("sensor_id", java_string_hash(F.col("sensor_id"), factor).alias("hash"))
    return r.select("reading_id", "sensor_id", "ts").distinct().join(hashes, "sensor_id").select("reading_id", "sensor_id", "ts", "hash")


def id_hash_code_udf(spark: SparkSession, data_dir: str, factor: int = HASH_FACTOR) -> DataFrame:
    """The same through the user function."""
    r = distinct_readings(spark, data_dir)
    return r.select("reading_id", "sensor_id", "ts", hash_code_udf(factor)(F.col("sensor_id")).alias("hash"))


def lateral_split(spark: SparkSession, data_dir: str, sep: str = "_") -> DataFrame:
    """Readings joined laterally to the parts of their sensor id, native form."""
    r = distinct_readings(spark, data_dir)
    parts = r.select("reading_id", "sensor_id", F.posexplode(jvm_split(F.col("sensor_id"), sep)).alias("pos", "word"))
    return parts.select(
        "reading_id", F.col("pos").cast("int"), F.col("sensor_id").alias("id"), "word", utf16_length(F.col("word")).alias("length")
    )


def lateral_split_udtf(spark: SparkSession, data_dir: str, sep: str = "_") -> DataFrame:
    """The same through the user table function in a lateral join."""
    register_split_words(spark)
    r = distinct_readings(spark, data_dir).select("reading_id", "sensor_id")
    joined = r.lateralJoin(SplitWords(F.col("sensor_id").outer(), F.lit(sep)))
    return joined.select("reading_id", "pos", F.col("sensor_id").alias("id"), "word", "length")


def avg_temperature_udaf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean usable temperature per sensor through the user aggregate (table-API call).
    The aggregate is registered for SQL as ``avg_temp``."""
    register_aggregate(spark, "avg_temp", MeanAggregate())
    r = distinct_readings(spark, data_dir).select("sensor_id", F.when(usable_temperature(), F.col("temperature")).alias("temperature"))
    # Every sensor gets a row; one with no usable reading has a null mean.
    out = aggregate_per_key(r, ["sensor_id"], "temperature", MeanAggregate(), "avgtemp")
    return out.select(F.col("sensor_id").alias("id"), "avgtemp")


def avg_temperature_udaf_sql(spark: SparkSession, data_dir: str, view: str = "readings_distinct", target_rows: int = 1_000_000) -> DataFrame:
    """The same aggregate called by name from SQL. Groups are spread over buckets of
    ``reading_id`` so no Python call sees a whole hot sensor; the accumulators of a
    sensor's buckets are summed and finished by the registered result function."""
    r = distinct_readings(spark, data_dir)
    r.createOrReplaceTempView(view)
    register_aggregate(spark, "avg_temp", MeanAggregate())
    buckets = spread_buckets(r.count(), target_rows)
    return spark.sql(
        f"""
        WITH parts AS (
          SELECT sensor_id, avg_temp_acc(temperature) AS acc
          FROM {view}
          WHERE temperature IS NOT NULL AND NOT isnan(temperature)
          GROUP BY sensor_id, pmod(xxhash64(reading_id), {buckets})),
        merged AS (
          SELECT sensor_id, array(sum(acc[0]), sum(acc[1])) AS acc FROM parts GROUP BY sensor_id)
        SELECT s.sensor_id AS id, avg_temp_value(m.acc) AS avgtemp
        FROM (SELECT DISTINCT sensor_id FROM {view}) s LEFT JOIN merged m ON s.sensor_id = m.sensor_id
        """
    )


def top2_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two highest usable temperatures per sensor, native form. The per-key limit is
    planned as a partial window-group limit before the shuffle, so at most two rows
    per sensor and map task are exchanged."""
    r = distinct_readings(spark, data_dir).where(usable_temperature())
    w = Window.partitionBy("sensor_id").orderBy(F.col("temperature").desc())
    ranked = r.select("sensor_id", "temperature", F.row_number().over(w).alias("rank")).where(F.col("rank") <= 2)
    return ranked.select(F.col("sensor_id").alias("id"), F.col("temperature").alias("temp"), F.col("rank").cast("int"))


def top2_per_sensor_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same through the user table aggregate."""
    r = distinct_readings(spark, data_dir).where(usable_temperature())
    out = table_aggregate_per_key(r, ["sensor_id"], "temperature", TopTwo(), [("temp", "double"), ("rank", "int")])
    return out.select(F.col("sensor_id").alias("id"), "temp", "rank")


_D = "(SELECT DISTINCT * FROM readings)"

LATERAL_SPLIT_SQL = f"""
WITH p AS (
  SELECT reading_id, sensor_id,
         CASE WHEN rtrim(sensor_id, '_') = '' AND sensor_id <> '' THEN []::VARCHAR[]
              ELSE string_split(CASE WHEN sensor_id = '' THEN '' ELSE rtrim(sensor_id, '_') END, '_') END AS parts
  FROM {_D})
SELECT reading_id, CAST(generate_subscripts(parts, 1) - 1 AS INTEGER) AS pos, sensor_id AS id,
       unnest(parts) AS word,
       CAST(length(unnest(parts)) + length(regexp_replace(unnest(parts), '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')) AS INTEGER) AS length
FROM p
"""

AVG_TEMPERATURE_UDAF_SQL = f"""
SELECT sensor_id AS id, avg(CASE WHEN temperature IS NOT NULL AND NOT isnan(temperature) THEN CAST(temperature AS DECIMAL(38, 6)) END)::DOUBLE AS avgtemp
FROM {_D} GROUP BY sensor_id
"""

TOP2_PER_SENSOR_SQL = f"""
SELECT id, temp, CAST(rank AS INTEGER) AS rank FROM (
  SELECT sensor_id AS id, temperature AS temp,
         row_number() OVER (PARTITION BY sensor_id ORDER BY temperature DESC) AS rank
  FROM {_D} WHERE temperature IS NOT NULL AND NOT isnan(temperature))
WHERE rank <= 2
"""
