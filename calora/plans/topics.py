"""Jobs over the raw records of the two CSV topics: typed parsing with failure tags,
the declared CSV table, the record values with their positions, clean ingestion,
and topic-to-topic republishing (record text, filtered CSV lines, per-id counts).

A record is identified by (topic, partition_no, record_offset); redelivered
copies of a record are collapsed before any other work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from calora.functions.formatting import csv_line, source_reading_text
from calora.functions.parsing import SENSOR_ID_RX, declared_csv, parse_for_ingest, parse_payload
from calora.functions.time import VALID_FROM, VALID_UNTIL
from calora.sources.tables import TOPIC_POSITION, topic_messages

POSITION = list(TOPIC_POSITION)
MAIN_TOPIC = "sensor-readings"


def distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records with redelivered copies collapsed (copies are exact, so a plain
    ``distinct`` hash aggregate does it)."""
    return topic_messages(spark, data_dir).distinct()


def parse_records(records: DataFrame, strict: bool = False) -> DataFrame:
    """Typed parse of each record's payload: sensor_id, ts, temperature and error.

    Lenient mode tags a malformed record with the first failure and passes it on;
    strict mode stops the job at the first malformed payload.
    """
    out = parse_payload(records.select(*POSITION, "payload")).drop("payload")
    if strict:
        # In a filter, so that the test runs whichever columns are read.
        failure = F.raise_error(F.concat(F.lit("malformed payload ("), F.col("error"), F.lit(") at "), F.concat_ws("/", *POSITION)))
        out = out.where(F.when(F.col("error").isNotNull(), failure.cast("boolean")).otherwise(True))
    return out


def parse_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of both topics, parsed or tagged with why it failed (lenient mode)."""
    return parse_records(distinct_records(spark, data_dir))


def declared_csv_readings(spark: SparkSession, data_dir: str, view: str = "sensor_csv") -> DataFrame:
    """Payloads as the headerless CSV table ``id string, time double, temp double``,
    registered under ``view`` for SQL."""
    r = distinct_records(spark, data_dir).where(F.col("payload").isNotNull())
    out = declared_csv(r.select(*POSITION, "payload")).drop("payload")
    out.createOrReplaceTempView(view)
    return spark.table(view)


def topic_values_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record values as text with their positions, each record once."""
    return distinct_records(spark, data_dir).select(*POSITION, "msg_key", F.col("payload").alias("value"), "append_time")


def ingest_parse(records: DataFrame) -> DataFrame:
    """Parse and judge records for ingestion: adds sensor_id, event_time, temperature
    and ``reason`` (null for a valid record; else the parse failure, 'sensor_id',
    'ts_range' or 'temperature')."""
    df = parse_for_ingest(records)
    secs = F.col("seconds")
    t = F.col("temperature")
    reason = (
        F.when(F.col("error").isNotNull(), F.col("error"))
        .when(~F.col("sensor_id").rlike(SENSOR_ID_RX), F.lit("sensor_id"))
        .when((secs < VALID_FROM) | (secs >= VALID_UNTIL), F.lit("ts_range"))
        .when(F.isnan(t) | (F.abs(t) == F.lit(float("inf"))), F.lit("temperature"))
    )
    # Seconds of any length can come; only those in range fit a timestamp.
    micros = F.when((secs >= VALID_FROM) & (secs < VALID_UNTIL), (secs * F.lit(1_000_000)).cast("long"))
    return df.withColumn("event_time", F.timestamp_micros(micros)).withColumn("reason", reason).drop("seconds", "error")


def ingest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid records of both topics as clean readings (batch form of the ingestion stream)."""
    out = ingest_parse(distinct_records(spark, data_dir)).where(F.col("reason").isNull())
    return out.select(*POSITION, "sensor_id", "event_time", "temperature", "append_time")


def topic_republish_text(spark: SparkSession, data_dir: str, topic: str = MAIN_TOPIC) -> DataFrame:
    """Well-formed records of ``topic`` as ``SourceReading(id,ts,temperature)`` values."""
    r = distinct_records(spark, data_dir).where(F.col("topic") == topic)
    p = parse_records(r).where(F.col("error").isNull())
    return p.select("partition_no", "record_offset", source_reading_text(F.col("sensor_id"), F.col("ts"), F.col("temperature")).alias("value"))


def topic_sensor_filter_csv(spark: SparkSession, data_dir: str, sensor: str = "sensor_1") -> DataFrame:
    """Records whose declared-CSV id is exactly ``sensor``, as ``id,temp`` CSV lines."""
    c = declared_csv_readings(spark, data_dir).where(F.col("id") == F.lit(sensor))
    return c.select(*POSITION, "id", "temp", csv_line(F.col("id"), F.col("temp")).alias("value"))


def count_snapshot_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per declared-CSV id (null ids not counted)."""
    c = declared_csv_readings(spark, data_dir).where(F.col("id").isNotNull())
    return c.groupBy("id").agg(F.count(F.lit(1)).alias("count"))


# Expected-result SQL (DuckDB) ---------------------------------------------------------
_REC = "(SELECT DISTINCT * FROM topic_messages)"
_FIELDS = """CASE WHEN payload = '' THEN ['']
     WHEN rtrim(payload, ',') = '' THEN []::VARCHAR[]
     ELSE string_split(rtrim(payload, ','), ',') END"""
_DEC = r"' *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity) *'"


def _num(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, {_DEC}) THEN TRY_CAST(trim({x}) AS DOUBLE) END"


_PARSED = f"""
WITH f AS (SELECT topic, partition_no, record_offset, payload, {_FIELDS} AS fl FROM {_REC}),
g AS (SELECT *, fl[1] AS f1,
             CASE WHEN regexp_full_match(fl[2], '[+-]?[0-9]+') THEN TRY_CAST(fl[2] AS BIGINT) END AS ts,
             {_num('fl[3]')} AS temperature
      FROM f),
h AS (SELECT *, CASE WHEN payload IS NULL THEN 'null' WHEN len(fl) < 3 THEN 'fields'
                     WHEN ts IS NULL THEN 'ts' WHEN temperature IS NULL THEN 'temperature' END AS error FROM g)
"""

PARSE_READINGS_SQL = f"""
{_PARSED}
SELECT topic, partition_no, record_offset,
       CASE WHEN error IS NULL THEN f1 END AS sensor_id, CASE WHEN error IS NULL THEN ts END AS ts,
       CASE WHEN error IS NULL THEN temperature END AS temperature, error
FROM h
"""

_CSV = f"""
WITH c AS (SELECT topic, partition_no, record_offset, string_split(payload, ',') AS fl FROM {_REC} WHERE payload IS NOT NULL)
SELECT topic, partition_no, record_offset, nullif(fl[1], '') AS id, {_num('fl[2]')} AS time, {_num('fl[3]')} AS temp FROM c
"""

DECLARED_CSV_READINGS_SQL = _CSV

TOPIC_VALUES_TEXT_SQL = f"SELECT topic, partition_no, record_offset, msg_key, payload AS value, append_time FROM {_REC}"

TOPIC_SENSOR_FILTER_CSV_SQL = f"""
WITH c AS ({_CSV})
SELECT topic, partition_no, record_offset, id, temp, id || ',' || coalesce(CASE WHEN isnan(temp) THEN 'NaN' ELSE CAST(temp AS VARCHAR) END, '') AS value
FROM c WHERE id = 'sensor_1'
"""

COUNT_SNAPSHOT_CSV_SQL = f"""
WITH c AS ({_CSV})
SELECT id, count(*) AS count FROM c WHERE id IS NOT NULL GROUP BY id
"""

INGEST_READINGS_SQL = f"""
WITH f AS (SELECT *, {_FIELDS} AS fl FROM {_REC}),
g AS (SELECT *, fl[1] AS sid,
             CASE WHEN regexp_full_match(fl[2], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST(fl[2] AS DECIMAL(38, 9)) END AS secs,
             {_num('fl[3]')} AS temp
      FROM f)
SELECT topic, partition_no, record_offset, sid AS sensor_id, make_timestamp(CAST(secs * 1000000 AS BIGINT)) AS event_time,
       temp AS temperature, append_time
FROM g
WHERE payload IS NOT NULL AND len(fl) >= 3 AND secs IS NOT NULL AND temp IS NOT NULL
  AND regexp_full_match(sid, 'sensor_[0-9]+') AND secs >= 946684800 AND secs < 4102444800
  AND NOT isnan(temp) AND NOT isinf(temp)
"""

TOPIC_REPUBLISH_TEXT_SQL = f"""
{_PARSED}
SELECT partition_no, record_offset,
       'SourceReading(' || f1 || ',' || CAST(ts AS VARCHAR) || ','
         || CASE WHEN isnan(temperature) THEN 'NaN' ELSE CAST(temperature AS VARCHAR) END || ')' AS value
FROM h WHERE error IS NULL AND topic = 'sensor-readings'
"""
