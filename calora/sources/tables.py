"""Readers for the feed's stored tables, each with a declared schema (nothing is inferred)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

READINGS_SCHEMA = "reading_id bigint, sensor_id string, ts bigint, temperature double, arrived_at timestamp"
TOPIC_SCHEMA = (
    "topic string, partition_no int, record_offset bigint, msg_key string, payload string, append_time timestamp"
)
TEXT_LINES_SCHEMA = "file_name string, line_no bigint, line string"
SENSOR_LATEST_SCHEMA = "sensor_id string, temperature double"
SENSOR_COUNTS_SCHEMA = "sensor_id string, num bigint"

SCHEMAS = {
    "readings": READINGS_SCHEMA,
    "topic_messages": TOPIC_SCHEMA,
    "text_lines": TEXT_LINES_SCHEMA,
    "sensor_latest": SENSOR_LATEST_SCHEMA,
    "sensor_counts": SENSOR_COUNTS_SCHEMA,
}

# Arrival order of readings and topic position order.
ARRIVAL_ORDER = ("arrived_at", "reading_id")
TOPIC_POSITION = ("topic", "partition_no", "record_offset")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "readings")


def topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_messages")


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def sensor_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_latest")


def sensor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_counts")


def text_files(spark: SparkSession, path: str) -> DataFrame:
    """Plain text files, one row per line (column ``value``)."""
    return spark.read.text(path)


def csv_table(spark: SparkSession, path: str, schema: str, view: str | None = None) -> DataFrame:
    """A headerless CSV folder with a declared schema, optionally registered as a named view."""
    df = spark.read.schema(schema).option("header", "false").csv(path)
    if view:
        df.createOrReplaceTempView(view)
    return df


def text_stream(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """Text files arriving in a folder as a stream, one row per line (column ``value``)."""
    return spark.readStream.option("maxFilesPerTrigger", str(files_per_batch)).text(path)


def kafka_records(spark: SparkSession, bootstrap: str, topics: list[str], group: str, stream: bool = True) -> DataFrame:
    """Records of Kafka topics in the shape of ``topic_messages``: topic, partition_no,
    record_offset, msg_key, payload (value as text) and append_time.

    Positions are committed under the consumer ``group``; the query's checkpoint
    holds the offsets a restarted query resumes from. Needs the Kafka connector on
    the classpath.
    """
    reader = spark.readStream if stream else spark.read
    raw = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap)
        .option("subscribe", ",".join(topics))
        .option("kafka.group.id", group)
        .option("startingOffsets", "earliest")
        .load()
    )
    return raw.selectExpr(
        "topic",
        "CAST(partition AS INT) AS partition_no",
        "offset AS record_offset",
        "CAST(key AS STRING) AS msg_key",
        "CAST(value AS STRING) AS payload",
        "timestamp AS append_time",
    )


def from_rows(spark: SparkSession, rows: list, schema: str | None = None) -> DataFrame:
    """A table from literal records. Without a schema every value is kept as text, so
    records of mixed types fit one column."""
    if schema is not None:
        return spark.createDataFrame(rows, schema)
    width = max((len(r) for r in rows), default=1)
    text = [tuple(None if v is None else str(v) for v in r) + (None,) * (width - len(r)) for r in rows]
    return spark.createDataFrame(text, ", ".join(f"c{i} string" for i in range(width)))
