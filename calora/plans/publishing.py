"""Topic-to-topic jobs: records are read as a stream, turned into values and appended to an output topic.

The output topic is kept as files: each record has the next offset of its partition, and every batch's files hold
their records in offset order. Records that can't be read go to a quarantine with their payload and the reason. Values, quarantine and the next
offsets of a batch are committed together, so a restart publishes nothing twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from calora.functions.formatting import csv_line, source_reading_text
from calora.functions.parsing import declared_csv, parse_payload
from calora.operators.ordered import CHUNK, OrderedKeys
from calora.plans.common import DEFAULT_TARGET_ROWS
from calora.plans.streams import SLICES, replay_with_restart
from calora.plans.topics import MAIN_TOPIC, POSITION
from calora.session import run_folder
from calora.sources.tables import TOPIC_SCHEMA, topic_messages
from calora.streaming.ledger import BatchLedger, stepwise

RECORD = ["append_time", "topic", "record_offset"]  # the order of records within a partition
REJECTED = "topic string, partition_no int, record_offset bigint, payload string, reason string"


def with_offsets(values: DataFrame, ends: DataFrame, target_rows: int) -> tuple[DataFrame, DataFrame]:
    """``values`` with the ``offset`` that each gets in its partition, in file order, and the new ends of the partitions; ``ends`` has the old ones."""
    seq = OrderedKeys.sized(values, ["partition_no"], RECORD, target_rows)
    placed = seq.position(values, "place").drop(CHUNK).join(ends, "partition_no", "left")
    placed = placed.withColumn("offset", F.coalesce("end", F.lit(0)) + F.col("place") - 1).drop("place", "end")
    return placed, placed.groupBy("partition_no").agg((F.max("offset") + 1).alias("end"))


def published(spark: SparkSession, data_dir: str, job: str, convert: Callable[[DataFrame], tuple[DataFrame, DataFrame]], slices: int, target_rows: int) -> BatchLedger:
    """The outputs ``topic`` and ``quarantine`` of a job; ``convert`` makes values and rejected records from distinct records."""

    def step(ledger: BatchLedger, batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        records, ids = ledger.unseen(batch, POSITION, "append_time", batch_id)
        values, rejected = convert(records.distinct())
        ends = ledger.state("ends", "partition_no int, end bigint", ["partition_no"], batch_id)
        placed, now = with_offsets(values, ends, target_rows)
        in_order = ledger.hold(placed).repartitionByRange("partition_no", "offset").sortWithinPartitions("partition_no", "offset")
        return {"topic": in_order, "quarantine": rejected, "ends": ledger.changed(ends, now, ["partition_no"], batch_id), "seen": ids}

    folder = run_folder(spark, job)
    ledger = BatchLedger(spark, f"{folder}/ledger")
    replay_with_restart(spark, topic_messages(spark, data_dir), "append_time", TOPIC_SCHEMA, folder, lambda stream: stepwise(stream, ledger, step), f"{folder}/checkpoint", slices)
    return ledger


def republished_text(spark: SparkSession, data_dir: str, topic: str = MAIN_TOPIC, slices: int = SLICES, target_rows: int = DEFAULT_TARGET_ROWS) -> BatchLedger:
    """Well-formed records of ``topic`` published as ``SourceReading(id,ts,temperature)``, malformed ones in the quarantine."""

    def convert(records: DataFrame) -> tuple[DataFrame, DataFrame]:
        parsed = parse_payload(records.where(F.col("topic") == topic).select(*POSITION, "append_time", "payload"))
        value = source_reading_text(F.col("sensor_id"), F.col("ts"), F.col("temperature")).alias("value")
        return parsed.where("error is null").select(*POSITION, "append_time", value), parsed.where("error is not null").select(*POSITION, "payload", F.col("error").alias("reason"))

    return published(spark, data_dir, "topic_republish_text", convert, slices, target_rows)


def topic_republish_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The values of the output topic, each with the position of the record that it comes from."""
    return republished_text(spark, data_dir).read("topic", "partition_no int, record_offset bigint, value string")


def filtered_csv(spark: SparkSession, data_dir: str, sensor: str = "sensor_1", slices: int = SLICES, target_rows: int = DEFAULT_TARGET_ROWS) -> BatchLedger:
    """Records whose declared-CSV id is exactly ``sensor``, published as ``id,temp`` lines; records without a payload are in the quarantine."""

    def convert(records: DataFrame) -> tuple[DataFrame, DataFrame]:
        rows = declared_csv(records.where("payload is not null").select(*POSITION, "append_time", "payload")).where(F.col("id") == sensor)
        values = rows.select(*POSITION, "append_time", "id", "temp", csv_line(F.col("id"), F.col("temp")).alias("value"))
        return values, records.where("payload is null").select(*POSITION, "payload", F.lit("null").alias("reason"))

    return published(spark, data_dir, "topic_sensor_filter_csv", convert, slices, target_rows)


def topic_sensor_filter_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of the output topic, each with the position of the record that it comes from."""
    return filtered_csv(spark, data_dir).read("topic", "topic string, partition_no int, record_offset bigint, id string, temp double, value string")
