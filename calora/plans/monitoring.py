"""Monitoring straight from the raw topics: a status table of all sensors, kept current as records arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from calora.functions.ordering import order_key
from calora.operators.ordered import OrderedKeys
from calora.plans.common import DEFAULT_TARGET_ROWS
from calora.plans.state import JUMP_THRESHOLD
from calora.plans.streams import SLICES, replay_with_restart
from calora.plans.topics import POSITION, ingest_parse
from calora.session import run_folder
from calora.sources.tables import TOPIC_SCHEMA, topic_messages
from calora.streaming import steps
from calora.streaming.ledger import BatchLedger, stepwise

BOARD = "sensor_id string, readings bigint, last_temperature double, last_seen timestamp, jumps bigint"


def status_updates(spark: SparkSession, data_dir: str, slices: int = SLICES, target_rows: int = DEFAULT_TARGET_ROWS) -> BatchLedger:
    """Both topics as one stream: the table ``board`` by sensor, ``jumps`` of more than ten degrees with both temperatures, and rejected records
    with payload and reason in ``quarantine``."""

    def step(ledger: BatchLedger, batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        records, ids = ledger.unseen(batch, POSITION, "append_time", batch_id)
        parsed = ledger.hold(ingest_parse(records.distinct()))
        valid = parsed.where("reason is null").select("sensor_id", "temperature", "append_time", *POSITION)
        seq = OrderedKeys.sized(valid, ["sensor_id"], ["append_time", *POSITION], target_rows)
        board = ledger.state("board", BOARD, ["sensor_id"], batch_id)
        found, _ = steps.previous_temperatures(valid, board.select("sensor_id", F.col("last_temperature").alias("temperature")), seq)
        jump = F.coalesce(F.abs(F.col("temperature") - F.col("previous")) > JUMP_THRESHOLD, F.lit(False))
        found = ledger.hold(found.withColumn("jump", jump))
        last = F.max_by(F.struct(F.col("temperature").alias("last_temperature"), F.col("append_time").alias("last_seen")), order_key(found, seq.order))
        now = found.groupBy("sensor_id").agg(F.count("*").alias("n"), last.alias("last"), F.count_if("jump").alias("more"))
        now = now.join(board.select("sensor_id", "readings", "jumps"), "sensor_id", "left")
        now = now.select("sensor_id", (F.coalesce("readings", F.lit(0)) + F.col("n")).alias("readings"), "last.*", (F.coalesce("jumps", F.lit(0)) + F.col("more")).alias("jumps"))
        return {
            "board": ledger.changed(board, now, ["sensor_id"], batch_id), "seen": ids,
            "jumps": found.where("jump").select(*POSITION, "sensor_id", "previous", F.col("temperature").alias("current")),
            "quarantine": parsed.where("reason is not null").select(*POSITION, "payload", "reason"),
        }

    folder = run_folder(spark, "topic_status_board")
    ledger = BatchLedger(spark, f"{folder}/ledger")
    replay_with_restart(spark, topic_messages(spark, data_dir), "append_time", TOPIC_SCHEMA, folder, lambda stream: stepwise(stream, ledger, step), f"{folder}/checkpoint", slices)
    return ledger


def topic_status_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's number of readings, last temperature and when it came, and number of jumps."""
    ledger = status_updates(spark, data_dir)
    return ledger.state("board", BOARD, ["sensor_id"], ledger.committed() + 1)
