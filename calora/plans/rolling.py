"""Per-sensor rolling reduces over arrival order: running arg-max / arg-min records,
running minimum with the latest or greatest timestamp, the reduced state before
each reading, and the retract changelog of the running count.

All of them cut each sensor's readings into arrival-time chunks
(``calora.operators.ordered``) so the hot sensor is spread over many tasks, and
drop redelivered copies inside those chunks instead of in a separate shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from calora.operators.changelog import retract_messages
from calora.operators.ordered import CHUNK
from calora.operators.rolling import running_extreme_record
from calora.plans.common import DEFAULT_TARGET_ROWS, arrival_keys, usable_temperature
from calora.sources.tables import readings


def _usable_sequence(spark: SparkSession, data_dir: str, target_rows: int):
    raw = readings(spark, data_dir).where(usable_temperature())
    seq = arrival_keys(raw, target_rows)
    return seq.drop_copies(raw, "reading_id"), seq, raw


def running_max_by(spark: SparkSession, data_dir: str, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """For every usable reading, the sensor's hottest record so far (earliest wins ties)."""
    r, seq, raw = _usable_sequence(spark, data_dir, target_rows)
    out = running_extreme_record(r, seq, "temperature", ["reading_id", "ts", "temperature"], True, "max_", raw)
    return out.select("reading_id", "sensor_id", "max_reading_id", "max_ts", "max_temperature")


def running_min_by(spark: SparkSession, data_dir: str, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """For every usable reading, the sensor's coldest record so far (earliest wins ties)."""
    r, seq, raw = _usable_sequence(spark, data_dir, target_rows)
    out = running_extreme_record(r, seq, "temperature", ["reading_id", "ts", "temperature"], False, "min_", raw)
    return out.select("reading_id", "sensor_id", "min_reading_id", "min_ts", "min_temperature")


def running_min_last_ts(spark: SparkSession, data_dir: str, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Rolling reduce: lowest temperature so far, paired with the reading's own (latest-arrived) ts."""
    r, seq, raw = _usable_sequence(spark, data_dir, target_rows)
    out = seq.prefix(r, {"min_temperature": ("min", F.col("temperature"))}, raw=raw)
    return out.select("reading_id", "sensor_id", "ts", "min_temperature")


def running_min_max_ts(spark: SparkSession, data_dir: str, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Rolling reduce: lowest temperature and greatest ts so far."""
    r, seq, raw = _usable_sequence(spark, data_dir, target_rows)
    out = seq.prefix(r, {"min_temperature": ("min", F.col("temperature")), "max_ts": ("max", F.col("ts"))}, raw=raw)
    return out.select("reading_id", "sensor_id", "max_ts", "min_temperature")


def reduce_state_before(spark: SparkSession, data_dir: str, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """For every usable reading, the reduced state of the sensor's earlier usable readings."""
    r, seq, raw = _usable_sequence(spark, data_dir, target_rows)
    out = seq.prefix(
        r,
        {"prev_min_temperature": ("min", F.col("temperature")), "prev_max_ts": ("max", F.col("ts"))},
        inclusive=False,
        raw=raw,
    )
    return out.select("reading_id", "sensor_id", "prev_min_temperature", "prev_max_ts")


def retract_changelog(spark: SparkSession, data_dir: str, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """The per-sensor reading count as a retract changelog, one pair of messages per reading."""
    raw = readings(spark, data_dir)
    seq = arrival_keys(raw, target_rows)
    r = seq.drop_copies(raw, "reading_id")
    counted = seq.position(r, "n").drop(CHUNK)  # counted in the sorted pass: different ids per chunk would fill a task's memory
    return retract_messages(counted, ["sensor_id"], "n")


_USABLE = "temperature IS NOT NULL AND NOT isnan(temperature)"
_ARRIVAL_W = "PARTITION BY sensor_id ORDER BY arrived_at, reading_id"

RUNNING_MAX_BY_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM readings WHERE {_USABLE}),
b AS (
  SELECT reading_id, sensor_id,
         max({{'t': temperature, 'a': -epoch_us(arrived_at), 'r': -reading_id, 'ts': ts}})
           OVER ({_ARRIVAL_W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best
  FROM r)
SELECT reading_id, sensor_id, -best.r AS max_reading_id, best.ts AS max_ts, best.t AS max_temperature FROM b
"""

RUNNING_MIN_BY_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM readings WHERE {_USABLE}),
b AS (
  SELECT reading_id, sensor_id,
         min({{'t': temperature, 'a': epoch_us(arrived_at), 'r': reading_id, 'ts': ts}})
           OVER ({_ARRIVAL_W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best
  FROM r)
SELECT reading_id, sensor_id, best.r AS min_reading_id, best.ts AS min_ts, best.t AS min_temperature FROM b
"""

RUNNING_MIN_LAST_TS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM readings WHERE {_USABLE})
SELECT reading_id, sensor_id, ts,
       min(temperature) OVER ({_ARRIVAL_W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS min_temperature
FROM r
"""

RUNNING_MIN_MAX_TS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM readings WHERE {_USABLE})
SELECT reading_id, sensor_id,
       max(ts) OVER ({_ARRIVAL_W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_ts,
       min(temperature) OVER ({_ARRIVAL_W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS min_temperature
FROM r
"""

REDUCE_STATE_BEFORE_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM readings WHERE {_USABLE})
SELECT reading_id, sensor_id,
       min(temperature) OVER ({_ARRIVAL_W} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_min_temperature,
       max(ts) OVER ({_ARRIVAL_W} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max_ts
FROM r
"""

RETRACT_CHANGELOG_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM readings),
n AS (SELECT sensor_id, row_number() OVER ({_ARRIVAL_W}) AS k FROM r)
SELECT sensor_id, 2 * k - 2 AS seq, false AS is_add, k - 1 AS count FROM n WHERE k > 1
UNION ALL
SELECT sensor_id, 2 * k - 1 AS seq, true AS is_add, k AS count FROM n
"""
