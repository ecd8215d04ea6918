"""Shared building blocks of the named jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import DoubleType, FloatType

from calora.operators.ordered import OrderedKeys
from calora.sources.tables import ARRIVAL_ORDER, readings

# Rows per chunk of the busiest key in ordered scans (see calora.operators.ordered).
DEFAULT_TARGET_ROWS = 1_000_000


def collapse_copies(df: DataFrame) -> DataFrame:
    """Collapse exact copies of rows.

    A hash aggregate, combined partially before its shuffle, grouped by every
    non-floating column; floating columns are carried through ``max`` (equal in
    copies) because grouping would normalise their values (``-0.0`` to ``0.0``).
    """
    floats = [f.name for f in df.schema if isinstance(f.dataType, (DoubleType, FloatType))]
    keys = [c for c in df.columns if c not in floats]
    if not floats:
        return df.distinct()
    return df.groupBy(*keys).agg(*[F.max(c).alias(c) for c in floats]).select(*df.columns)


def distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with redelivered copies (rows sharing ``reading_id``, exact copies) collapsed."""
    return collapse_copies(readings(spark, data_dir))


def arrival_keys(df: DataFrame, target_rows: int = DEFAULT_TARGET_ROWS, keys: tuple[str, ...] = ("sensor_id",)) -> OrderedKeys:
    """Each sensor's readings in arrival order (``arrived_at``, ``reading_id``), chunked."""
    return OrderedKeys.sized(df, list(keys), list(ARRIVAL_ORDER), target_rows)


def usable_temperature() -> F.Column:
    t = F.col("temperature")
    return t.isNotNull() & ~F.isnan(t)
