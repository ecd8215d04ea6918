"""Rolling (per-row running) aggregates per key in a given order.

Each function emits one row per input row, carrying the key's aggregate up to
that row. They run on ``OrderedKeys`` so a hot key is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import TimestampType

from calora.operators.ordered import CHUNK, OrderedKeys


def usable(value: Column) -> Column:
    """A measurement that is present and a number (not null, not NaN)."""
    return value.isNotNull() & ~F.isnan(value)


def _order_fields(df: DataFrame, cols: list[str], negate: bool) -> list[Column]:
    out = []
    for c in cols:
        v = F.unix_micros(F.col(c)) if isinstance(df.schema[c].dataType, TimestampType) else F.col(c)
        out.append((-v if negate else v).alias(f"_o_{c}"))
    return out


def running_extreme_record(
    df: DataFrame,
    seq: OrderedKeys,
    value: str,
    record: list[str],
    highest: bool,
    out_prefix: str,
    raw: DataFrame | None = None,
) -> DataFrame:
    """For every row, the record holding the key's highest (or lowest) ``value``
    so far; the earliest row in the order wins ties. Adds ``{out_prefix}{field}``
    for each field of ``record``.

    The choice is a max (min) over ``struct(value, order...)``: for the maximum
    the order fields are negated so that the earliest row compares greatest.
    """
    key = F.struct(
        F.col(value).alias("_v"),
        *_order_fields(df, seq.order, negate=highest),
        *[F.col(c).alias(f"_r_{c}") for c in record],
    )
    out = seq.prefix(df, {"_best": ("max" if highest else "min", key)}, raw=raw)
    return out.select(
        *df.columns,
        *([CHUNK] if CHUNK in out.columns and CHUNK not in df.columns else []),
        *[F.col("_best")[f"_r_{c}"].alias(f"{out_prefix}{c}") for c in record],
    )
