"""A single sortable number for a pair of order columns, so "value of the last row"
aggregates (``max_by``) run as hash aggregates instead of sort-based ones.

A timestamp maps to its microseconds shifted by 10^17 (non-negative for years
within about 3000 years of 1970), a bigint to itself shifted by 2^63; the pair
(a, b) becomes ``a * 2*10^19 + b`` as ``decimal(38,0)``, which orders exactly as
the pair does and stays below 10^38. Other column types fall back to a struct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import IntegerType, LongType, TimestampType

_D38 = "decimal(38,0)"
_TS_SHIFT = 10**17
_LONG_SHIFT = 2**63
_SECOND_SPAN = 2 * 10**19


def _as_natural(df: DataFrame, name: str) -> Column | None:
    t = df.schema[name].dataType
    if isinstance(t, TimestampType):
        return (F.unix_micros(F.col(name)) + F.lit(_TS_SHIFT)).cast(_D38)
    if isinstance(t, (LongType, IntegerType)):
        return F.col(name).cast(_D38) + F.lit(str(_LONG_SHIFT)).cast(_D38)
    return None


def order_key(df: DataFrame, cols: list[str]) -> Column:
    """A column that orders rows as ``cols`` do (nulls aside)."""
    if len(cols) == 2 and isinstance(df.schema[cols[0]].dataType, TimestampType):
        a, b = _as_natural(df, cols[0]), _as_natural(df, cols[1])
        if a is not None and b is not None:
            return (a * F.lit(str(_SECOND_SPAN)).cast(_D38) + b).cast(_D38)
    return F.struct(*[F.col(c) for c in cols])


def last_value(df: DataFrame, value: Column, cols: list[str]) -> Column:
    """Aggregate: ``value`` of the group's last row in ``cols`` order."""
    return F.max_by(value, order_key(df, cols))
