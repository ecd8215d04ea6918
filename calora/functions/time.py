"""Event-time expressions: epoch numbers to timestamps and the valid event-time range."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Event times outside [2000-01-01, 2100-01-01) UTC are treated as invalid; this
# catches milliseconds sent where seconds are expected.
VALID_FROM = 946684800
VALID_UNTIL = 4102444800


def valid_seconds(ts: Column) -> Column:
    """True when ``ts`` is a non-null epoch-seconds value inside the valid range."""
    return F.coalesce(ts.isNotNull() & (ts >= VALID_FROM) & (ts < VALID_UNTIL), F.lit(False))


def epoch_to_timestamp(ts: Column, unit: str = "seconds", bounded: bool = True) -> Column:
    """Epoch number to a UTC timestamp; with ``bounded`` out-of-range values give null."""
    if unit == "seconds":
        out = F.timestamp_seconds(ts)
        ok = valid_seconds(ts)
    elif unit == "millis":
        out = F.timestamp_millis(ts)
        ok = valid_seconds(F.floor(ts / 1000))
    else:
        raise ValueError(f"unknown unit {unit!r}")
    return F.when(ok, out) if bounded else out
