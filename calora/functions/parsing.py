"""Parsing of ``id,seconds,temperature`` payloads, as native column expressions.

Three readings of the same payload text are needed:

* strict typed parsing (``parse_payload``): integer seconds, tagged with the first failure;
* the declared headerless CSV schema ``id string, time double, temp double``
  (``declared_csv``), where unparsable fields become null and the row stays;
* ingestion parsing (``parse_for_ingest``), which also accepts decimal seconds.

The parsers are staged DataFrame projections: the payload is split once, each
field is tested once, and later stages refer to the earlier results by name
(a nested expression would repeat the split and the tests for every use). The
parsed values leave through a one-row generator, so a later filter on them is
evaluated on the results and is not pushed back into the parsing expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from calora.functions.text import jvm_split

# A decimal number in plain or exponent form, or NaN / Infinity, with optional
# surrounding spaces.
DECIMAL_RX = r"^ *(?:[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|[+-]?Infinity) *\z"
# An optionally signed integer (no spaces).
INTEGER_RX = r"^[+-]?[0-9]+\z"
# An optionally signed decimal number of seconds (no exponent, no spaces).
SECONDS_RX = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\z"
# A clean sensor id.
SENSOR_ID_RX = r"^sensor_[0-9]+\z"

_F, _N, _F1, _F2, _F3 = "_fields", "_nfields", "_f1", "_f2", "_f3"


def decimal_or_null(s: Column) -> Column:
    """A decimal text as a double, or null when it is not one."""
    return F.when(s.rlike(DECIMAL_RX), F.trim(s).try_cast("double"))


def integer_or_null(s: Column) -> Column:
    """An integer text as a bigint, or null when it is not one or does not fit."""
    return F.when(s.rlike(INTEGER_RX), s.try_cast("bigint"))


def seconds_or_null(s: Column) -> Column:
    """A decimal number of seconds (fraction allowed) as decimal(38,9), or null."""
    return F.when(s.rlike(SECONDS_RX), s.try_cast("decimal(38,9)"))


def _split_fields(df: DataFrame, payload: str, drop_trailing: bool) -> DataFrame:
    fields = jvm_split(F.col(payload), ",") if drop_trailing else F.split(F.col(payload), ",", -1)
    df = df.withColumn(_F, fields)
    return df.select(
        "*",
        F.size(F.col(_F)).alias(_N),
        F.get(F.col(_F), 0).alias(_F1),
        F.get(F.col(_F), 1).alias(_F2),
        F.get(F.col(_F), 2).alias(_F3),
    ).drop(_F)


def _emit(df: DataFrame, keep: list[str], values: list[Column]) -> DataFrame:
    """Pass ``values`` out through a one-row generator (an evaluation boundary)."""
    return df.select(*keep, F.inline(F.array(F.struct(*values))))


def _failure(payload: str, second_ok: str, third_ok: str) -> Column:
    return (
        F.when(F.col(payload).isNull(), F.lit("null"))
        .when(F.col(_N) < 3, F.lit("fields"))
        .when(F.col(second_ok).isNull(), F.lit("ts"))
        .when(F.col(third_ok).isNull(), F.lit("temperature"))
    )


def parse_payload(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Strict parse: adds ``sensor_id``, ``ts``, ``temperature`` and ``error``.

    ``error`` is the first failure of 'null' (no payload), 'fields' (fewer than
    three fields after trailing empty ones are dropped), 'ts' (not an integer
    that fits a bigint) and 'temperature' (not a decimal number); the three values
    are null unless ``error`` is null. Extra fields are ignored and the id is kept
    exactly as written.
    """
    df = _split_fields(df, payload, drop_trailing=True)
    df = df.withColumn("_ts", integer_or_null(F.col(_F2))).withColumn("_temp", decimal_or_null(F.col(_F3)))
    df = df.withColumn("error", _failure(payload, "_ts", "_temp"))
    ok = F.col("error").isNull()
    return _emit(
        df,
        [c for c in df.columns if not c.startswith("_") and c != "error"],
        [
            F.when(ok, F.col(_F1)).alias("sensor_id"),
            F.when(ok, F.col("_ts")).alias("ts"),
            F.when(ok, F.col("_temp")).alias("temperature"),
            F.col("error"),
        ],
    )


def declared_csv(df: DataFrame, payload: str = "payload") -> DataFrame:
    """The payload read as a headerless CSV row ``id string, time double, temp double``.

    Quotes are not special; missing fields are null, extra fields ignored, an
    empty id is null and unparsable numbers are null.
    """
    df = _split_fields(df, payload, drop_trailing=False)
    return _emit(
        df,
        [c for c in df.columns if not c.startswith("_")],
        [
            F.nullif(F.col(_F1), F.lit("")).alias("id"),
            decimal_or_null(F.col(_F2)).alias("time"),
            decimal_or_null(F.col(_F3)).alias("temp"),
        ],
    )


def parse_for_ingest(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Parse for ingestion: adds ``sensor_id``, ``seconds`` (decimal(38,9)),
    ``temperature`` and ``error`` as in ``parse_payload``, but with decimal seconds."""
    df = _split_fields(df, payload, drop_trailing=True)
    df = df.withColumn("_secs", seconds_or_null(F.col(_F2))).withColumn("_temp", decimal_or_null(F.col(_F3)))
    df = df.withColumn("error", _failure(payload, "_secs", "_temp"))
    ok = F.col("error").isNull()
    return _emit(
        df,
        [c for c in df.columns if not c.startswith("_") and c != "error"],
        [
            F.when(ok, F.col(_F1)).alias("sensor_id"),
            F.when(ok, F.col("_secs")).alias("seconds"),
            F.when(ok, F.col("_temp")).alias("temperature"),
            F.col("error"),
        ],
    )
