"""Window aggregates per key: event- or processing-time tumbling and sliding windows,
session windows, count windows and row-frame (OVER) aggregates.

Time windows are grouped aggregates, so partial aggregation before the shuffle
keeps a hot key cheap. Session and count windows need each key's rows in order;
they run on ``OrderedKeys`` chunks and finish with a grouped aggregate.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from calora.functions.ordering import last_value
from calora.operators.ordered import CHUNK, OrderedKeys, tasks_for


def usable_value(value: Column) -> Column:
    """The value when it is a number, else null (so aggregates skip null and NaN)."""
    return F.when(value.isNotNull() & ~F.isnan(value), value)


def last_by_order(value: Column, order: list[str], df: DataFrame | None = None) -> Column:
    """Aggregate: ``value`` of the group's last row in ``order`` (a single numeric
    order key when ``df`` shows the order columns allow one)."""
    if df is not None:
        return last_value(df, value, order)
    return F.max_by(value, F.struct(*[F.col(c) for c in order]))


def time_window_agg(
    df: DataFrame,
    keys: list[str],
    time_col: str,
    size: str,
    slide: str | None = None,
    aggs: list[Column] = (),
    start: str = "window_start",
    end: str = "window_end",
) -> DataFrame:
    """Tumbling (``slide`` None) or sliding windows aligned to the epoch, one row per
    key and non-empty window, with ``start``/``end`` columns and ``aggs``."""
    w = F.window(F.col(time_col), size, slide) if slide else F.window(F.col(time_col), size)
    out = df.groupBy(*keys, w.alias("_w")).agg(*aggs)
    return out.select(*keys, F.col("_w.start").alias(start), F.col("_w.end").alias(end), *[c for c in out.columns if c not in (*keys, "_w")])


def sliding_window_agg(
    df: DataFrame, keys: list[str], time_col: str, size: str, slide: str, aggs: list[Column], start: str = "window_start", end: str = "window_end"
) -> DataFrame:
    """``time_window_agg`` for sliding windows of few rows each, which partial aggregation hardly shrinks.

    Rows are dealt out by key and block of time before they are copied into their windows, to more tasks the larger
    the table is. So they are shuffled about once, and a task holds a bounded number of windows. A window belongs to the block
    that it starts in; rows up to ``size`` after the end of a block go to both blocks.
    """
    width, step = (pd.Timedelta(t).value // 1000 for t in (size, slide))
    at = F.unix_micros(time_col)

    def block(micros: Column) -> Column:
        return micros - F.pmod(micros, F.lit(8 * width))

    dealt = df.select("*", F.explode(F.array_distinct(F.array(block(at), block(at - width)))).alias("_block"))
    dealt = dealt.repartition(tasks_for(df, df.count()), *keys, "_block")
    starts = F.array(*[at - F.pmod(at, F.lit(step)) - i * step for i in range(math.ceil(width / step))])
    windows = dealt.select("*", F.explode(starts).alias("_start")).where((F.col("_start") > at - width) & (block(F.col("_start")) == F.col("_block")))
    out = windows.groupBy(*keys, "_block", "_start").agg(*aggs)
    bounds = F.timestamp_micros("_start").alias(start), F.timestamp_micros(F.col("_start") + width).alias(end)
    return out.select(*keys, *bounds, *[c for c in out.columns if c not in (*keys, "_block", "_start")])


def max_and_last(
    value: str, last_col: str, order: list[str], max_name: str = "max_temperature", last_name: str = "last_ts", df: DataFrame | None = None
) -> list[Column]:
    """The window reducer of the feed: highest usable value and ``last_col`` of the last row in ``order``."""
    return [F.max(usable_value(F.col(value))).alias(max_name), last_by_order(F.col(last_col), order, df).alias(last_name)]


def session_starts(df: DataFrame, seq: OrderedKeys, time_col: str, gap: int, raw: DataFrame | None = None) -> DataFrame:
    """Add ``session_start``: rows whose spans ``[t, t + gap)`` overlap or touch, per
    key, share a session that starts at its earliest ``t``. ``seq`` orders each key
    by ``time_col`` (numeric); ``raw`` (rows before copies were dropped) lets the
    first running maximum use pre-aggregated chunk summaries."""
    t = F.col(time_col)
    df = seq.prefix(df, {"_prev_t": ("max", t)}, inclusive=False, raw=raw)
    starts = F.when(F.col("_prev_t").isNull() | (t - F.col("_prev_t") > gap), t)
    df = df.withColumn("_start_t", starts).drop("_prev_t")
    df = seq.prefix(df, {"session_start": ("max", F.col("_start_t"))}).drop("_start_t")
    return df


def count_window_numbers(
    df: DataFrame, seq: OrderedKeys, n: int, pos: str = "_pos", raw: DataFrame | None = None, copies_id: str | None = None
) -> DataFrame:
    """Add ``window_no`` (1-based) grouping each key's rows in ``seq`` order by ``n``,
    and the row's position ``pos``."""
    df = seq.position(df, pos, raw=raw, copies_id=copies_id)
    return df.withColumn("window_no", F.floor((F.col(pos) - 1) / n).cast("long") + 1)


def frame_values(df: DataFrame, seq: OrderedKeys, value: Column, preceding: int, name: str) -> DataFrame:
    """Add ``name``: the values of the row's frame (``preceding`` rows before it and the
    row itself, in ``seq`` order), oldest first."""
    df = seq.lookback(df, preceding, value, "_before")
    return df.withColumn(name, F.concat(F.col("_before"), F.array(value))).drop("_before", CHUNK)
