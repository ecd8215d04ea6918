"""Order-dependent computations per key that never put a whole key into one task.

A running aggregate "per sensor, in arrival order" is naturally a window
``partitionBy(sensor).orderBy(arrival)``, but that sends every row of a key to
one task, and one sensor may hold a third of the feed. Here each key's rows are
cut into consecutive *chunks* along the order (for example by arrival-time
slices). Work then happens in two levels:

1. inside each (key, chunk) a window computes the local running values;
2. a per-(key, chunk) summary (one row per chunk) is prefix-scanned over the
   chunks of each key and joined back as the *carry* of everything before the
   chunk, which is combined with the local values.

Only associative summaries are used (min, max, sum, max/min of structs for
"last" or "arg-max" records), so the combination is exact. Copies of a row
(redeliveries) share key, chunk and order, so they sit next to each other
inside a chunk and can be dropped there without a separate shuffle.

Chunk borders are quantiles of the order's clock, chosen so that the hottest key has about
``target_rows`` rows per chunk: the summary then has at most one row per
(key, chunk), a bounded number for the hottest key, and at most one row per
input row for the coldest.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import TimestampType

from calora.functions.ordering import last_value

CHUNK = "_chunk"
SEGMENTS = 32  # quantiles that chunk borders are taken from
TASK_ROWS = 500_000  # rows for a task that sorts or groups, so that its memory doesn't grow with the table

_AGG = {"min": F.min, "max": F.max, "sum": F.sum, "count": F.count}
# How the chunk totals of earlier chunks combine into a carry.
_CARRY = {"min": F.min, "max": F.max, "sum": F.sum, "count": F.sum}


def _combine(kind: str, carry: Column, local: Column) -> Column:
    if kind == "min":
        return F.least(carry, local)
    if kind == "max":
        return F.greatest(carry, local)
    if kind in ("sum", "count"):
        return F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0))
    raise ValueError(kind)


def clock_number(df: DataFrame, clock: str) -> Column:
    """The clock column as a number: microseconds for timestamps, the value otherwise."""
    if isinstance(df.schema[clock].dataType, TimestampType):
        return F.unix_micros(F.col(clock))
    return F.col(clock)


def tasks_for(df: DataFrame, rows: int) -> int:
    """Into how many tasks to deal ``rows`` rows: the session's number of shuffle partitions, or more for a large table."""
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(rows / TASK_ROWS))


def chunk_number(
    df: DataFrame,
    keys: list[str],
    clock: str,
    target_rows: int = 1_000_000,
    min_chunks: int = 1,
    hot_share: float = 1 / 3,
) -> Column:
    """The chunk of a row, from borders that share out the rows evenly, so that a few
    far-off clock values don't matter. There are enough chunks for a key holding
    ``hot_share`` of all rows to have about ``target_rows`` in each, and no key has more than
    ``target_rows / hot_share``; without keys the whole table is the one key.

    The borders are up to ``SEGMENTS`` quantiles of the clock; more chunks than that cut each
    segment between two quantiles evenly. One pass with partial aggregation returns
    the quantiles to the driver.
    """
    return counted_chunks(df, keys, clock, target_rows, min_chunks, hot_share)[0]


def counted_chunks(df: DataFrame, keys: list[str], clock: str, target_rows: int, min_chunks: int, hot_share: float = 1 / 3) -> tuple[Column, int]:
    """``chunk_number`` and the number of rows, which the same pass finds."""
    t = clock_number(df, clock)
    places = [i / (4 * SEGMENTS) for i in range(4 * SEGMENTS + 1)]
    places[0], places[-1] = 0.0005, 0.9995  # what lies beyond belongs to the first and the last chunk
    n, grid = df.agg(F.count(F.lit(1)), F.percentile_approx(t, places, 10_000)).first()
    chunks = max(math.ceil(n * (hot_share if keys else 1.0) / max(1, target_rows)), min_chunks, 1)
    if chunks == 1 or grid is None:
        return F.lit(0).cast("bigint"), n
    segments = min(chunks, SEGMENTS)
    borders = sorted({int(grid[round(i * 4 * SEGMENTS / segments)]) for i in range(segments + 1)})
    parts = math.ceil(chunks / segments)

    def within(low: int, high: int) -> Column:
        """The chunk of a row between two of the borders."""
        if high - low > 1:
            middle = (low + high) // 2
            return F.when(t < borders[middle], within(low, middle)).otherwise(within(middle, high))
        if parts == 1:
            return F.lit(low)
        width = math.ceil((borders[high] - borders[low] + 1) / parts)
        return low * parts + F.least(F.greatest(F.floor((t - borders[low]) / width), F.lit(0)), F.lit(parts - 1))

    return F.when(t.isNotNull(), within(0, max(1, len(borders) - 1)).cast("bigint")) if len(borders) > 1 else F.lit(0).cast("bigint"), n


@dataclass
class OrderedKeys:
    """Rows of each key in a total order, cut into chunks along the order.

    ``order`` must be a total order within a key (ties only between exact
    copies). ``chunk`` is an expression that never decreases along ``order``.
    With no ``keys`` the whole table is one sequence; its number of chunks must
    then be bounded, and the carry table is broadcast. ``rows``, if known, is the
    number of rows: those of a large table are dealt out to more tasks.
    """

    keys: list[str]
    order: list[str]
    chunk: Column
    rows: int = 0

    @classmethod
    def by_clock(cls, keys: list[str], order: list[str], width: int, clock_is_timestamp: bool = True) -> "OrderedKeys":
        """Chunks of ``width`` clock units (microseconds for a timestamp clock) on ``order[0]``."""
        c = F.col(order[0])
        num = F.unix_micros(c) if clock_is_timestamp else c
        return cls(list(keys), list(order), F.floor(num / F.lit(width)))

    @classmethod
    def sized(
        cls, df: DataFrame, keys: list[str], order: list[str], target_rows: int = 1_000_000, min_chunks: int = 1
    ) -> "OrderedKeys":
        """Chunks sized from the data (see ``chunk_number``)."""
        return cls(list(keys), list(order), *counted_chunks(df, keys, order[0], target_rows, min_chunks))

    # -- windows -------------------------------------------------------------
    def window(self) -> Window:
        return Window.partitionBy(*self.keys, CHUNK).orderBy(*self.order)

    def running(self, inclusive: bool = True) -> Window:
        return self.window().rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)

    def with_chunk(self, df: DataFrame) -> DataFrame:
        """``df`` with its chunk numbers, dealt out by them if it is large."""
        if CHUNK in df.columns:
            return df
        df = self._numbered(df)
        return df.repartition(tasks_for(df, self.rows), *self.keys, CHUNK) if self.rows > tasks_for(df, 0) * TASK_ROWS else df

    def _numbered(self, df: DataFrame) -> DataFrame:
        return df if CHUNK in df.columns else df.withColumn(CHUNK, self.chunk)

    def _join_carry(self, df: DataFrame, carry: DataFrame) -> DataFrame:
        if not self.keys:
            carry = F.broadcast(carry)
        return df.join(carry, on=[*self.keys, CHUNK], how="left")

    # -- operations ----------------------------------------------------------
    def drop_copies(self, df: DataFrame, id_col: str) -> DataFrame:
        """Keep one row per ``id_col`` value; copies must agree on keys and order."""
        df = self.with_chunk(df)
        df = df.withColumn("_prev_id", F.lag(F.col(id_col)).over(self.window()))
        prev = F.col("_prev_id")
        return df.where(prev.isNull() | (prev != F.col(id_col))).drop("_prev_id")

    def prefix(
        self,
        df: DataFrame,
        specs: dict[str, tuple[str, Column]],
        inclusive: bool = True,
        raw: DataFrame | None = None,
        key_totals: bool = False,
        copies_id: str | None = None,
    ) -> DataFrame:
        """Add running aggregates over each key's rows up to the current row.

        ``specs`` maps an output name to ``(kind, expr)`` with kind ``min``,
        ``max``, ``sum`` or ``count`` (rows where ``expr`` is not null). With
        ``inclusive=False`` the current row is left out (an aggregate over the
        earlier rows only; null when there are none, 0 for ``sum`` and ``count``).

        One window pass computes, per row, the running value inside its chunk and
        the chunk's total; the first row of each chunk carries the totals into a
        small per-chunk table, whose running totals over earlier chunks are
        joined back.

        ``raw`` (the rows before copies were dropped) lets the chunk totals be a
        grouped aggregate of ``raw`` instead of a second pass over the window
        output: min and max are unchanged by copies and are combined partially
        before their shuffle; a ``count`` counts distinct ``copies_id`` values
        (or all rows when ``raw`` has no copies). Sums need the window path.

        With ``key_totals`` each row also gets ``{name}_total``, the aggregate over
        all rows of its key (taken from the small per-chunk table).
        """
        df = self.with_chunk(df)
        w = self.window()
        run = self.running(inclusive)
        whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        local = df.select(
            "*",
            F.row_number().over(w).alias("_rn"),
            *[_AGG[k](e).over(run).alias(f"_loc_{n}") for n, (k, e) in specs.items()],
            *[_AGG[k](e).over(whole).alias(f"_tot_{n}") for n, (k, e) in specs.items()],
        )
        if raw is not None and all(k in ("min", "max", "count") for k, _ in specs.values()):

            def total(k: str, e: Column) -> Column:
                if k == "count" and copies_id is not None:
                    return F.count_distinct(F.when(e.isNotNull(), F.col(copies_id)))
                return _AGG[k](e)

            summary = self._numbered(raw).groupBy(*self.keys, CHUNK).agg(
                *[total(k, e).alias(f"_tot_{n}") for n, (k, e) in specs.items()]
            )
            local = local.drop(*[f"_tot_{n}" for n in specs])
        else:
            summary = local.where(F.col("_rn") == 1).select(*self.keys, CHUNK, *[f"_tot_{n}" for n in specs])
        before = Window.partitionBy(*self.keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
        key_all = Window.partitionBy(*self.keys)
        carry = summary.select(
            *self.keys,
            CHUNK,
            *[_CARRY[k](F.col(f"_tot_{n}")).over(before).alias(f"_car_{n}") for n, (k, _) in specs.items()],
            *([_CARRY[k](F.col(f"_tot_{n}")).over(key_all).alias(f"{n}_total") for n, (k, _) in specs.items()] if key_totals else []),
        )
        out = self._join_carry(local.drop("_rn", *[f"_tot_{n}" for n in specs if f"_tot_{n}" in local.columns]), carry)
        for n, (k, _) in specs.items():
            out = out.withColumn(n, _combine(k, F.col(f"_car_{n}"), F.col(f"_loc_{n}")))
        return out.drop(*[f"_loc_{n}" for n in specs], *[f"_car_{n}" for n in specs])

    def position(self, df: DataFrame, name: str = "pos", raw: DataFrame | None = None, copies_id: str | None = None) -> DataFrame:
        """Add the 1-based position of each row within its key. ``raw`` and
        ``copies_id`` as in ``prefix`` (``raw`` without ``copies_id`` must hold no copies)."""
        return self.prefix(df, {name: ("count", F.lit(1))}, raw=raw, copies_id=copies_id)

    def lookback(self, df: DataFrame, n: int, value: Column, name: str, raw: DataFrame | None = None) -> DataFrame:
        """Add ``name``: the values of the key's ``n`` rows just before each row,
        oldest first (fewer at the start of the key). Null values are kept.

        The last ``n`` rows of every chunk (found in the same sorted pass) are
        enough to know the ``n`` rows before any chunk. With ``n`` = 1 they can be a grouped
        aggregate of ``raw``, the rows before copies were dropped, so that rows are shuffled and sorted once.
        """
        df = self.with_chunk(df)
        if n == 1 and raw is not None:
            key_w = Window.partitionBy(*self.keys).orderBy(CHUNK)
            lasts = self._numbered(raw).groupBy(*self.keys, CHUNK).agg(last_value(raw, value, self.order).alias("_last"))
            carry = lasts.select(*self.keys, CHUNK, F.lag(F.array("_last")).over(key_w).alias("_carry"))
            own = F.when(F.row_number().over(self.window()) > 1, F.array(F.lag(value).over(self.window())))
            out = self._join_carry(df.withColumn("_local", own), carry)
            return out.withColumn(name, F.coalesce("_local", "_carry", F.array().cast(out.schema["_carry"].dataType))).drop("_local", "_carry")
        w = self.window()
        whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        payload = F.struct(value.alias("v"))  # a struct, since lists leave out nulls
        local = df.select(
            "*",
            payload.alias("_pl"),
            (F.count(F.lit(1)).over(whole) - F.row_number().over(w)).alias("_from_end"),
            F.transform(F.collect_list(payload).over(w.rowsBetween(-n, -1)), lambda s: s["v"]).alias("_local"),
        )
        tails = local.where(F.col("_from_end") < n).select(*self.keys, CHUNK, *self.order, "_pl")
        key_w = Window.partitionBy(*self.keys).orderBy(*self.order)
        tails = tails.select(
            *self.keys,
            CHUNK,
            F.lag(F.col(CHUNK)).over(key_w).alias("_prev_chunk"),
            F.collect_list("_pl").over(key_w.rowsBetween(-n, -1)).alias("_carry"),
        )
        carry = tails.where(F.col("_prev_chunk").isNull() | (F.col("_prev_chunk") != F.col(CHUNK))).select(
            *self.keys, CHUNK, F.transform("_carry", lambda s: s["v"]).alias("_carry")
        )
        out = self._join_carry(local.drop("_pl", "_from_end"), carry)
        empty = F.array().cast(out.schema["_local"].dataType)
        full = F.concat(F.coalesce(F.col("_carry"), empty), F.col("_local"))
        out = out.withColumn("_full", full)
        start = F.greatest(F.size("_full") - F.lit(n - 1), F.lit(1))
        return out.withColumn(name, F.slice(F.col("_full"), start, F.lit(n))).drop("_local", "_carry", "_full")
