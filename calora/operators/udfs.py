"""The user-function surface: scalar functions, table functions, aggregates and
table aggregates written in Python, run by Spark without sending a whole key to
one Python worker.

* Scalar functions are Arrow-batched pandas UDFs.
* Table functions are Python UDTFs, used with a lateral join (DataFrame or SQL).
* A user aggregate has ``create``, ``accumulate`` and ``result``; its
  accumulator is a fixed list of additive numbers. It is accumulated per Arrow
  batch inside ``mapInPandas`` (bounded memory, no shuffle), the partial
  accumulators are summed natively per key, and ``result`` runs once per key.
* A user table aggregate has ``create``, ``accumulate`` and ``emit``; its
  emitted values can be fed back as inputs (as for top-k). It is accumulated per
  batch, re-accumulated per (key, spread bucket) and finally per key, so every
  Python group is bounded.
"""

from __future__ import annotations

import math
from typing import Iterator, Protocol

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.functions import pandas_udf, udtf

from calora.functions.hashing import java_string_hash_py


# -- scalar -------------------------------------------------------------------
def hash_code_udf(factor: int = 12):
    """The scaled JVM string hash as a pandas UDF (agrees with ``java_string_hash``)."""

    @pandas_udf("int")
    def hash_code(s: pd.Series) -> pd.Series:
        return pd.Series([None if v is None else java_string_hash_py(v, factor) for v in s], dtype="Int32")

    return hash_code


def register_hash_code(spark: SparkSession, name: str = "hash_code", factor: int = 12):
    return spark.udf.register(name, hash_code_udf(factor))


# -- table function -------------------------------------------------------------
def jvm_split_py(s: str, sep: str) -> list[str]:
    """JVM ``String.split`` for a single literal character."""
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@udtf(returnType="pos int, word string, length int")
class SplitWords:
    """Table function: one row ``(pos, word, length)`` per part of a text split at a
    separator (trailing empty parts dropped); length counts UTF-16 code units."""

    def eval(self, s: str, sep: str = "_"):
        if s is None:
            return
        for i, w in enumerate(jvm_split_py(s, sep)):
            yield i, w, len(w.encode("utf-16-le")) // 2


def register_split_words(spark: SparkSession, name: str = "split_words") -> None:
    spark.udtf.register(name, SplitWords)


# -- aggregates -----------------------------------------------------------------
class UserAggregate(Protocol):
    fields: tuple[str, ...]

    def create(self) -> list[float]: ...

    def accumulate(self, acc: list[float], values: pd.Series) -> list[float]: ...

    def result(self, acc: list[float]) -> float | None: ...


class MeanAggregate:
    """Mean of the numbers (null and NaN ignored) with a (sum, count) accumulator."""

    fields = ("sum", "count")

    def create(self) -> list[float]:
        return [0.0, 0.0]

    def accumulate(self, acc: list[float], values: pd.Series) -> list[float]:
        v = pd.to_numeric(values, errors="coerce").dropna()
        return [acc[0] + float(v.sum()), acc[1] + float(len(v))]

    def result(self, acc: list[float]) -> float | None:
        return acc[0] / acc[1] if acc[1] > 0 else None

    def accumulate_groups(self, pdf: pd.DataFrame, keys: list[str], value: str) -> pd.DataFrame:
        """Vectorised accumulation of every key of a batch at once: ``keys`` plus the
        accumulator fields."""
        v = pd.to_numeric(pdf[value], errors="coerce")
        g = pd.DataFrame({**{k: pdf[k] for k in keys}, "sum": v.fillna(0.0), "count": v.notna().astype("float64")})
        return g.groupby(keys, sort=False, dropna=False, as_index=False)[["sum", "count"]].sum()


def aggregate_per_key(df: DataFrame, keys: list[str], value: str, agg: UserAggregate, name: str) -> DataFrame:
    """Run a user aggregate per key: partial accumulators per Arrow batch, native merge, Python result.

    A user aggregate may offer ``accumulate_groups(batch, keys, value)`` to
    accumulate all keys of a batch at once (vectorised); otherwise
    ``accumulate`` is called per key of the batch.
    """
    nf = len(agg.fields)
    acc_cols = [f"_acc{i}" for i in range(nf)]
    key_schema = [df.schema[k] for k in keys]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in key_schema] + [f"{c} double" for c in acc_cols])

    vectorised = hasattr(agg, "accumulate_groups")

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if vectorised:
                out = agg.accumulate_groups(pdf, keys, value)
                out.columns = [*keys, *acc_cols]
                yield out
                continue
            rows = []
            for k, g in pdf.groupby(keys, sort=False, dropna=False):
                kt = k if isinstance(k, tuple) else (k,)
                rows.append((*kt, *agg.accumulate(agg.create(), g[value])))
            yield pd.DataFrame(rows, columns=[*keys, *acc_cols])

    parts = df.select(*keys, value).mapInPandas(partial, schema)
    merged = parts.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in acc_cols])

    @pandas_udf("double")
    def finish(*accs: pd.Series) -> pd.Series:
        return pd.Series([agg.result(list(a)) for a in zip(*accs)], dtype="float64")

    return merged.select(*keys, finish(*[F.col(c) for c in acc_cols]).alias(name))


def accumulator_udaf(agg: UserAggregate):
    """The user aggregate as a grouped-aggregate pandas UDF returning its accumulator."""

    @pandas_udf("array<double>")
    def acc(values: pd.Series) -> list:
        return [float(x) for x in agg.accumulate(agg.create(), values)]

    return acc


def result_udf(agg: UserAggregate):
    """The user aggregate's ``result`` as a scalar pandas UDF over a merged accumulator."""

    @pandas_udf("double")
    def result(accs: pd.Series) -> pd.Series:
        return pd.Series([None if a is None else agg.result(list(a)) for a in accs], dtype="float64")

    return result


def whole_group_udaf(agg: UserAggregate):
    """The user aggregate over one whole group, for direct calls on small tables."""

    @pandas_udf("double")
    def whole(values: pd.Series) -> float:
        r = agg.result(agg.accumulate(agg.create(), values))
        return float("nan") if r is None else r

    return whole


def register_aggregate(spark: SparkSession, name: str, agg: UserAggregate) -> None:
    """Register the aggregate for SQL: ``{name}`` over whole groups (for small tables),
    and for large ones ``{name}_acc`` (accumulator of a partial group) and
    ``{name}_value`` (result of merged accumulators, which are summed)."""
    spark.udf.register(name, whole_group_udaf(agg))
    spark.udf.register(f"{name}_acc", accumulator_udaf(agg))
    spark.udf.register(f"{name}_value", result_udf(agg))


def spread_buckets(rows: int, target_rows: int = 1_000_000) -> int:
    return max(1, math.ceil(rows / max(1, target_rows)))


# -- table aggregates -------------------------------------------------------------
class TopTwo:
    """Table aggregate: the two highest numbers of a group as ``(value, rank)``; equal
    values may fill both places; a group with one value gives one row."""

    k = 2

    def create(self) -> list[float]:
        return []

    def accumulate(self, acc: list[float], values: pd.Series) -> list[float]:
        v = pd.to_numeric(values, errors="coerce").dropna()
        return sorted([*acc, *v.nlargest(self.k).tolist()], reverse=True)[: self.k]

    def emit(self, acc: list[float]) -> list[tuple[float, int]]:
        return [(x, i + 1) for i, x in enumerate(acc)]


def _fold_sorted_groups(agg, group_cols: list[str], value: str, emit_ranked: bool, keys: list[str]):
    """A ``mapInPandas`` function over rows sorted by ``group_cols``: accumulates each
    group's values batch by batch (never holding the group) and emits the
    aggregate's rows when the group ends."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, acc, out = None, None, []

        def flush():
            if current is not None:
                for row in agg.emit(acc):
                    out.append((*current[: len(keys)], *(row if emit_ranked else row[:1])))

        for pdf in batches:
            if pdf.empty:
                continue
            gkeys = list(zip(*[pdf[c] for c in group_cols]))
            vals = pdf[value]
            start = 0
            for i in range(1, len(gkeys) + 1):
                if i == len(gkeys) or gkeys[i] != gkeys[start]:
                    g = gkeys[start]
                    if g != current:
                        flush()
                        current, acc = g, agg.create()
                    acc = agg.accumulate(acc, vals.iloc[start:i])
                    start = i
            if out:
                yield pd.DataFrame(out)
                out.clear()
        flush()
        if out:
            yield pd.DataFrame(out)

    return run


def table_aggregate_per_key(
    df: DataFrame,
    keys: list[str],
    value: str,
    agg,
    out_fields: list[tuple[str, str]],
    buckets: int = 8,
) -> DataFrame:
    """Run a re-accumulable user table aggregate per key in three bounded steps:
    per Arrow batch, per (key, value-hash bucket), per key. The last two stream over
    partitions sorted by their group, so no group is held in memory as a whole.
    ``out_fields`` names and types the emitted columns, for example
    ``[("temp", "double"), ("rank", "int")]``."""
    key_fields = [df.schema[k] for k in keys]
    key_ddl = [f"`{f.name}` {f.dataType.simpleString()}" for f in key_fields]
    value_type = df.schema[value].dataType.simpleString()
    partial_schema = ", ".join([*key_ddl, f"`{value}` {value_type}"])
    out_schema = ", ".join([*key_ddl, *[f"`{n}` {t}" for n, t in out_fields]])

    def per_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for k, g in pdf.groupby(keys, sort=False, dropna=False):
                kt = k if isinstance(k, tuple) else (k,)
                rows.extend((*kt, out[0]) for out in agg.emit(agg.accumulate(agg.create(), g[value])))
            yield pd.DataFrame(rows, columns=[*keys, value])

    step1 = df.select(*keys, value).mapInPandas(per_batch, partial_schema)
    bucketed = step1.withColumn("_b", F.pmod(F.xxhash64(*keys, F.col(value)), F.lit(buckets)))
    step2 = (
        bucketed.repartition(*keys, "_b")
        .sortWithinPartitions(*keys, "_b")
        .mapInPandas(_fold_sorted_groups(agg, [*keys, "_b"], value, False, keys), partial_schema)
    )
    return step2.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(
        _fold_sorted_groups(agg, keys, value, True, keys), out_schema
    )


# -- row functions ------------------------------------------------------------------
class RowFunction:
    """A user filter, map or flat-map over batches of rows, with a setup hook.

    ``open`` runs once per partition (for example to load a model or a lookup
    file); ``process`` receives a pandas batch and returns the rows to keep, the
    mapped rows, or several rows per input row.
    """

    def open(self) -> None:
        return None

    def process(self, batch: pd.DataFrame) -> pd.DataFrame:
        raise NotImplementedError


def apply_row_function(df: DataFrame, fn: RowFunction, schema: str) -> DataFrame:
    """Run a user row function over each partition's Arrow batches."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fn.open()
        for pdf in batches:
            yield fn.process(pdf)

    return df.mapInPandas(run, schema)


class ThresholdFilter(RowFunction):
    """A user filter keeping rows whose ``column`` is strictly above ``threshold``
    (null and NaN never pass). ``condition`` gives the same test as a native column
    predicate, which is what the filter chain evaluates."""

    def __init__(self, column: str, threshold: float):
        self.column = column
        self.threshold = threshold

    def condition(self):
        c = F.col(self.column)
        return F.coalesce((c > F.lit(self.threshold)) & ~F.isnan(c), F.lit(False))

    def process(self, batch: pd.DataFrame) -> pd.DataFrame:
        v = pd.to_numeric(batch[self.column], errors="coerce")
        return batch[v.notna() & (v > self.threshold)]
