"""User-written reduces over each key's rows in order, in batch and as a stream.

A ``KeyedReduce`` folds a key's rows one by one (``step``) and emits its
accumulator after every row. It also says how to ``combine`` two accumulators
of consecutive stretches of rows (the reduce must be associative, as a
``ReduceFunction`` is). That lets the batch form run per arrival chunk in
parallel: every chunk is folded on its own, the chunk totals of a key are
combined in order, and each row's accumulator is combined with the carry of the
chunks before it. The stream form keeps the accumulator as keyed state and
folds each micro-batch's rows of a key in order.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from calora.operators.ordered import CHUNK, OrderedKeys


class KeyedReduce:
    """Base class: accumulator fields ``fields`` (name, Spark type), input ``inputs``."""

    fields: list[tuple[str, str]] = []
    inputs: list[str] = []

    def first(self, row) -> tuple:
        raise NotImplementedError

    def step(self, acc: tuple, row) -> tuple:
        raise NotImplementedError

    def combine(self, a: tuple, b: tuple) -> tuple:
        raise NotImplementedError


class MinTempMaxTs(KeyedReduce):
    """The feed's reducer: lowest temperature and greatest timestamp so far."""

    fields = [("min_temperature", "double"), ("max_ts", "bigint")]
    inputs = ["temperature", "ts"]

    @staticmethod
    def _max(a, b):
        if a is None or a != a:  # a number that isn't itself is NaN, as pandas gives for null
            return b
        if b is None or b != b:
            return a
        return a if a >= b else b

    def first(self, row) -> tuple:
        ts = row.ts
        return (row.temperature, None if ts is None or ts != ts else int(ts))

    def step(self, acc: tuple, row) -> tuple:
        return self.combine(acc, self.first(row))

    def combine(self, a: tuple, b: tuple) -> tuple:
        return (min(a[0], b[0]), self._max(a[1], b[1]))


def _fold_sorted(reduce: KeyedReduce, rows: pd.DataFrame, acc: tuple | None) -> tuple[list[tuple], tuple | None]:
    out = []
    for row in rows.itertuples(index=False):
        acc = reduce.first(row) if acc is None else reduce.step(acc, row)
        out.append(acc)
    return out, acc


def fold_batch(df: DataFrame, seq: OrderedKeys, reduce: KeyedReduce, id_col: str) -> DataFrame:
    """Per row, the key's accumulator after that row (batch form, chunked).

    Rows are hash-partitioned by (key, chunk) and sorted within partitions, so a
    ``mapInPandas`` pass folds each chunk as a run of consecutive rows, batch by
    batch (no chunk is held in memory as a whole). A first pass gives only the total of each
    chunk. The totals are combined in chunk order per key the same way, and a second pass
    folds each chunk on from the chunks before it.
    """
    keys = list(seq.keys)
    order = list(seq.order)
    inputs = list(reduce.inputs)
    cols = list(dict.fromkeys([*keys, CHUNK, *order, id_col, *inputs]))
    df = seq.with_chunk(df).select(*cols)
    ddl = {f.name: f.dataType.simpleString() for f in df.schema}
    acc_names = [n for n, _ in reduce.fields]
    acc_ddl = [f"`{n}` {t}" for n, t in reduce.fields]
    carry_names = [f"_c_{n}" for n in acc_names]
    group_cols = [*keys, CHUNK]
    group_ddl = [f"`{c}` {ddl[c]}" for c in group_cols]

    def total(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, acc, done = None, None, []
        for pdf in batches:
            for g, row in zip(zip(*[pdf[c] for c in group_cols]), pdf[inputs].itertuples(index=False, name="Row")):
                if g != current:
                    if current is not None:
                        done.append((*current, *acc))
                    current, acc = g, reduce.first(row)
                else:
                    acc = reduce.step(acc, row)
            if done:
                yield pd.DataFrame(done, columns=[*group_cols, *acc_names])
                done = []
        if current is not None:
            yield pd.DataFrame([(*current, *acc)], columns=[*group_cols, *acc_names])

    totals = df.repartition(*group_cols).sortWithinPartitions(*group_cols, *order).mapInPandas(total, ", ".join([*group_ddl, *acc_ddl]))
    carry_schema = ", ".join([*group_ddl, "_c_has boolean", *[f"`_c_{n}` {t}" for n, t in reduce.fields]])

    def carries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, acc = None, None
        for pdf in batches:
            rows = []
            for r in pdf.to_dict("records"):
                k = tuple(r[c] for c in keys)
                if k != current:
                    current, acc = k, None
                rows.append((*[r[c] for c in group_cols], acc is not None, *(acc if acc is not None else [None] * len(acc_names))))
                cur = tuple(r[n] for n in acc_names)
                acc = cur if acc is None else reduce.combine(acc, cur)
            yield pd.DataFrame(rows, columns=[*group_cols, "_c_has", *carry_names])

    carry = totals.repartition(*keys).sortWithinPartitions(*keys, CHUNK).mapInPandas(carries, carry_schema).where("_c_has")
    out_schema = ", ".join([*[f"`{c}` {ddl[c]}" for c in keys], f"`{id_col}` {ddl[id_col]}", *acc_ddl])

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, acc = None, None
        for pdf in batches:
            groups, carried = zip(*[pdf[c] for c in group_cols]), zip(pdf["_c_has"], *[pdf[c] for c in carry_names])
            accs = []
            for g, (has, *before), row in zip(groups, carried, pdf[inputs].itertuples(index=False, name="Row")):
                if g != current:
                    current, acc = g, tuple(before) if has is True or has == 1 else None
                acc = reduce.first(row) if acc is None else reduce.step(acc, row)
                accs.append(acc)
            out = pdf[[*keys, id_col]].copy()
            for i, n in enumerate(acc_names):
                out[n] = [a[i] for a in accs]
            yield out

    joined = df.join(carry, group_cols, "left").repartition(*group_cols)
    return joined.sortWithinPartitions(*group_cols, *order).mapInPandas(fold, out_schema)


def fold_stream(stream: DataFrame, keys: list[str], order: list[str], reduce: KeyedReduce, id_col: str, out_mode: str = "append") -> DataFrame:
    """Per row, the key's accumulator after that row (stream form; accumulator kept as keyed state)."""
    schema = stream.schema
    key_ddl = [f"`{k}` {schema[k].dataType.simpleString()}" for k in keys]
    acc_ddl = [f"`{n}` {t}" for n, t in reduce.fields]
    acc_names = [n for n, _ in reduce.fields]
    out_schema = ", ".join([*key_ddl, f"`{id_col}` {schema[id_col].dataType.simpleString()}", *acc_ddl])
    state_schema = ", ".join(acc_ddl)

    def run(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches), ignore_index=True).sort_values(order, kind="stable")
        acc = tuple(state.get) if state.exists else None
        accs, acc = _fold_sorted(reduce, rows, acc)
        if acc is not None:
            state.update(tuple(acc))
        out = rows[[*keys, id_col]].copy()
        for i, n in enumerate(acc_names):
            out[n] = [a[i] for a in accs]
        yield out

    return stream.groupBy(*keys).applyInPandasWithState(run, out_schema, state_schema, out_mode, GroupStateTimeout.NoTimeout)
