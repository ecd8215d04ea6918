"""A keyed table kept current by streaming batches, stored as files.

Each batch writes only its own changes, as a *delta* folder named by the batch
id; writing a batch again replaces its folder, so replays after a restart change
nothing. Reading the table merges the deltas per key, on top of an optional base
table:

* ``additive`` columns are summed over the deltas (counts, sums);
* otherwise the delta row with the greatest ``order`` value wins (last write).

Keys present in any delta replace the base row; base keys without deltas stay.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F


@dataclass
class KeyedDeltaTable:
    path: str
    keys: list[str]
    values: list[str]
    additive: bool = True
    order: list[str] | None = None

    def delta_path(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id:012d}"

    def write_delta(self, changes: DataFrame, batch_id: int) -> None:
        """Store one batch's changes (already reduced to one row per key)."""
        cols = [*self.keys, *self.values, *(self.order or [])]
        changes.select(*cols).write.mode("overwrite").parquet(self.delta_path(batch_id))

    def merged(self, spark: SparkSession, schema: str) -> DataFrame:
        """The per-key merge of all deltas written so far."""
        deltas = spark.read.schema(schema).parquet(self.path)
        if self.additive:
            return deltas.groupBy(*self.keys).agg(*[F.sum(v).alias(v) for v in self.values])
        last = F.max_by(F.struct(*[F.col(v) for v in self.values]), F.struct(*[F.col(c) for c in self.order]))
        return deltas.groupBy(*self.keys).agg(last.alias("_v")).select(*self.keys, "_v.*")

    def read(self, spark: SparkSession, schema: str, base: DataFrame | None = None) -> DataFrame:
        """The table now: merged deltas, plus base rows of keys no delta touched."""
        current = self.merged(spark, schema)
        if base is None:
            return current
        untouched = base.join(current.select(*self.keys), self.keys, "left_anti")
        return untouched.select(*self.keys, *self.values).unionByName(current.select(*self.keys, *self.values))
