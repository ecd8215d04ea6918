"""Replaying a stored table as a stream.

A stored table is cut into consecutive slices of an order column (for example
the arrival time, or a file name in code-point order; the distinct names of a
text column are ranked, a table as small as the number of files). One pass over
the table writes all slices, each as a folder with as many files as there are
tasks. ``stream`` then reads the slices that have arrived so far, so that a stream
can be stopped, find newly arrived data and be restarted from its checkpoint. This
serves backfills of streaming jobs from history as well as tests.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import StringType, TimestampType


@dataclass
class SliceReplay:
    """``slices`` slices of ``df`` along ``order_col``, in ``folder``."""

    df: DataFrame
    order_col: str
    slices: int
    folder: str

    def _sliced(self) -> DataFrame:
        """The rows with their slice number, from 0."""
        kind, order = self.df.schema[self.order_col].dataType, F.col(self.order_col)
        if isinstance(kind, StringType):
            values = self.df.select(self.order_col).distinct()
            rank = F.row_number().over(Window.orderBy(self.order_col)) - 1
            return self.df.join(values.select(self.order_col, F.floor(rank * self.slices / F.lit(max(1, values.count()))).alias("slice")), self.order_col)
        number = F.unix_micros(order) if isinstance(kind, TimestampType) else order
        low, high = self.df.agg(F.min(number), F.max(number)).first()
        width = max(1, ((high or 0) - (low or 0) + self.slices) // self.slices)
        return self.df.withColumn("slice", F.least(F.floor((number - F.lit(low or 0)) / F.lit(width)), F.lit(self.slices - 1)))

    def write(self) -> None:
        self._sliced().write.mode("overwrite").partitionBy("slice").parquet(self.folder)

    def stream(self, spark: SparkSession, schema: str, arrived: int) -> DataFrame:
        """A streaming DataFrame over the first ``arrived`` slices; what is new since the last run comes as one batch."""
        names = ",".join(map(str, range(arrived)))
        return spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(f"{self.folder}/slice={{{names}}}")
