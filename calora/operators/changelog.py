"""Changelogs of updating aggregates.

A retract changelog turns each update of a keyed aggregate into messages
``(is_add=false, old)`` followed by ``(is_add=true, new)``; the first value of a
key is a single addition. Applying the messages in order leaves the final
aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def retract_messages(df: DataFrame, keys: list[str], count_col: str) -> DataFrame:
    """Messages for a running count: ``count_col`` is the key's count after each row
    (1, 2, ...). Emits ``keys, seq, is_add, count`` with ``seq`` the 1-based
    message number within the key."""
    n = F.col(count_col).cast("long")

    def msg(seq, add, cnt):
        return F.struct(seq.alias("seq"), F.lit(add).alias("is_add"), cnt.alias("count"))

    messages = F.when(n == 1, F.array(msg(F.lit(1).cast("long"), True, n))).otherwise(
        F.array(msg(2 * n - 2, False, n - 1), msg(2 * n - 1, True, n))
    )
    return df.select(*keys, F.inline(messages))


def apply_changelog(changes: DataFrame, keys: list[str], seq_col: str = "seq", value_col: str = "count") -> DataFrame:
    """The table a changelog leaves behind: per key, the value of its last addition
    unless a later retraction removed it."""
    last = changes.groupBy(*keys).agg(F.max_by(F.struct("is_add", value_col), F.col(seq_col)).alias("_last"))
    return last.where(F.col("_last.is_add")).select(*keys, F.col(f"_last.{value_col}").alias(value_col))
