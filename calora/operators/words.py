"""Tokenising text lines and counting words."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from calora.functions.text import jvm_split
from calora.operators.ordered import CHUNK, OrderedKeys


def tokens(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("file_name", "line_no"), sep: str = " ") -> DataFrame:
    """One row per token: ``keep`` columns, ``pos`` (0-based) and ``token``.

    Lines are split at every ``sep`` with JVM split rules (see ``jvm_split``).
    """
    return lines.select(*keep, F.posexplode(jvm_split(F.col(line_col), sep)).alias("pos", "token"))


def word_count(toks: DataFrame, token_col: str = "token") -> DataFrame:
    """Exact-text word counts; partial counts are combined before the shuffle."""
    return toks.groupBy(F.col(token_col).alias("word")).agg(F.count(F.lit(1)).alias("count"))


def running_word_count(toks: DataFrame, order: list[str], chunk_col: str, token_col: str = "token") -> DataFrame:
    """For each token occurrence, the count of its word so far in ``order``.

    ``chunk_col`` (for example the file name) must not decrease along ``order``;
    a frequent word is then counted in one piece per chunk, never as a whole.
    """
    df = toks.withColumnRenamed(token_col, "word")
    seq = OrderedKeys(["word"], order, F.col(chunk_col))
    # Token occurrences are distinct rows, so chunk totals are plain partial counts.
    return seq.position(df, "count", raw=df).drop(CHUNK)
