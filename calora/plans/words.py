"""Word jobs over the lines of text files: tokens, batch word count and the running
(stream-order) word count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from calora.operators.words import running_word_count, tokens, word_count
from calora.sources.tables import text_lines


def word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per space-separated token of every line."""
    return tokens(text_lines(spark, data_dir))


def batch_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case-sensitive word counts over all lines."""
    return word_count(tokens(text_lines(spark, data_dir)))


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each token occurrence with its word's count so far, in stream order
    (file name, line number, position). Files are the chunks of the scan."""
    toks = tokens(text_lines(spark, data_dir))
    out = running_word_count(toks, ["file_name", "line_no", "pos"], "file_name")
    return out.select("file_name", "line_no", "pos", "word", F.col("count").cast("long"))


_TOKENS_SQL = """
WITH t AS (
  SELECT file_name, line_no,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS toks
  FROM text_lines)
SELECT file_name, line_no, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos, unnest(toks) AS token FROM t
"""

WORD_TOKENS_SQL = _TOKENS_SQL

BATCH_WORD_COUNT_SQL = f"""
WITH k AS ({_TOKENS_SQL})
SELECT token AS word, count(*) AS count FROM k GROUP BY token
"""

STREAM_WORD_COUNT_SQL = f"""
WITH k AS ({_TOKENS_SQL})
SELECT file_name, line_no, pos, token AS word,
       count(*) OVER (PARTITION BY token ORDER BY file_name, line_no, pos
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS count
FROM k
"""
