"""File sinks: headerless CSV with values written exactly (no trimming), CSV routed to
one folder per branch in a single pass, and text lines."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Values are written as they are: no whitespace trimming, null as an empty field.
CSV_OPTIONS = {
    "header": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "escapeQuotes": "true",
}


def stored_rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of a Parquet table that may not be there yet; then there are none."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None, quote_all: bool = False) -> None:
    """Write headerless CSV. With ``quote_all`` a byte-order mark at the start of a file's first value is kept when it is read."""
    w = df.write.mode(mode).options(**CSV_OPTIONS).option("quoteAll", quote_all)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true").csv(path)


def write_routed_csv(df: DataFrame, route_col: str, path: str) -> None:
    """Write each route's rows to ``path/<route_col>=<route>`` in one pass over ``df``."""
    write_csv(df, path, partition_by=[route_col])


def write_text(df: DataFrame, line_col: str, path: str, mode: str = "overwrite", max_records_per_file: int | None = None) -> None:
    w = df.select(line_col).write.mode(mode)
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", str(max_records_per_file))
    w.text(path)
