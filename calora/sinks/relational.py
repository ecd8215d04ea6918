"""Relational sinks over JDBC: create a table from DDL, append rows, and upsert a
batch with one MERGE.

Rows are written by the executors with Spark's JDBC writer; only the DDL and the
MERGE statement run on the driver. A batch is reduced to one row per key before
it is written, so concurrent writes to a key cannot race.

Note: databases that compare VARCHAR with padding (trailing spaces ignored) will
match keys that differ only in trailing spaces; use a binary collation for exact
keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _connection(spark: SparkSession, url: str, props: dict[str, str]):
    jprops = spark._jvm.java.util.Properties()
    for k, v in props.items():
        jprops.setProperty(k, v)
    return spark._jvm.java.sql.DriverManager.getConnection(url, jprops)


def execute(spark: SparkSession, url: str, statements: list[str], props: dict[str, str] | None = None) -> None:
    """Run SQL statements on the database (from the driver)."""
    conn = _connection(spark, url, props or {})
    try:
        st = conn.createStatement()
        for sql in statements:
            st.execute(sql)
        st.close()
    finally:
        conn.close()


def table_exists(spark: SparkSession, url: str, table: str, props: dict[str, str] | None = None) -> bool:
    conn = _connection(spark, url, props or {})
    try:
        rs = conn.getMetaData().getTables(None, None, table.upper(), None)
        found = rs.next()
        if not found:
            rs = conn.getMetaData().getTables(None, None, table, None)
            found = rs.next()
        return bool(found)
    finally:
        conn.close()


def create_if_missing(spark: SparkSession, url: str, table: str, ddl: str, props: dict[str, str] | None = None) -> None:
    if not table_exists(spark, url, table, props):
        execute(spark, url, [ddl], props)


def append(df: DataFrame, url: str, table: str, props: dict[str, str] | None = None) -> None:
    df.write.jdbc(url, table, mode="append", properties=props or {})


def read(spark: SparkSession, url: str, table: str, props: dict[str, str] | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, properties=props or {})


def merge_upsert(
    spark: SparkSession,
    df: DataFrame,
    url: str,
    table: str,
    keys: list[str],
    values: list[str],
    props: dict[str, str] | None = None,
    staging: str | None = None,
    string_type: str = "VARCHAR(4000)",
) -> None:
    """Upsert ``df`` (one row per key) into ``table``: update matching keys, insert new ones.

    The rows go to a staging table in bulk, then one standard MERGE applies them.
    Text columns of the staging table are declared as ``string_type`` so they
    compare with the target's keys.
    """
    props = props or {}
    staging = staging or f"{table}_staging"
    rows = df.select(*keys, *values)
    text_cols = ", ".join(f"{f.name} {string_type}" for f in rows.schema if f.dataType.simpleString() == "string")
    w = rows.write
    if text_cols:
        w = w.option("createTableColumnTypes", text_cols)
    w.jdbc(url, staging, mode="overwrite", properties=props)
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    sets = ", ".join(f"{v} = s.{v}" for v in values)
    cols = ", ".join([*keys, *values])
    vals = ", ".join(f"s.{c}" for c in [*keys, *values])
    execute(
        spark,
        url,
        [
            f"MERGE INTO {table} t USING {staging} s ON {on} "
            f"WHEN MATCHED THEN UPDATE SET {sets} "
            f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({vals})"
        ],
        props,
    )
