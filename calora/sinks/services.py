"""Sinks for external services: a search index (bulk JSON), a key-value hash store
and a message topic.

Payloads are built as DataFrame columns by Spark; transport happens per
partition on the executors (one connection per partition, requests batched), so
nothing is gathered on the driver. Without an endpoint the payloads are written
as files, which is also how they are tested here (no service runs in this
environment).
"""

from __future__ import annotations

import json
import socket
import urllib.request
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, functions as F


# -- search index ------------------------------------------------------------------
def bulk_index_lines(df: DataFrame, index: str, id_col: str, doc: Column) -> DataFrame:
    """Bulk-API lines: an ``index`` action with the document id, then the document."""
    action = F.to_json(F.struct(F.struct(F.lit(index).alias("_index"), F.col(id_col).alias("_id")).alias("index")))
    return df.select(F.concat(action, F.lit("\n"), doc).alias("value"))


def bulk_upsert_lines(df: DataFrame, index: str, id_col: str, doc: Column) -> DataFrame:
    """Bulk-API lines that upsert: an ``update`` action and ``{"doc": ..., "doc_as_upsert": true}``."""
    action = F.to_json(F.struct(F.struct(F.lit(index).alias("_index"), F.col(id_col).alias("_id")).alias("update")))
    body = F.concat(F.lit('{"doc":'), doc, F.lit(',"doc_as_upsert":true}'))
    return df.select(F.concat(action, F.lit("\n"), body).alias("value"))


def post_bulk(lines: DataFrame, endpoint: str, batch_lines: int = 1000) -> None:
    """POST the bulk lines to ``endpoint`` (``http://host:port/_bulk``) from each partition."""

    def send(rows: Iterable) -> None:
        buf: list[str] = []

        def flush() -> None:
            if buf:
                data = ("\n".join(buf) + "\n").encode("utf-8")
                req = urllib.request.Request(endpoint, data=data, headers={"Content-Type": "application/x-ndjson"})
                with urllib.request.urlopen(req) as resp:
                    body = json.loads(resp.read() or b"{}")
                    if body.get("errors"):
                        raise RuntimeError("bulk request reported errors")
                buf.clear()

        for r in rows:
            buf.append(r["value"])
            if len(buf) >= batch_lines:
                flush()
        flush()

    lines.foreachPartition(send)


# -- key-value hash ------------------------------------------------------------------
def hset_commands(df: DataFrame, hash_col: str, field_col: str, value_col: str) -> DataFrame:
    """One ``HSET hash field value`` command per row, in the store's wire format."""

    def bulk(c: Column) -> Column:
        return F.concat(F.lit("$"), F.octet_length(c).cast("string"), F.lit("\r\n"), c, F.lit("\r\n"))

    cmd = F.concat(F.lit("*4\r\n$4\r\nHSET\r\n"), bulk(F.col(hash_col)), bulk(F.col(field_col)), bulk(F.col(value_col)))
    return df.select(cmd.alias("value"))


def send_commands(commands: DataFrame, host: str, port: int, batch: int = 1000) -> None:
    """Pipeline the commands to the store from each partition and check every reply."""

    def send(rows: Iterable) -> None:
        with socket.create_connection((host, port)) as s:
            f = s.makefile("rb")
            pending = 0
            out: list[bytes] = []

            def flush() -> None:
                nonlocal pending
                s.sendall(b"".join(out))
                out.clear()
                for _ in range(pending):
                    line = f.readline()
                    if line.startswith(b"-"):
                        raise RuntimeError(line.decode("utf-8", "replace"))
                pending = 0

            for r in rows:
                out.append(r["value"].encode("utf-8"))
                pending += 1
                if pending >= batch:
                    flush()
            flush()

    commands.foreachPartition(send)


# -- topic ----------------------------------------------------------------------------
def publish(df: DataFrame, bootstrap: str, topic: str, key: Column | None = None, value: Column | None = None) -> None:
    """Write ``value`` (and ``key``) to a Kafka topic. Needs the Kafka connector on the classpath."""
    out = df.select(
        (key if key is not None else F.lit(None).cast("string")).alias("key"),
        (value if value is not None else F.col("value")).alias("value"),
    )
    out.write.format("kafka").option("kafka.bootstrap.servers", bootstrap).option("topic", topic).save()
