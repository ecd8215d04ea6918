"""String expressions with JVM string semantics, evaluated natively by Spark."""

from __future__ import annotations

import re

from pyspark.sql import Column, functions as F


def jvm_split(s: Column, sep: str) -> Column:
    """Split at every occurrence of the single character ``sep`` the way the JVM's
    ``String.split`` does: leading and inner empty parts are kept, trailing empty
    parts are dropped, a text of separators only gives no parts and the empty text
    gives one empty part.
    """
    rx = re.escape(sep)
    stripped = F.regexp_replace(s, f"(?:{rx})+\\z", "")
    return (
        F.when(s.isNull(), F.lit(None).cast("array<string>"))
        .when(s == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, rx, -1))
    )


def utf16_length(s: Column) -> Column:
    """Length in UTF-16 code units (a character outside the basic plane counts 2)."""
    return (F.octet_length(F.encode(s, "UTF-16BE")) / 2).cast("int")


def utf16_units(s: Column) -> Column:
    """The UTF-16 code units of ``s``, as an array of ints."""
    hx = F.hex(F.encode(s, "UTF-16BE"))
    n = (F.length(hx) / 4).cast("int")
    units = F.transform(
        F.sequence(F.lit(0), n - 1),
        lambda i: F.conv(hx.substr(i * 4 + 1, F.lit(4)), 16, 10).cast("int"),
    )
    return F.when(n > 0, units).otherwise(F.array().cast("array<int>"))
