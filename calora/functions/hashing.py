"""The JVM string hash, scaled by a factor, as a native column expression."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from calora.functions.text import utf16_units

_MOD = 1 << 32


def java_string_hash(s: Column, factor: int = 1) -> Column:
    """``s.hashCode() * factor`` with 32-bit wrap-around, computed exactly.

    The polynomial ``sum(u_i * 31^(n-1-i))`` over the UTF-16 code units is folded
    modulo 2^32 in 64-bit arithmetic (no overflow, so it is safe under ANSI mode),
    then multiplied by the factor modulo 2^32 and read as a signed 32-bit value.
    The empty text hashes to 0.
    """
    folded = F.aggregate(
        utf16_units(s),
        F.lit(0).cast("long"),
        lambda acc, u: F.pmod(acc * 31 + u, F.lit(_MOD)),
    )
    scaled = F.pmod(folded * F.lit(factor % _MOD).cast("long"), F.lit(_MOD))
    signed = F.when(scaled >= F.lit(1 << 31), scaled - F.lit(_MOD)).otherwise(scaled)
    return F.when(s.isNull(), F.lit(None)).otherwise(signed.cast("int"))


def java_string_hash_py(text: str, factor: int = 1) -> int:
    """The same hash in plain Python, used by the user-function form."""
    h = 0
    data = text.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (h * 31 + ((data[i] << 8) | data[i + 1])) % _MOD
    h = (h * factor) % _MOD
    return h - _MOD if h >= (1 << 31) else h
