"""A filter of fixed size for sets of hashes that are too large to broadcast."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

FILTER_BITS = 1 << 26
_BITS_A_BUCKET = 32768


class HashFilter:
    """Tells which hashes are surely not among those of a one-column table; the more it holds, the more it lets through."""

    def __init__(self, hashes: DataFrame) -> None:
        place = F.pmod(hashes.columns[0], F.lit(FILTER_BITS))
        bitmap = np.zeros(FILTER_BITS // 8, np.uint8)
        rows = hashes.groupBy(F.floor(place / _BITS_A_BUCKET).alias("bucket")).agg(F.bitmap_construct_agg(place % _BITS_A_BUCKET).alias("bits"))
        for row in rows.collect():  # 8 MB at most
            bitmap[row.bucket * _BITS_A_BUCKET // 8 :][: len(row.bits)] = np.frombuffer(row.bits, np.uint8)
        self._bits = hashes.sparkSession.sparkContext.broadcast(bitmap)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        bit = hashes % FILTER_BITS
        return (self._bits.value[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)
