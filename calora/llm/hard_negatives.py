"""Hard negatives for contrastive training: rows of another label that score almost as high as a row of the same label.

Vectors are scaled to whole numbers, so that scores are exact and equal scores are ties. Scores come from products of
packed numbers: the components of several rows, shifted above zero, stand in separate fields of one wide number. One
product with an anchor's component then serves them all, and the sums are read out of the fields again.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

ROWS = 1024  # vectors that are scored at a time, against as many anchors
EXACT = 53  # bits of a whole number that a double holds exactly
FOUND = pa.schema([("anchor_id", pa.int64()), ("positive_id", pa.int64()), ("positive_score", pa.int64()), ("id", pa.int64()), ("score", pa.int64())])


def packed_scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The inner products of all ``anchors`` and ``rows``, both matrices of whole numbers; they must fit 64 bits."""
    bias = max(1, int(abs(anchors).max(initial=0)), int(abs(rows).max(initial=0)))
    middle = 2 * bias * bias * rows.shape[1]
    width = (2 * middle).bit_length()
    fields = EXACT // width
    kind = np.float64 if fields else object  # numbers too large for a double are multiplied as Python's own
    fields = fields or 4
    if kind is object:
        anchors, rows = (np.array([int(x) for x in table.flat], object).reshape(table.shape) for table in (anchors, rows))
    wide = np.zeros((math.ceil(len(rows) / fields), rows.shape[1]), kind)
    for field in range(fields):
        own = rows[field::fields]
        wide[: len(own)] += (own + bias) * 2 ** (field * width)
    sums = anchors @ wide.T + sum(middle << (field * width) for field in range(fields))
    sums = sums.astype(np.int64) if kind is np.float64 else sums
    shift = middle + bias * anchors.sum(axis=1, keepdims=True)
    out = np.empty((len(anchors), len(rows)), np.int64)
    for field in range(fields):
        own = out[:, field::fields]
        own[:] = ((sums[:, : own.shape[1]] >> (field * width)) & ((1 << width) - 1)) - shift.astype(sums.dtype)
    return out


def leading(group: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of each group's first ``k`` entries by falling score, then rising id, in order of the groups."""
    order = np.lexsort((ids, -score, group))
    own = group[order]
    return order[np.arange(len(own)) - np.searchsorted(own, own) < k]


@dataclass
class Search:
    """Anchors of one vector length, and for each what it looks for: scores from ``low`` to ``high`` among its own or the other labels."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    same: bool
    anchor: np.ndarray  # of each thing looked for, the anchor's place
    low: np.ndarray
    high: np.ndarray
    positive: np.ndarray  # the positive that the limits come from

    def scan(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, found: tuple, k: int) -> tuple:
        """``found`` (place of the thing looked for, score, id), brought up to date with more rows."""
        scores = packed_scores(self.vectors, vectors)
        fits = ((self.labels[:, None] == labels) == self.same) & (self.ids[:, None] != ids)
        low = self.low.copy()
        full = np.flatnonzero(np.bincount(found[0], minlength=len(low)) == k)
        low[full] = found[1][np.searchsorted(found[0], full, "right") - 1]
        parts = [found]
        for first in range(0, len(low), ROWS):
            some = slice(first, first + ROWS)
            own = scores[self.anchor[some]]
            slot, row = np.nonzero(fits[self.anchor[some]] & (own >= low[some, None]) & (own <= self.high[some, None]))
            parts.append((slot + first, own[slot, row], ids[row]))
        slot, score, row_id = (np.concatenate(x) for x in zip(*parts))
        keep = leading(slot, score, row_id, k)
        return slot[keep], score[keep], row_id[keep]


def scan_all(vectors: DataFrame, searches: list[Search], scale: int, k: int) -> DataFrame:
    """What ``searches`` find in ``vectors`` (id, label, vector), the first ``k`` of each with their rank from 1."""
    shared = vectors.sparkSession.sparkContext.broadcast(searches)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [(np.empty(0, np.int64),) * 3 for _ in shared.value]
        for batch in batches:
            lengths = pc.list_value_length(batch["vector"]).to_numpy(zero_copy_only=False)
            for length in np.unique(lengths):
                own = batch.filter(pa.array(lengths == length))
                table = whole(own["vector"], length, scale)
                ids, labels = own["id"].to_numpy(), own["label"].to_numpy()
                for i, search in enumerate(shared.value):
                    for first in range(0, len(ids) if search.vectors.shape[1] == length else 0, ROWS):
                        some = slice(first, first + ROWS)
                        found[i] = search.scan(ids[some], labels[some], table[some], found[i], k)
        for search, (slot, score, ids) in zip(shared.value, found):
            columns = [search.ids[search.anchor[slot]], search.positive[slot], search.high[slot], ids, score]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], schema=FOUND)

    found = vectors.mapInArrow(scan, "anchor_id bigint, positive_id bigint, positive_score bigint, id bigint, score bigint")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def whole(vectors: pa.Array, length: int, scale: int) -> np.ndarray:
    return np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)).reshape(-1, length)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, k: int = 5, least: int = 80, scale: int = 256, block: int = 65_536) -> DataFrame:
    """For each of ``anchors`` and each of its positives, the ``k`` highest-scoring rows of other labels that score from
    ``least`` percent of the positive's score up to that score: anchor_id, positive_id, rank, negative_id, both scores.

    Both tables have (id, label, vector). A component x counts as ``floor(scale * x)``. An anchor's positives are its
    ``positives`` highest-scoring other rows of the same label. Equal scores rank by id. Rows with a null id, label,
    vector or component, a component that isn't finite or no component at all take no part; an anchor is compared with vectors
    of its own length. A positive with a negative score has no negatives, as no score is in its range. An anchor id
    that stands in several rows counts with the least of them; repeated rows of ``vectors`` count each.

    Anchors are taken in blocks of about ``block``, each in two passes over the vectors, which are never shuffled. Only
    each task's leading rows are.
    """
    spark = vectors.sparkSession
    fine = "id is not null and label is not null and size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    vectors, anchors = (t.selectExpr("cast(id as bigint) id", "cast(label as bigint) label", "vector").where(fine) for t in (vectors, anchors))
    anchors = anchors.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("a")).select("id", "a.*")
    blocks = max(1, math.ceil(anchors.count() / block))
    result = spark.createDataFrame([], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint")
    for number in range(blocks):
        own = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number).orderBy("id").toArrow().combine_chunks()
        near = scan_all(vectors, list(same_label(own, scale)), scale, positives).orderBy("anchor_id", "rank").toArrow()
        found = scan_all(vectors, list(other_labels(own, near, scale, least)), scale, k)
        result = result.union(found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
    return result


def same_label(anchors: pa.Table, scale: int) -> Iterator[Search]:
    """Searches for the positives of ``anchors``, at most ``ROWS`` anchors in each."""
    lengths = pc.list_value_length(anchors["vector"]).to_numpy()
    for length in np.unique(lengths):
        places = np.flatnonzero(lengths == length)
        for first in range(0, len(places), ROWS):
            own = anchors.take(places[first : first + ROWS])
            table = whole(own["vector"].combine_chunks(), length, scale)
            n, limit = len(own), np.iinfo(np.int64)
            yield Search(own["id"].to_numpy(), own["label"].to_numpy(), table, True, np.arange(n), np.full(n, limit.min), np.full(n, limit.max), np.full(n, -1))


def other_labels(anchors: pa.Table, near: pa.Table, scale: int, least: int) -> Iterator[Search]:
    """Searches for the negatives of ``anchors`` that come close to their positives, ``near`` (ordered by anchor_id)."""
    of, positive, high = (near[c].to_numpy() for c in ("anchor_id", "id", "score"))
    for search in same_label(anchors, scale):
        own = np.flatnonzero(np.isin(of, search.ids))
        low = np.array([-(-least * int(score) // 100) for score in high[own]], np.int64)
        yield Search(search.ids, search.labels, search.vectors, False, np.searchsorted(search.ids, of[own]), low, high[own], positive[own])
