"""Removal of passages that repeat anywhere in the corpus, by interval expansion on Burrows-Wheeler transforms.

A passage is a string of ``length`` bytes. It belongs to the group of its anchor: the shorter string inside it with
the smallest hash, wherever the passage stands. So every group can be judged by itself. Consecutive passages with one
anchor travel together as a piece of text, and anchors that occur once are left out from the start.

Each task lays pieces of whole groups end to end and takes their Burrows-Wheeler transform. Backward extension, breadth
first, then yields the common prefixes of neighbouring suffixes by increasing value and stops at ``length``: what is
left shares a whole passage. Equal pieces are merged and counted before, and a group of nothing but copies of one
piece needs no transform. A group with too many different pieces for one task is cut anew by longer anchors, at
last by whole passages, so that no passage, however frequent, makes a task large.

Anchors and pieces go by 64-bit hashes; a chance collision has odds of about n^2 / 2^65 for n different ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from calora.llm.arrays import BYTES, SLICE_BYTES, running_hash, slices, span_hash, text_bytes
from calora.llm.bitmaps import HashFilter
from calora.llm.storage import stored

#: Different pieces of one group that a task may hold, and bytes of text whose transform is taken at once.
GROUP_PIECES = 2048
TRANSFORM_BYTES = 1 << 20
_PLACE = np.uint64((1 << 22) - 1)
_PIECE = "row bigint, start bigint, anchor bigint, piece bigint, bytes binary"


def ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All numbers of the ranges from ``start`` on, one range after the other."""
    return np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())


def cut_pieces(data: np.ndarray, at: np.ndarray, length: int, anchor: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Pieces that together hold every passage of the texts once: start and end in ``data``, anchor hash, piece hash."""
    wide = length - anchor + 1
    for first, last in slices(at):
        for begin in range(int(at[first]), int(at[last]), 2 * SLICE_BYTES):
            own = data[begin : min(begin + 2 * SLICE_BYTES + length - 1, int(at[last]))]
            count = len(own) - length + 1
            if count < 1:
                continue
            prefix, place = running_hash(BYTES[own]), np.arange(len(own) - anchor + 1)
            grams = span_hash(prefix, place, place + anchor)
            least, span = (grams & ~_PLACE) | place.astype(np.uint64), 1
            while span * 2 <= wide:
                least, span = np.minimum(least[:-span], least[span:]), span * 2
            chosen = (np.minimum(least[:count], least[wide - span :][:count]) & _PLACE).astype(np.int64)
            edges = at[first : last + 1] - begin
            text = np.cumsum(np.bincount(edges[(edges >= 0) & (edges < len(own))], minlength=len(own)))
            whole = text[length - 1 :] == text[:count]
            start = np.flatnonzero(np.concatenate([[True], (chosen[1:] != chosen[:-1]) | (whole[1:] != whole[:-1])]))
            end = np.append(start[1:], count) + length - 1
            start, end = start[whole[start]], end[whole[start]]
            yield begin + start, begin + end, grams[chosen[start]].view(np.int64), span_hash(prefix, start, end).view(np.int64)


def repeated_starts(text: np.ndarray, length: int) -> np.ndarray:
    """Marks the places of ``text``, taken as a ring, whose next ``length`` bytes start at another place too."""
    n = len(text)
    key = np.zeros(n, np.uint64)
    for k in range(8):
        key = (key << np.uint64(8)) | np.roll(text, -k)
    depth = 8
    while True:  # suffixes sorted by at least ``length`` bytes; their order beyond that doesn't matter
        suffixes = np.argsort(key).astype(np.int32)
        ordered = key[suffixes]
        rank = np.empty(n, np.int64)
        rank[suffixes] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]]))
        if depth >= length:
            break
        key, depth = rank * n + np.roll(rank, -depth), depth * 2

    transform = text[suffixes - 1]
    by_byte = np.argsort(transform, kind="stable").astype(np.int32)
    back, before, after = np.empty(n, np.int32), np.full(n, -1, np.int32), np.full(n, n, np.int32)
    back[by_byte] = np.arange(n)
    same = transform[by_byte[1:]] == transform[by_byte[:-1]]
    before[by_byte[1:][same]], after[by_byte[:-1][same]] = by_byte[:-1][same], by_byte[1:][same]

    apart = np.zeros(n + 1, bool)  # does the suffix at this rank share less than ``length`` bytes with the one before
    apart[0] = True
    low, high = np.array([0]), np.array([n])
    for _ in range(length):
        size = high - low
        inside = ranges(low, size)
        firsts, lasts = before[inside] < np.repeat(low, size), after[inside] >= np.repeat(high, size)
        low, high = np.sort(back[inside[firsts]]), np.sort(back[inside[lasts]]) + 1
        fresh = ~apart[high]
        low, high = low[fresh], high[fresh]
        apart[high] = True
        if not len(low):
            break
    shares = np.flatnonzero(~apart[:n])
    found = np.zeros(n, bool)
    found[suffixes[shares]] = found[suffixes[shares - 1]] = True
    return found


def _pieces(texts: DataFrame, length: int, anchor: int, known: HashFilter | None = None) -> DataFrame:
    """Pieces of ``texts`` (row, start, bytes) by anchors of ``anchor`` bytes, those that ``known`` rules out left out."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = text_bytes(batch.column(2))
            rows, starts = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for start, end, anchors, pieces in cut_pieces(data, at, length, anchor):
                if known:
                    maybe = known.may_hold(anchors)
                    start, end, anchors, pieces = start[maybe], end[maybe], anchors[maybe], pieces[maybe]
                text = np.searchsorted(at, start, "right") - 1
                offsets = np.concatenate([[0], np.cumsum(end - start)]).astype(np.int32)
                held = pa.BinaryArray.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(data[ranges(start, end - start)])])
                yield pa.RecordBatch.from_arrays([pa.array(rows[text]), pa.array(starts[text] + start - at[text]), pa.array(anchors), pa.array(pieces), held], names=["row", "start", "anchor", "piece", "bytes"])

    return texts.select("row", "start", "bytes").mapInArrow(cut, _PIECE)


def _repeated_anchors(texts: DataFrame, length: int, anchor: int) -> HashFilter:
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, found, _ in cut_pieces(*text_bytes(batch.column(0)), length, anchor):
                yield pa.RecordBatch.from_pydict({"anchor": found})

    counts = texts.select("bytes").mapInArrow(anchors, "anchor bigint").groupBy("anchor").count()
    return HashFilter(counts.where("count > 1").select("anchor"))


def _judged(distinct: DataFrame, length: int) -> DataFrame:
    """(piece, from, to) for the bytes of each piece that lie in repeated passages, from whole groups of pieces."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, chosen, held, size = None, [], [], 0
        for batch in batches:
            for anchor, piece, copies, text in zip(*(batch.column(k).to_pylist() for k in range(4))):
                if anchor != group and size > TRANSFORM_BYTES:
                    yield spans(chosen, held)
                    chosen, held, size = [], [], 0
                group = anchor
                for _ in range(min(copies, 2)):
                    chosen.append(piece)
                    held.append(text)
                    size += len(text) + 1
        if held:
            yield spans(chosen, held)

    def spans(pieces: list[int], texts: list[bytes]) -> pa.RecordBatch:
        text = np.frombuffer(b"\xff".join([*texts, b""]), np.uint8)  # a byte that UTF-8 never uses parts the pieces
        sizes = np.array([len(t) for t in texts])
        begin = np.cumsum(sizes + 1) - sizes - 1
        found, valid = repeated_starts(text, length), np.zeros(len(text) + 1, bool)
        valid[ranges(begin, sizes - length + 1)] = True
        valid[:-1] &= found
        start = np.flatnonzero(valid & ~np.roll(valid, 1))
        end = np.flatnonzero(valid & ~np.roll(valid, -1)) + length
        owner = np.searchsorted(begin, start, "right") - 1
        return pa.RecordBatch.from_pydict({"piece": np.array(pieces, np.int64)[owner], "from": start - begin[owner], "to": end - begin[owner]})

    # By a hash of its own: a shuffle by the plain anchor could be merged with a join's, which may split large groups.
    whole = distinct.select("anchor", "piece", "copies", "bytes").repartition(F.xxhash64("anchor")).sortWithinPartitions("anchor")
    return whole.mapInArrow(judge, "piece bigint, from bigint, to bigint").distinct()


def repeated_spans(texts: DataFrame, length: int, anchor: int) -> DataFrame:
    """(row, from, to) for bytes of ``texts`` (row, start, bytes) in repeated passages; spans may touch and overlap."""
    pieces, found = _pieces(texts, length, anchor, _repeated_anchors(texts, length, anchor)), None
    while True:
        pieces = stored(pieces, "repeat-pieces")
        distinct = stored(pieces.groupBy("anchor", "piece").agg(F.count("*").alias("copies"), F.first("bytes").alias("bytes")), "distinct-pieces")
        groups = distinct.groupBy("anchor").agg(F.count("*").alias("n"), F.sum("copies").alias("copies")).where("copies > 1")
        large = groups.where(F.col("n") > GROUP_PIECES).select("anchor")
        small = distinct.join(groups.where(F.col("n") <= GROUP_PIECES).select("anchor", "n"), "anchor")
        alike = small.where("n = 1").select("piece", F.lit(0).cast("bigint").alias("from"), F.length("bytes").cast("bigint").alias("to"))
        spans = pieces.select("row", "start", "piece").join(_judged(small.where("n > 1"), length).union(alike), "piece")
        spans = spans.select("row", (F.col("start") + F.col("from")).alias("from"), (F.col("start") + F.col("to")).alias("to"))
        found = found.unionByName(spans) if found else spans
        if anchor == length or large.isEmpty():
            return found
        anchor = length - (length - anchor) // 6
        pieces = _pieces(pieces.join(large, "anchor", "left_semi"), length, anchor)


def remove_repeats(docs: DataFrame, length: int = 200, anchor: int = 64) -> DataFrame:
    """Each document without the bytes covered by a string of ``length`` bytes that also starts anywhere else.

    ``docs`` needs doc_id and text; other columns are ignored. Texts count as UTF-8 bytes, null as empty; strings never
    cross documents, but may overlap and repeat within one. Returns, for each row of ``docs``, (doc_id, n_bytes, kept,
    removed): ``kept`` has the remaining bytes, which may begin or end inside a character, ``removed`` the maximal
    removed runs (from, to) in order, end exclusive. Rows with null or repeated ids are judged like all others.
    """
    kind = dict(docs.dtypes)["doc_id"]
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("bytes")), "numbered-texts")
    spans = repeated_spans(rows.select("row", F.lit(0).cast("bigint").alias("start"), "bytes"), length, anchor)
    spans = spans.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("from", "to"))).alias("spans"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed = [], []
            for text, spans in zip(batch.column(1), batch.column(2)):
                data, runs = np.frombuffer(text.as_buffer(), np.uint8), []
                if spans.is_valid:
                    start, end = (spans.values.field(k).to_numpy() for k in range(2))
                    end = np.maximum.accumulate(end)
                    first = np.concatenate([[True], start[1:] > end[:-1]])
                    start, end = start[first], end[np.append(first[1:], True)]
                    data = np.delete(data, ranges(start, end - start))
                    runs = [{"from": a, "to": b} for a, b in zip(start.tolist(), end.tolist())]
                kept.append(data.tobytes())
                removed.append(runs)
            sizes = pa.array([len(t.as_buffer()) for t in batch.column(1)], pa.int64())
            run = pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, pa.array(kept, pa.binary()), pa.array(removed, run)], names=["doc_id", "n_bytes", "kept", "removed"])

    return rows.join(spans, "row", "left").select("doc_id", "bytes", "spans").mapInArrow(keep, f"doc_id {kind}, n_bytes bigint, kept binary, removed array<struct<from: bigint, to: bigint>>")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with what is left of it, as a digest, once passages of 200 bytes that repeat anywhere are gone."""
    found = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    removed = F.col("n_bytes") - F.length("kept")
    return found.select("doc_id", "n_bytes", removed.cast("bigint").alias("n_removed"), F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
