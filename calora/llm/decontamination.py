"""Benchmark decontamination: a positional inverted index of the documents, searched for the benchmark's passages.

The index is a table in the shared folder. Each row is a segment of about a megabyte of text: its documents and the
sorted positions of every term that the benchmark uses. A passage is looked up from its rarest term on, by the count
of that term in the whole index: the positions of the next terms, moved by their distance, are intersected with
those that are left. Benchmarks of any size are searched in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from calora.llm.arrays import ALPHANUMERIC, word_hashes
from calora.llm.storage import stored

#: Characters of benchmark text that are searched for at once; one longer item is a block of its own.
BLOCK_CHARS = 16_000_000
_TERM = np.int64(1) << np.int64(40)


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list]:
    """The items in blocks that the driver can hold."""
    block, held = [], 0
    for row in benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text").where("text is not null").toLocalIterator():
        if block and held + len(row[1]) > block_chars:
            yield block
            block, held = [], 0
        block.append(tuple(row))
        held += len(row[1])
    if block:
        yield block


def _passages(items: list, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct terms, and per passage its item and its terms' numbers, -1 beyond the end of a short item."""
    owners, rows = [np.empty(0, np.int64)], [np.empty((0, length), np.uint64)]
    sizes = [np.empty(0, np.int64)]
    for first, words, at in word_hashes(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC):
        for k, (a, b) in enumerate(zip(at[:-1].tolist(), at[1:].tolist())):
            if b > a:
                own = np.zeros(max(b - a, length), np.uint64)
                own[: b - a] = words[a:b]
                found = np.lib.stride_tricks.sliding_window_view(own, length)
                rows.append(found)
                owners.append(np.full(len(found), first + k))
                sizes.append(np.full(len(found), min(b - a, length)))
    table, size = np.concatenate(rows), np.concatenate(sizes)
    there = np.arange(length) < size[:, None]
    terms = np.unique(table[there])
    return terms, np.concatenate(owners), np.where(there, np.searchsorted(terms, table), -1)


def build_index(docs: DataFrame, terms: np.ndarray, gap: int) -> DataFrame:
    """Segments of ``docs``: doc_ids, their word counts, and the postings of ``terms``; documents lie ``gap`` places apart."""
    known = docs.sparkSession.sparkContext.broadcast(terms)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, segment = known.value, TaskContext.get().partitionId() << 33
        maybe = np.zeros(1 << 16, bool)
        maybe[(terms & np.uint64(0xFFFF)).astype(np.int64)] = True
        for batch in batches:
            for first, words, at in word_hashes(batch.column(1), ALPHANUMERIC):
                near = np.flatnonzero(maybe[(words & np.uint64(0xFFFF)).astype(np.int64)])
                term = np.searchsorted(terms, words[near])
                same = terms[np.minimum(term, len(terms) - 1)] == words[near] if len(terms) else np.zeros(0, bool)
                place, term = near[same], term[same].astype(np.int64)
                postings = np.sort(term * _TERM + place + gap * (np.searchsorted(at, place, "right") - 1))
                used, counts = np.unique(postings // _TERM, return_counts=True)
                yield pa.RecordBatch.from_pydict({
                    "segment": pa.array([segment], pa.int64()),
                    "doc_ids": pa.array([batch.column(0)[first : first + len(at) - 1]], pa.list_(batch.column(0).type)),
                    "words": pa.array([np.diff(at)], pa.list_(pa.int64())),
                    "terms": pa.array([used], pa.list_(pa.int64())),
                    "counts": pa.array([counts], pa.list_(pa.int64())),
                    "positions": pa.array([(postings % _TERM).astype(np.int32).tobytes()], pa.binary()),
                })
                segment += 1

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(index, f"segment bigint, doc_ids array<{kind}>, words array<bigint>, terms array<bigint>, counts array<bigint>, positions binary")


def search_index(index: DataFrame, owners: np.ndarray, passages: np.ndarray, gap: int, reach: int) -> DataFrame:
    """Where ``passages`` occur: (segment, doc_no, item, start, end, near) by word, end exclusive, touching finds of an item joined.

    ``near`` marks passages all of whose terms lie within ``reach`` words of the rarest one, but in other places.
    """
    totals = np.zeros(int(passages.max(initial=0)) + 1, np.int64)
    for row in index.select(F.explode(F.arrays_zip("terms", "counts")).alias("t")).groupBy("t.terms").agg(F.sum("t.counts")).toLocalIterator():
        totals[row[0]] = row[1]
    often = np.where(passages < 0, np.iinfo(np.int64).max, totals[passages])
    by_rarity = np.argsort(often, axis=1, kind="stable")
    query = index.sparkSession.sparkContext.broadcast((owners, np.take_along_axis(passages, by_rarity, 1), by_rarity, (passages >= 0).sum(1)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owners, terms, offsets, sizes = query.value
        for batch in batches:
            for row in batch.to_pylist():
                used, counts = np.array(row["terms"], np.int64), np.array(row["counts"], np.int64)
                keys = np.repeat(used, counts) * _TERM + np.frombuffer(row["positions"], np.int32)
                if not len(keys):
                    continue
                low, high = np.searchsorted(keys, terms[:, 0] * _TERM), np.searchsorted(keys, (terms[:, 0] + 1) * _TERM)
                passage = np.repeat(np.arange(len(terms)), high - low)
                rarest = keys[np.arange(len(passage)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + np.repeat(low, high - low)] % _TERM
                start, exact = rarest - offsets[passage, 0], np.ones(len(passage), bool)
                for k in range(1, terms.shape[1]):
                    term, wanted = terms[passage, k] * _TERM, start + offsets[passage, k]
                    at = np.minimum(np.searchsorted(keys, term + wanted), len(keys) - 1)
                    here = (keys[at] == term + wanted) & (wanted >= 0)
                    done = terms[passage, k] < 0
                    exact &= here | done
                    if reach:
                        at = np.minimum(np.searchsorted(keys, term + np.maximum(rarest - reach, 0)), len(keys) - 1)
                        here |= (keys[at] >= term) & (keys[at] <= term + rarest + reach)
                    keep = here | done
                    passage, start, rarest, exact = passage[keep], start[keep], rarest[keep], exact[keep]
                if len(passage):
                    yield found(row, owners[passage], np.where(exact, start, rarest), np.where(exact, sizes[passage], 1), ~exact)

    def found(row: dict, item: np.ndarray, start: np.ndarray, size: np.ndarray, near: np.ndarray) -> pa.RecordBatch:
        order = np.lexsort((start, item, near))
        item, start, end, near = item[order], start[order], (start + size)[order], near[order]
        first = np.concatenate([[True], (item[1:] != item[:-1]) | (near[1:] != near[:-1]) | (start[1:] > end[:-1])])
        last = np.concatenate([first[1:], [True]])
        item, start, end, near = item[first], start[first], end[last], near[first]
        begins = np.concatenate([[0], np.cumsum(np.array(row["words"], np.int64) + gap)])
        doc = np.searchsorted(begins, start, "right") - 1
        return pa.RecordBatch.from_pydict({"segment": np.full(len(doc), row["segment"]), "doc_no": doc.astype(np.int32), "item": item.astype(np.int64), "start": start - begins[doc], "end": end - begins[doc], "near": near})

    return index.mapInArrow(search, "segment bigint, doc_no int, item bigint, start bigint, end bigint, near boolean")


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, length: int = 10, reach: int = 20, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Each document's words that lie in passages of ``length`` benchmark words, and the items that they come from.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text; other columns are ignored. Words are runs of ASCII
    letters, digits and all non-ASCII characters, A-Z as a-z. An item with fewer words is one passage; null, empty and
    wordless texts have none. Returns, for each row of ``docs``, (doc_id, n_words, n_hit, items, near_items): item_ids as
    sorted strings, a null id as an empty one. An item is near if all words of a passage lie within ``reach`` words of
    its rarest one, though not as that passage; near items don't count as hits.
    """
    spark, gap, finds, index = docs.sparkSession, length + reach + 1, [], None
    for items in _blocks(benchmark, block_chars):
        terms, owners, passages = _passages(items, length)
        index = stored(build_index(docs, terms, gap), "positional-index")
        names = spark.createDataFrame([(k, name) for k, (name, _) in enumerate(items)], "item bigint, item_id string")
        finds.append(search_index(index, owners, passages, gap, reach).join(names, "item").drop("item"))
    if index is None:
        index = stored(build_index(docs, np.empty(0, np.uint64), gap), "positional-index")
        finds.append(spark.createDataFrame([], "segment bigint, doc_no int, start bigint, end bigint, near boolean, item_id string"))
    matches = finds[0]
    for more in finds[1:]:
        matches = matches.unionByName(more)
    row = ["segment", "doc_no"]
    before = F.max("end").over(Window.partitionBy(*row, "near").orderBy("start", "end", "item_id").rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce(before, F.lit(0))))
    ids = lambda near: F.array_sort(F.collect_set(F.when(F.col("near") == near, F.col("item_id"))))
    hits = matches.withColumn("fresh", fresh).groupBy(*row).agg(F.sum(F.when(~F.col("near"), F.col("fresh"))).alias("n_hit"), ids(False).alias("items"), ids(True).alias("near_items"))
    rows = index.select("segment", F.posexplode(F.arrays_zip("doc_ids", "words")).alias("doc_no", "d")).select("segment", "doc_no", F.col("d.doc_ids").alias("doc_id"), F.col("d.words").alias("n_words"))
    none = F.array().cast("array<string>")
    return rows.join(hits, row, "left").select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"), F.coalesce("items", none).alias("items"), F.coalesce("near_items", none).alias("near_items"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its words inside 10-word benchmark passages, and a digest of the items that occur in it."""
    found = benchmark_overlap(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("bigint").alias("n_near_items"),
    )
