"""Similarity join of documents on word shingles, by parts of their sets that are equal.

Shingle hashes are dealt into ranges. Two sets that are similar enough differ in few shingles, so they agree in all but
as many ranges, and share one of the first few parts under any global order. A part holds several shingles, so sets that
merely have a passage in common seldom share one. Parity sketches then give a lower bound of how far two sets differ,
and only pairs within the limit become rows and have their whole sets compared.

Documents with equal sets are one node. A group of near copies is first joined to a few of its own nodes, and
only nodes that are still apart are then compared pair by pair, so no group brings forth all of its pairs.
Nodes, parts and shingles are 64-bit hashes; a chance collision has odds of about n^2 / 2^65 for n different sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from calora.llm.arrays import SPACED, mixed, run_hashes, word_hashes
from calora.llm.bitmaps import HashFilter
from calora.llm.components import connected_components
from calora.llm.storage import cut, stored

#: Nodes with a part in common that a task compares with as many others; more are dealt out in blocks of this size.
BLOCK = 4096
_ROWS = 1 << 17


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's sorted set of hashed shingles; fewer than ``size`` words make one shingle, none make an empty set."""
    for _, words, at in word_hashes(texts, SPACED):
        runs = run_hashes(words, size)
        for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
            yield np.unique(runs[a : b - size + 1]) if b - a >= size else run_hashes(words[a:b], b - a)[: b - a]


def node_of(tokens: np.ndarray) -> int:
    return int((mixed(tokens, 7).sum(dtype=np.uint64) + np.uint64(len(tokens))).astype(np.int64)) if len(tokens) else 0


def most_apart(sizes: int, percent: int) -> int:
    """In how many shingles two sets of ``percent`` similarity can differ that have ``sizes`` together."""
    return sizes * (100 - percent) // (100 + percent)


def size_classes(percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest set size of each class, and in how many shingles its sets can differ from similar ones as large or larger."""
    low = [1]
    while low[-1] < 1 << 31:
        low.append(max(low[-1] + 1, low[-1] * 3 // 2))
    return np.array(low[:-1]), np.array([most_apart(n - 1 + 100 * (n - 1) // percent, percent) for n in low[1:]])


def part_keys(tokens: np.ndarray, percent: int, classes: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Hashes of parts of a sorted set; every other set of ``percent`` similarity has one of them too.

    The smaller set's class fixes the ranges, so a set takes part in its own class and in those of smaller partners.
    The parts with the most shingles go first. A set with too few parts adds single shingles, which similar sets share too.
    """
    n, found = len(tokens), []
    least = -(-percent * n // 100)
    first, last = np.searchsorted(classes[0], [least, n], "right") - 1
    for k in range(first, last + 1 if n else 0):
        apart = int(classes[1][k])
        part = (tokens >> np.uint64(32)) * np.uint64(apart + 1 + (apart + 1) // 2) >> np.uint64(32)
        start = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        keys = mixed(np.add.reduceat(tokens, start) + mixed(part[start], 8), k)
        if len(keys) > apart:
            keys = keys[np.lexsort((keys, start - np.append(start[1:], n)))[: apart + 1]]
        else:
            found.append(mixed(tokens[: n - least + 1], 9))
        found.append(keys)
    return np.unique(np.concatenate(found)) if found else tokens


def parity_sketch(tokens: np.ndarray) -> bytes:
    """Bits that each tell if an odd number of shingles fell on them, two to four for each shingle."""
    bits = 1 << max(6, len(tokens).bit_length() + 1)
    return np.packbits(np.bincount((tokens & np.uint64(bits - 1)).astype(np.int64), minlength=bits).astype(np.uint8) & 1).tobytes()


def sketches_apart(a: pa.Array, b: pa.Array) -> np.ndarray:
    """For pairs of parity sketches, a number of shingles in which their sets differ at least."""
    sizes = np.stack([pa.compute.binary_length(x).to_numpy() for x in (a, b)])
    out = np.zeros(len(a), np.int64)
    for kind in np.unique(sizes, axis=1).T:
        at = np.flatnonzero((sizes == kind[:, None]).all(axis=0))
        bits = [np.frombuffer(b"".join(x.take(pa.array(at)).to_pylist()), np.uint8).reshape(len(at), -1, kind.min()) for x in (a, b)]
        out[at] = np.bitwise_count(np.bitwise_xor.reduce(np.concatenate(bits, axis=1), axis=1)).sum(axis=1)
    return out


def _profiles(docs: DataFrame, size: int) -> DataFrame:
    """Per document: its id, set size, node and parity sketch."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(len(tokens), node_of(tokens), parity_sketch(tokens)) for tokens in shingle_sets(batch.column(1), size)]
            sizes, nodes, sketches = zip(*rows) if rows else ((), (), ())
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(sketches, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "node", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(profile, f"doc_id {dict(docs.dtypes)['doc_id']}, n_shingles bigint, node bigint, sketch binary")


def _shared_parts(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """(part, node, low, high) for parts that several nodes have, with the smallest and largest of these."""
    classes = size_classes(percent)

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen, held, rows = set(), [], 0
            for tokens in shingle_sets(batch.column(0), size):
                node = node_of(tokens)
                if len(tokens) and node not in seen:
                    seen.add(node)
                    held.append((node, part_keys(tokens, percent, classes)))
                    rows += len(held[-1][1])
                if rows > _ROWS:
                    yield table(held)
                    held, rows = [], 0
            if held:
                yield table(held)

    def table(held: list[tuple[int, np.ndarray]]) -> pa.RecordBatch:
        nodes = np.repeat(np.array([node for node, _ in held], np.int64), [len(keys) for _, keys in held])
        return pa.RecordBatch.from_pydict({"part": np.concatenate([keys for _, keys in held]).view(np.int64), "node": nodes})

    same = Window.partitionBy("part")
    rows = docs.select("text").mapInArrow(parts, "part bigint, node bigint").repartition("part")
    return rows.select("part", "node", F.min("node").over(same).alias("low"), F.max("node").over(same).alias("high")).where("low < high").distinct()


def _sets_of(docs: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    """The whole sets of ``nodes``. A bitmap of fixed size spares most other documents; what it lets through is joined away."""
    wanted = HashFilter(nodes)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[int, np.ndarray] = {}
            for tokens in shingle_sets(batch.column(0), size):
                node = node_of(tokens)
                if wanted.may_hold(np.array([node]))[0]:
                    found[node] = tokens.view(np.int64)
            yield pa.RecordBatch.from_pydict({"node": pa.array(list(found), pa.int64()), "tokens": pa.array(list(found.values()), pa.list_(pa.int64()))})

    return docs.select("text").mapInArrow(pick, "node bigint, tokens array<bigint>").join(nodes, "node", "left_semi").dropDuplicates(["node"])


def _near_stars(pairs: DataFrame, info: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) that sizes and sketches let through."""

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = sketches_apart(batch.column("sketch_a"), batch.column("sketch_b"))
            yield batch.select(["a", "b"]).filter(pa.array(apart <= most_apart(batch.column("sizes").to_numpy(), percent)))

    both = pairs.join(_side(info, "a"), "a").join(_side(info, "b"), "b")
    both = both.where(100 * F.least("n_shingles_a", "n_shingles_b") >= percent * F.greatest("n_shingles_a", "n_shingles_b"))
    return both.select("a", "b", "sketch_a", "sketch_b", (F.col("n_shingles_a") + F.col("n_shingles_b")).alias("sizes")).mapInArrow(near, "a bigint, b bigint")


def _near_in_parts(rows: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) with a part in common and different components that sizes and sketches let through.

    ``rows`` has part, node, component, n_shingles and sketch. Pairs are compared where a part's nodes lie together.
    """

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, table]).combine_chunks() if held else table
            start = starts(held)
            if start[-1]:  # the last group may go on in the next batch
                yield from compared(held.slice(0, start[-1]))
                held = held.slice(start[-1])
        if held:
            yield from compared(held)

    def starts(table: pa.Table) -> np.ndarray:
        keys = np.stack([table.column(k).to_numpy() for k in ("part", "one", "two")])
        return np.flatnonzero(np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(axis=0)]))

    def compared(table: pa.Table) -> Iterator[pa.RecordBatch]:
        node, component, n, block, one, two = (table.column(k).to_numpy() for k in ("node", "component", "n_shingles", "block", "one", "two"))
        sketch, start = table.column("sketch").combine_chunks(), starts(table)
        others = np.repeat(np.append(start[1:], len(node)), np.diff(np.append(start, len(node)))) - np.arange(len(node)) - 1
        total, first = np.cumsum(others), 0
        while first < len(node):
            last = max(first + 1, int(np.searchsorted(total, total[first] + _ROWS)))
            size = others[first:last]
            a = np.repeat(np.arange(first, last), size)
            b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(size) - size, size)
            fits = (component[a] != component[b]) & (100 * np.minimum(n[a], n[b]) >= percent * np.maximum(n[a], n[b]))
            fits &= (one[a] == two[a]) | (block[a] != block[b])
            a, b = a[fits], b[fits]
            fits = sketches_apart(sketch.take(pa.array(a)), sketch.take(pa.array(b))) <= most_apart(n[a] + n[b], percent)
            a, b = node[a[fits]], node[b[fits]]
            yield pa.RecordBatch.from_pydict({"a": np.minimum(a, b), "b": np.maximum(a, b)})
            first = last

    same = Window.partitionBy("part")
    placed = rows.withColumn("block", F.floor((F.row_number().over(same.orderBy("node")) - 1) / BLOCK)).withColumn("last", F.max("block").over(same))
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), "last")))
    met = met.withColumns({"one": F.least("block", "other"), "two": F.greatest("block", "other")}).drop("last", "other")
    whole = met.repartition(F.xxhash64("part", "one", "two")).sortWithinPartitions("part", "one", "two")
    return whole.mapInArrow(near, "a bigint, b bigint").distinct()


def _linked(docs: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose whole sets are similar enough. Whole sets take as much room as the texts."""
    pairs = cut(pairs)
    sets = _sets_of(docs, pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), size)
    both = pairs.join(_side(sets, "a"), "a").join(_side(sets, "b"), "b")
    shared = F.size(F.array_intersect("tokens_a", "tokens_b"))
    return both.where(100 * shared >= percent * (F.size("tokens_a") + F.size("tokens_b") - shared)).select("a", "b")


def _side(table: DataFrame, name: str) -> DataFrame:
    return table.select(*[F.col(c).alias(name if c == "node" else f"{c}_{name}") for c in table.columns])


def _pair(a: Column, b: Column) -> tuple[Column, Column]:
    return F.least(a, b).alias("a"), F.greatest(a, b).alias("b")


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Each document's group under links of ``percent`` Jaccard similarity between sets of ``size``-word shingles.

    ``docs`` needs doc_id and text; other columns are ignored. Words lie between ASCII white space, A-Z count as a-z.
    Returns (doc_id, n_shingles, component_id), a row for each row of ``docs``; component_id is the smallest doc_id
    that links reach. A text with fewer words than ``size`` is one shingle. A null, empty or blank text has no
    shingles, and is alone; so is its component_id its own id. Null ids are kept, and are smaller than none.
    """
    profiles = stored(_profiles(docs, size), "shingle-profiles")
    shared = stored(_shared_parts(docs, size, percent), "shared-parts")
    nodes = shared.select("node").distinct()
    info = stored(profiles.select("node", "n_shingles", "sketch").join(nodes, "node", "left_semi").dropDuplicates(["node"]), "sketches")

    stars = shared.select("node", F.explode(F.array("low", "high")).alias("other")).where("node <> other")
    tried = cut(stars.select(*_pair(F.col("node"), F.col("other"))).distinct())
    links = cut(_linked(docs, _near_stars(tried, info, percent), size, percent))
    groups = connected_components(links)

    own = shared.select("part", "node").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    apart = own.groupBy("part").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y").select("part")
    rest = _near_in_parts(own.join(apart, "part", "left_semi").join(info, "node"), percent).join(tried, ["a", "b"], "left_anti")
    groups = connected_components(links.union(_linked(docs, rest, size, percent)))

    group = F.when(F.col("n_shingles") > 0, F.coalesce("component", "node"))
    members = profiles.select("doc_id", "n_shingles", "node").join(groups, "node", "left").select("doc_id", "n_shingles", group.alias("group"))
    smallest = members.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("component_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    return members.join(smallest, "group", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its number of 3-word shingles and its group under links of 90 percent similarity."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), size=3, percent=90)
