"""Nearest neighbours by Euclidean distance: a forest of random-projection trees, searched best branch first.

Every tree halves a bounded sample of the vectors again and again by hyperplanes between two random members. Each
vector then belongs to one leaf a tree. A query keeps one priority queue over the branches of all trees and takes the
leaves nearest to it; the vectors of those leaves are ranked by their exact distance.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F


@dataclass
class Forest:
    """Complete binary trees: node ``i`` of a tree leads to ``2 i + 1`` (below its plane) and ``2 i + 2``."""

    depth: int
    normals: np.ndarray  # tree, node, dimension
    offsets: np.ndarray  # tree, node

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Each vector's leaf in every tree, numbered from 0 over the whole forest."""
        found = []
        for tree, (normals, offsets) in enumerate(zip(self.normals, self.offsets)):
            node = np.zeros(len(vectors), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (np.einsum("ij,ij->i", vectors, normals[node]) >= offsets[node])
            found.append(node - (2**self.depth - 1) + (tree << self.depth))
        return np.stack(found, axis=1)

    def search(self, query: np.ndarray, most: int) -> list[int]:
        """The ``most`` leaves of the forest with the nearest branches, nearest first."""
        sides = np.einsum("tnd,d->tn", self.normals, query) - self.offsets if self.depth else None
        queue, found, inner = [(0.0, tree, 0) for tree in range(len(self.normals))], [], 2**self.depth - 1
        while queue and len(found) < most:
            far, tree, node = heapq.heappop(queue)
            while node < inner:
                side = float(sides[tree, node])
                heapq.heappush(queue, (far + side * side, tree, 2 * node + (1 if side >= 0 else 2)))
                node = 2 * node + (2 if side >= 0 else 1)
            found.append(node - inner + (tree << self.depth))
        return found


def grow(sample: np.ndarray, trees: int, depth: int, seed: int = 0) -> Forest:
    """Trees of ``depth`` levels whose planes halve the rows of ``sample``."""
    draw = np.random.default_rng(seed)
    normals = np.zeros((trees, 2**depth - 1, sample.shape[1]), np.float32)
    offsets = np.zeros((trees, 2**depth - 1), np.float32)
    for tree in range(trees):
        rows = {0: np.arange(len(sample))}
        for node in range(2**depth - 1):
            own = sample[rows[node]]
            normal = np.subtract(*own[draw.choice(len(own), 2, replace=False)]) if len(own) > 1 else np.zeros(sample.shape[1])
            if not normal.any():
                normal = draw.normal(size=sample.shape[1])
            normals[tree, node] = normal / np.linalg.norm(normal)
            side = own @ normals[tree, node]
            offsets[tree, node] = np.median(side) if len(own) else 0
            above = side >= offsets[tree, node]
            rows[2 * node + 1], rows[2 * node + 2] = rows[node][~above], rows.pop(node)[above]
    return Forest(depth, normals, offsets)


def usable(vectors: DataFrame) -> DataFrame:
    """Rows (id, vector) that can be compared: not null, not zero, all components finite."""
    fine = "id is not null and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(vector, x -> x <> 0)"
    return vectors.where(fine)


def matrix(vectors: pa.ChunkedArray | pa.Array, dimension: int) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimension)


def closest(queries: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query, the places of its ``k`` nearest rows with their distances; ties go to smaller ids."""
    queries, rows = queries.astype(np.float64), rows.astype(np.float64)
    squares = (rows * rows).sum(1)
    step = max(1, (1 << 22) // len(rows))
    for first in range(0, len(queries), step):
        some = queries[first : first + step]
        table = squares - 2 * some @ rows.T
        for query, line in zip(some, table):
            slack = 1e-9 * (1 + squares.max() + query @ query)  # the matrix product rounds; the exact distance decides
            near = np.flatnonzero(line <= np.partition(line, k - 1)[k - 1] + slack) if k < len(line) else np.arange(len(line))
            exact = np.sqrt(((rows[near] - query) ** 2).sum(1))
            order = np.lexsort((ids[near], exact))[:k]
            yield near[order], exact[order]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, trees: int = 2, depth: int = 6, share: float = 0.5, sample: int = 50_000, block: int = 65_536) -> DataFrame:
    """The ``k`` nearest of ``vectors`` for each of ``queries``, both (id, vector): query_id, rank from 1, id, distance.

    Each query searches ``share`` of the forest's leaves, whatever the size of the table. The planes come from about
    ``sample`` vectors; all vectors are indexed. A query never finds its own id. Equal distances rank by id. Vectors
    that are null, zero or not finite take no part, nor do those whose length isn't the most frequent one in the sample.
    Repeated rows count once; a query id with several vectors searches with the least of them.

    Equal vectors are compared once and keep their ``k + 1`` smallest ids, which is all that any result can hold.
    """
    spark, empty = vectors.sparkSession, "query_id bigint, rank int, id bigint, distance double"
    vectors, queries = (usable(t.selectExpr("cast(id as bigint) id", "cast(vector as array<float>) vector")) for t in (vectors, queries))
    total = vectors.count()
    drawn = F.pmod(F.xxhash64("vector", F.lit(1)), F.lit(1_000_000)) < math.ceil(1_000_000 * min(1.0, sample / max(1, total)))
    rows = vectors.where(drawn).select("vector").distinct().toArrow()["vector"].to_pylist() or [r.vector for r in vectors.select("vector").limit(1).collect()]
    if not rows:
        return spark.createDataFrame([], empty)
    dimension = max(Counter(map(len, rows)).items(), key=lambda found: found[::-1])[0]
    vectors, queries = (t.where(F.size("vector") == dimension) for t in (vectors, queries))
    forest = spark.sparkContext.broadcast(grow(np.array(sorted(r for r in rows if len(r) == dimension), np.float32), trees, depth))
    blocks = math.ceil(total / (block << depth))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaves = forest.value.leaves(matrix(batch["vector"], dimension))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(leaves), pa.list_(pa.int64()))], [*batch.schema.names, "leaf"])

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                most = math.ceil(share * trees * 2**depth)
                leaves = [forest.value.search(query, most) for query in matrix(batch["vector"], dimension)]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves, pa.list_(pa.int64()))], [*batch.schema.names, "leaf"])

    def compare(asked: pa.Table, held: pa.Table) -> pa.Table:
        out = {"a": [], "b": [], "ids": [], "distance": []}
        if asked.num_rows and held.num_rows:
            lists = held["ids"].combine_chunks()
            first = np.array([ids[0] for ids in lists.to_pylist()])
            found = list(closest(matrix(asked["vector"], dimension), matrix(held["vector"], dimension), first, k + 1))
            which = np.repeat(np.arange(len(found)), [len(near) for near, _ in found])
            out = {"a": asked["a"].take(which), "b": asked["b"].take(which), "ids": lists.take(np.concatenate([n for n, _ in found])), "distance": np.concatenate([d for _, d in found])}
        return pa.table(out, schema=pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ids", pa.list_(pa.int64())), ("distance", pa.float64())]))

    same = Window.partitionBy("vector").orderBy("id")
    held = vectors.withColumn("_n", F.dense_rank().over(same)).where(F.col("_n") <= k + 1).groupBy("vector").agg(F.sort_array(F.collect_set("id")).alias("ids"))
    held = held.mapInArrow(place, "vector array<float>, ids array<bigint>, leaf array<bigint>")
    held = held.select("vector", "ids", F.explode("leaf").alias("leaf"), F.pmod(F.xxhash64("vector"), F.lit(blocks)).alias("block"))

    key = F.xxhash64("vector").alias("a"), F.xxhash64("vector", F.lit(1)).alias("b")
    queries = queries.groupBy("id").agg(F.min("vector").alias("vector"))
    asked = queries.select("vector").distinct().select("vector", *key).mapInArrow(visit, "vector array<float>, a bigint, b bigint, leaf array<bigint>")
    asked = asked.select("vector", "a", "b", F.explode("leaf").alias("leaf")).select("*", F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")).alias("block"))

    found = asked.groupBy("leaf", "block").cogroup(held.groupBy("leaf", "block")).applyInArrow(compare, "a bigint, b bigint, ids array<bigint>, distance double")
    found = found.select("a", "b", "distance", F.explode("ids").alias("id")).groupBy("a", "b", "id").agg(F.min("distance").alias("distance"))
    ranked = found.withColumn("_n", F.row_number().over(Window.partitionBy("a", "b").orderBy("distance", "id"))).where(F.col("_n") <= k + 1)
    lists = ranked.groupBy("a", "b").agg(F.sort_array(F.collect_list(F.struct("distance", "id"))).alias("near"))
    near = queries.select(F.col("id").alias("query_id"), *key).join(lists, ["a", "b"])
    near = near.select("query_id", F.posexplode(F.slice(F.filter("near", lambda x: x["id"] != F.col("query_id")), 1, k)).alias("rank", "near"))
    return near.select("query_id", (F.col("rank") + 1).alias("rank"), "near.id", "near.distance")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").selectExpr("vec_id id", "embedding vector")
    return nearest(vectors, vectors.where("id % 100 = 0")).selectExpr("query_id", "rank", "id vec_id", "distance score")
