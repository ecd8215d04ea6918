"""The trie of conversation prefixes: which openings conversations share, and how much a cache of them would save.

A node stands for the conversations that begin with the same turns. Each node is known by its depth and a hash of its
turns, so that nodes are found by grouping. What lies below a node is added up by centroid decomposition: a tree is cut
at the node that leaves at most half of it on every side, the pieces are cut again, and each centroid's total is then
added to the nodes from it up to the top of its piece. However deep a trie is, a node takes part in few pieces.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from calora.llm.storage import stored

ROLLED = "a bigint, b bigint, up_a bigint, up_b bigint, conv_id bigint, depth bigint, n_convs bigint, parent_conv_id bigint, n_children bigint, n_leaves bigint, saved_bytes bigint"


def subtree_totals(parent: list[int], weight: list[int], values: list[list[int]]) -> list[list[int]]:
    """For each list of ``values``, every node's sum over itself and all nodes below it.

    ``parent`` has each node's parent, -1 for the top of a tree. ``weight`` has a positive weight of all that lies at
    or below a node; it decides where the trees are cut.
    """
    children: list[list[int]] = [[] for _ in parent]
    pieces = []
    for node, up in enumerate(parent):
        (children[up] if up >= 0 else pieces).append(node)
    weight, cuts = list(weight), []
    while pieces:
        top = centroid = pieces.pop()
        path = []
        while (below := next((c for c in children[centroid] if 2 * weight[c] > weight[top]), None)) is not None:
            path.append(centroid)
            centroid = below
        cuts.append((top, centroid, path, children[centroid]))
        pieces += children[centroid]
        children[centroid] = []
        if path:
            children[path[-1]].remove(centroid)
            for node in path:
                weight[node] -= weight[centroid]
            pieces.append(top)
    sums = []
    for own in values:
        total, piece = list(own), [0] * len(parent)  # piece: the whole sum of the piece that has this top
        for top, centroid, path, below in reversed(cuts):
            total[centroid] += sum(piece[c] for c in below)
            for node in path:
                total[node] += total[centroid]
            piece[top] = total[centroid] + (piece[top] if path else 0)
        sums.append(total)
    return sums


def rolled_up(nodes: pa.Table) -> pa.Table:
    """Whole subtrees, with their own children, leaves and savings counted; what hangs below them comes in the columns ``below_``."""
    column = {name: nodes[name].to_pylist() for name in nodes.column_names}
    place = {key: i for i, key in enumerate(zip(column["a"], column["b"]))}
    parent = [place.get(key, -1) for key in zip(column["up_a"], column["up_b"])]
    children = list(column["below_children"])
    for up in parent:
        if up >= 0:
            children[up] += 1
    leaves = [n + (not c) for n, c in zip(column["below_leaves"], children)]
    saved = [s + (n - 1) * size for s, n, size in zip(column["below_saved"], column["n_convs"], column["bytes"])]
    leaves, saved = subtree_totals(parent, column["rows_below"], [leaves, saved])
    ups = [column["conv_id"][up] if up >= 0 else None for up in parent]
    out = nodes.select(["a", "b", "up_a", "up_b", "conv_id", "depth", "n_convs"])
    for name, values in (("parent_conv_id", ups), ("n_children", children), ("n_leaves", leaves), ("saved_bytes", saved)):
        out = out.append_column(name, pa.array(values, pa.int64()))
    return out


def end_digests(ends: DataFrame) -> DataFrame:
    """For each node (a, b), the SHA-256 of the ids of all conversations that end there, ascending and joined by commas.

    Ids are first joined in runs of neighbours, so that a node where very many conversations end has few rows.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, node, total = ["a", "b", "ends_sha256"], None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch[c].to_pylist() for c in ("a", "b", "ids"))):
                if (a, b) == node:
                    total.update(f",{ids}".encode())
                    continue
                if node:
                    done.append((*node, total.hexdigest()))
                node, total = (a, b), hashlib.sha256(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names)
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*node, total.hexdigest())], names)

    runs = ends.groupBy("a", "b", F.expr("floor(conv_id / 1024)").alias("run")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    return runs.repartition("a", "b").sortWithinPartitions("a", "b", "run").select("a", "b", "ids").mapInArrow(digest, "a bigint, b bigint, ends_sha256 string")


def turn_paths(turns: DataFrame) -> DataFrame:
    """Each turn as a step down the trie: its conversation, depth, the conversation's length, the node (a, b) and the node above."""
    said = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    turns = turns.select("conv_id", "turn", F.xxhash64(*said).alias("x"), F.xxhash64(*said, F.lit(1)).alias("y"), F.octet_length(said[1]).cast("bigint").alias("bytes"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "x", "y")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    turns = turns.withColumn("depth", F.row_number().over(order).cast("bigint"))
    for name, seed in (("a", 2), ("b", 3)):
        turns = turns.withColumn(name, F.bit_xor(F.xxhash64("depth", "x", "y", F.lit(seed))).over(so_far))
    ups = [F.lag(c, 1, 0).over(order).alias(f"up_{c}") for c in ("a", "b")]
    return turns.select("conv_id", "depth", F.count("*").over(Window.partitionBy("conv_id")).alias("length"), "a", "b", *ups, "bytes")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, piece: int = 100_000) -> DataFrame:
    """One row for each different beginning of a conversation in ``turns`` (conv_id, turn, role, text), the empty one included.

    Columns: conv_id, the smallest conversation that begins so; depth, its number of turns; parent_conv_id, the
    conv_id of the beginning without its last turn; n_convs, how many conversations begin so; n_children, how many
    ways they go on; n_leaves, how many different ends lie below; saved_bytes, the bytes of text that need not be kept
    or computed again, here and below, if every beginning is shared; ends_sha256, of the conversations that end here.

    Turns are ordered by number, null first; equal numbers have an order that depends on their contents only. Null roles and texts
    count as empty, repeated rows as turns of their own. Rows without a conv_id take no part. ``conversations`` (conv_id) may name conversations without turns,
    which end at the root. Without any conversation there are no rows.

    Subtrees with at most ``piece`` turns are added up whole, many to a task. The nodes above them are added up in one
    task; at each depth there are at most turns / ``piece`` of those.
    """
    spark = turns.sparkSession
    paths = stored(turn_paths(turns.where("conv_id is not null")), "trie-paths")
    begun = paths.where("depth = 1").select("conv_id")
    everyone = begun if conversations is None else begun.union(conversations.where("conv_id is not null").select("conv_id")).distinct()
    first, n = everyone.agg(F.min("conv_id"), F.count("*")).first()
    size = paths.count()
    root = spark.createDataFrame([(0, 0, first, 0, n, n + size, 0, None, None)] if n else [], "a bigint, b bigint, conv_id bigint, depth bigint, n_convs bigint, rows_below bigint, bytes bigint, up_a bigint, up_b bigint")
    nodes = paths.groupBy("a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.count("*").alias("n_convs"), F.sum(F.expr("length - depth + 1")).alias("rows_below"),
        *(F.min(c).alias(c) for c in ("bytes", "up_a", "up_b")),
    )
    nodes = stored(nodes.unionByName(root), "trie-nodes")

    crowded = nodes.where((F.col("rows_below") > piece) | (F.col("depth") == 0))
    keys = crowded.select("a", "b")
    tops = paths.join(keys.toDF("up_a", "up_b"), ["up_a", "up_b"], "left_semi").join(keys, ["a", "b"], "left_anti")
    tops = tops.select("conv_id", F.pmod(F.xxhash64("a", "b"), F.lit(math.ceil((size + 1) / piece))).alias("part"))
    nothing = [F.lit(0).cast("bigint").alias(f"below_{c}") for c in ("children", "leaves", "saved")]
    small = nodes.join(keys, ["a", "b"], "left_anti").join(tops, "conv_id").select("*", *nothing)
    small = stored(small.groupBy("part").applyInArrow(rolled_up, ROLLED), "trie-subtrees")

    hanging = small.where("parent_conv_id is null").groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b"))
    hanging = hanging.agg(F.count("*").alias("below_children"), F.sum("n_leaves").alias("below_leaves"), F.sum("saved_bytes").alias("below_saved"))
    large = crowded.join(hanging, ["a", "b"], "left").fillna(0, ["below_children", "below_leaves", "below_saved"])
    large = large.groupBy().applyInArrow(rolled_up, ROLLED)

    above = crowded.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("above"))
    small = small.join(above, ["up_a", "up_b"], "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above")).drop("above")
    ends = paths.where("depth = length").select("a", "b", "conv_id").union(everyone.join(begun, "conv_id", "left_anti").select(F.lit(0), F.lit(0), "conv_id"))
    rows = small.unionByName(large).join(end_digests(ends), ["a", "b"], "left")
    return rows.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
