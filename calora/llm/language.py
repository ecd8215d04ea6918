"""Language identification by the nearest of several centroids per language, over TF-IDF vectors of character trigrams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from calora.llm.arrays import mixed, slices, text_bytes
from calora.llm.toxicity import learnable

WIDTH = 4096
_LETTERS = np.array([b if b > 127 or chr(b).isalpha() else 32 for b in range(256)], np.uint64)


def trigram_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """Hashed counts of the trigrams of letter bytes in each text, a matrix for every range of whole texts."""
    data, at = text_bytes(pc.utf8_lower(texts.cast(pa.large_string())))
    for first, last in slices(at):
        own, sizes = _LETTERS[data[at[first] : at[last]]], np.diff(at[first : last + 1])
        text = np.repeat(np.arange(last - first), sizes)
        gram = own[:-2] | own[1:-1] << np.uint64(8) | own[2:] << np.uint64(16)
        keep = (text[:-2] == text[2:]) & (gram != 0x202020)
        place = text[:-2][keep] * WIDTH + (mixed(gram[keep]) % np.uint64(WIDTH)).astype(np.int64)
        for a in range(0, last - first, 512):
            some = place[(place >= a * WIDTH) & (place < (a + 512) * WIDTH)] - a * WIDTH if last - first > 512 else place
            n = min(512, last - first - a)
            yield np.bincount(some, minlength=n * WIDTH).reshape(n, WIDTH).astype(np.float32)


def vectors(counts: np.ndarray, weight: np.ndarray) -> np.ndarray:
    table = np.log1p(counts) * weight
    return table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)


def document_frequencies(docs: DataFrame) -> np.ndarray:
    """How many of all ``docs`` hold each hashed trigram; in the last place, how many there are."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(WIDTH + 1, np.int64)
        for batch in batches:
            for counts in trigram_counts(batch.column(0)):
                total[:-1] += (counts > 0).sum(0)
                total[-1] += len(counts)
        yield pa.RecordBatch.from_pydict({"gram": np.arange(WIDTH + 1), "n": total})

    total = np.zeros(WIDTH + 1, np.int64)
    for row in docs.select("text").mapInArrow(count, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n")).collect():
        total[row[0]] = row[1]
    return total


def centroids(table: np.ndarray, most: int, rounds: int = 10) -> np.ndarray:
    """Up to ``most`` centres of unit vectors, each begun at the row least like the centres before it."""
    chosen = table.mean(0, keepdims=True)
    while len(chosen) < min(most, len(table)):
        chosen = np.vstack([chosen, table[np.argmin((table @ chosen.T).max(1))]])
    for _ in range(rounds):
        near = np.argmax(table @ chosen.T, axis=1)
        chosen = np.stack([table[near == k].mean(0) if (near == k).any() else chosen[k] for k in range(len(chosen))])
        chosen /= np.maximum(np.linalg.norm(chosen, axis=1, keepdims=True), 1e-9)
    return chosen


def draw(known: DataFrame, sample: int) -> DataFrame:
    """Different texts of every language, by a hash of the text: all, or somewhat more than ``sample``; with that hash as ``place``."""
    placed = known.select("lang", "text", F.xxhash64("text").alias("place"))
    sizes = placed.select("lang", "place").distinct().groupBy("lang").agg(F.count("*").alias("size"))
    enough = sample + 6 * sample**0.5 + 64  # a draw of this mean hardly ever falls short of the sample
    share = F.pmod("place", F.lit(1 << 40)) / F.lit(float(1 << 40))
    return placed.join(F.broadcast(sizes), "lang").where(share * F.col("size") < enough).select("lang", "text", "place").distinct()


def identify(docs: DataFrame, known: DataFrame, sample: int = 4000, clusters: int = 4, least: float = 0.1) -> DataFrame:
    """``docs`` with last columns lang_pred, score and rejected, in place of any of those names.

    ``known`` has text and lang; rows with a null in either teach nothing. Trigram weights come from all of ``known``,
    centroids from at most ``sample`` different texts of each language, drawn by a hash of the text. ``score`` is the cosine to the nearest
    centroid; a text whose score is under ``least`` is ``rejected``, though it keeps the nearest language. Null texts
    and texts without a letter are ``und`` with score 0 and rejected, as is every text if nothing is known.
    """
    known = known.where("text is not null and lang is not null")
    total = document_frequencies(known)
    weight = np.log((1 + total[-1]) / (1 + total[:-1])).astype(np.float32) + 1

    def learn(rows: pa.Table) -> pa.Table:
        own = rows.sort_by([("place", "ascending"), ("text", "ascending")])[:sample]
        found = centroids(np.concatenate([vectors(c, weight) for c in trigram_counts(own["text"].combine_chunks())]), clusters)
        return pa.table({"lang": pa.array([own["lang"][0].as_py()] * len(found), pa.string()), "centre": pa.array([c.astype(np.float32).tobytes() for c in found], pa.binary())})

    names, centres = [], [np.empty((0, WIDTH), np.float32)]
    for lang, centre in sorted(map(tuple, draw(known, sample).groupBy("lang").applyInArrow(learn, "lang string, centre binary").collect())):
        names.append(lang)
        centres.append(np.frombuffer(centre, np.float32)[None])
    model = docs.sparkSession.sparkContext.broadcast((weight, np.concatenate(centres), np.array(names, object)))

    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weight, centres, names = model.value
        for array in texts:
            langs, scores = [], [np.empty(0)]
            for counts in trigram_counts(array):
                near = vectors(counts, weight) @ centres.T
                langs += names[near.argmax(1)].tolist()
                scores.append(np.clip(near.max(1), 0, 1).astype(np.float64))
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(np.concatenate(scores))], names=["lang", "score"])

    docs = docs.drop("lang_pred", "score", "rejected")
    if not names:
        return docs.withColumns({"lang_pred": F.lit("und"), "score": F.lit(0.0), "rejected": F.lit(True)})
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = docs.withColumn("_found", F.arrow_udf(predict, "lang string, score double")("text"))
    found = found.withColumn("lang_pred", F.when(letters, F.col("_found.lang")).otherwise("und")).withColumn("score", F.when(letters, F.col("_found.score")).otherwise(0.0))
    return found.drop("_found").withColumn("rejected", F.col("score") < least)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learned from two thirds of the documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = identify(docs.select("doc_id", "text"), docs.where(learnable()).select("text", "lang"))
    return found.select("doc_id", (~learnable()).alias("held_out"), "lang_pred", "score", "rejected")
