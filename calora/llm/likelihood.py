"""How likely a text is: masked pseudo-likelihood under a small network that sees the words on both sides.

The network predicts every word from the two words before it and the two after it. Words are hashed to ``CLASSES`` squared
codes; a softmax names the code's class and a second one, of that class, the code within it. A text's score is the sum
of the log-probabilities of all its words.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from calora.llm.arrays import SPACED, word_hashes

CLASSES, WIDTH, SIDES, BATCH = 64, 16, (-2, -1, 1, 2), 32768
_NONE = CLASSES**2  # the code beside the ends of a text

Weights = dict[str, np.ndarray]


def new_weights(seed: int = 0) -> Weights:
    draw = np.random.default_rng(seed)
    return {
        "word": draw.normal(0, 0.3, (len(SIDES), _NONE + 1, WIDTH)).astype(np.float32),
        "class": np.zeros((WIDTH + 1, CLASSES), np.float32),
        "member": np.zeros((CLASSES, WIDTH + 1, CLASSES), np.float32),
    }


def examples(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Batches of words by code: the first text's index, each word's text counted from it, its code and the codes around it."""
    for first, words, at in word_hashes(texts, SPACED):
        text = np.repeat(np.arange(len(at) - 1), np.diff(at))
        reach = max(SIDES)
        codes = np.pad((words % np.uint64(_NONE)).astype(np.int64), reach, constant_values=_NONE)
        owner = np.pad(text, reach, constant_values=-1)
        for a in range(0, len(words), BATCH):
            b = min(a + BATCH, len(words))
            sides = [slice(a + reach + s, b + reach + s) for s in SIDES]
            around = np.stack([np.where(owner[s] == text[a:b], codes[s], _NONE) for s in sides])
            order = np.argsort(codes[a + reach : b + reach], kind="stable")
            yield first, text[a:b][order], codes[a + reach : b + reach][order], around[:, order]


def _softmax(x: np.ndarray) -> np.ndarray:
    x -= x.max(1, keepdims=True)
    np.exp(x, out=x)
    x /= x.sum(1, keepdims=True)
    return x


def predict(w: Weights, codes: np.ndarray, around: np.ndarray) -> tuple[np.ndarray, list]:
    """The log-probability of each of the sorted ``codes``, with what ``learn`` needs: hidden values, class odds and the odds in each class."""
    hidden = np.ones((len(codes), WIDTH + 1), np.float32)
    hidden[:, :-1] = np.tanh(sum(w["word"][k][side] for k, side in enumerate(around)))
    group, member = np.divmod(codes, CLASSES)
    odds = _softmax(hidden @ w["class"])
    log = np.log(odds[np.arange(len(codes)), group] + 1e-12)
    cuts, inner = np.searchsorted(group, np.arange(CLASSES + 1)), []
    for c in range(CLASSES):
        own = slice(cuts[c], cuts[c + 1])
        if cuts[c] < cuts[c + 1]:
            within = _softmax(hidden[own] @ w["member"][c])
            log[own] += np.log(within[np.arange(len(within)), member[own]] + 1e-12)
            inner.append((c, own, within))
    return log, [hidden, odds, inner]


def learn(w: Weights, seen: Weights, codes: np.ndarray, around: np.ndarray, rate: float) -> None:
    """One step of gradient descent with a rate per weight that falls with the squares already ``seen``."""
    hidden, odds, inner = predict(w, codes, around)[1]
    group, member = np.divmod(codes, CLASSES)
    odds[np.arange(len(codes)), group] -= 1
    back = odds @ w["class"].T
    change = {"class": hidden.T @ odds, "member": np.zeros_like(w["member"])}
    for c, own, within in inner:
        within[np.arange(len(within)), member[own]] -= 1
        back[own] += within @ w["member"][c].T
        change["member"][c] = hidden[own].T @ within
    back = back[:, :-1] * (1 - hidden[:, :-1] ** 2)
    for name, gradient in change.items():
        seen[name] += gradient**2
        w[name] -= rate * gradient / np.sqrt(seen[name] + 1e-6)
    for k, side in enumerate(around):
        order = np.argsort(side, kind="stable")
        words, starts = np.unique(side[order], return_index=True)
        gradient = np.add.reduceat(back[order], starts)
        seen["word"][k][words] += gradient**2
        w["word"][k][words] -= rate * gradient / np.sqrt(seen["word"][k][words] + 1e-6)


def train(docs: DataFrame, rounds: int = 1, rate: float = 0.1, sums: int = 16) -> Weights:
    """Weights learned from every text of ``docs``.

    In each round every partition goes through all its texts from the same weights; the results are averaged by
    their numbers of words. They are added up in ``sums`` tasks, so the driver gets that many sets of weights at most.
    """
    weights, context = new_weights(), docs.sparkSession.sparkContext
    for _ in range(rounds):
        shared = context.broadcast(weights)

        def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = {name: part.copy() for name, part in shared.value.items()}
            seen, n = {name: np.zeros_like(part) for name, part in own.items()}, 0
            for batch in batches:
                for _, _, codes, around in examples(batch.column(0)):
                    learn(own, seen, codes, around, rate)
                    n += len(codes)
            if n:
                yield pa.RecordBatch.from_pydict({"n": [n], "weights": [pickle.dumps(own)]})

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            n, total = 0, None
            for batch in batches:
                for row in batch.to_pylist():
                    own = {name: part * np.float64(row["n"] / (n + row["n"])) for name, part in pickle.loads(row["weights"]).items()}
                    total = {name: part + total[name] * (n / (n + row["n"])) for name, part in own.items()} if total else own
                    n += row["n"]
            if n:
                yield pa.RecordBatch.from_pydict({"n": [n], "weights": [pickle.dumps({k: v.astype(np.float32) for k, v in total.items()})]})

        schema = "n bigint, weights binary"
        parts = docs.select("text").mapInArrow(fit, schema).repartition(sums).mapInArrow(add, schema).collect()
        total = sum(row.n for row in parts)
        if total:
            models = [(row.n / total, pickle.loads(row.weights)) for row in parts]
            weights = {name: sum(share * model[name] for share, model in models).astype(np.float32) for name in weights}
    return weights


def scored(docs: DataFrame, weights: Weights) -> DataFrame:
    """``docs`` with last columns n_words, log_likelihood and score (its mean over the words), replacing such names.

    Texts that are null or have no words get 0 words, a log-likelihood of 0 and a null score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in arrays:
            n, total = np.zeros(len(texts), np.int64), np.zeros(len(texts))
            for first, text, codes, around in examples(texts):
                log = predict(shared.value, codes, around)[0]
                last = first + int(text.max()) + 1
                n[first:last] += np.bincount(text, minlength=last - first)
                total[first:last] += np.bincount(text, log, last - first)
            yield pa.StructArray.from_arrays([pa.array(n), pa.array(total)], names=["n", "total"])

    found = docs.drop("n_words", "log_likelihood", "score").withColumn("_found", F.arrow_udf(score, "n bigint, total double")("text"))
    found = found.withColumns({"n_words": F.col("_found.n"), "log_likelihood": F.col("_found.total")}).drop("_found")
    return found.withColumn("score", F.expr("log_likelihood / nullif(n_words, 0)"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pseudo-likelihood under a network trained on all documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return scored(docs, train(docs))
