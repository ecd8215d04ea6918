"""Toxicity scores from a subsequence string kernel, Nystroem landmarks and a linear support vector machine.

The kernel of two strings counts the letter sequences that both hold in order, each gap costing a factor, so an insult
with inserted characters, other endings or spaces between its letters stays close to the plain one. A document is as
toxic as its worst word, or as the share of its words that begin as words of toxic documents often do: words that
clean documents hold too, but singly.
"""

from __future__ import annotations

import re
import sys
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from calora.llm.arrays import slices, text_bytes

ORDER, DECAY, WIDTH, STEP = 4, 0.7, 24, 12
STEMS, FEW = (5, 7), 100  # letters a stem; words added to every text, so that one word in a short text is no large share
_SPELT = r"(^|\s)\S(\s\S){3,}(\s|$)"
_SPELT_RUN = re.compile(r"(?<!\S)\S(?:\s\S){3,}(?!\S)")


@cache
def _letters() -> np.ndarray:
    """Every code point that is a letter or digit by itself, 0 for all others."""
    return np.array([c if chr(c).isalnum() else 0 for c in range(sys.maxunicode + 1)], np.uint32)


def codes(words: list[str]) -> np.ndarray:
    """Letters and digits as numbers, a row a word of at most ``WIDTH`` characters, 0 for all else."""
    return _letters()[np.array(words, f"U{WIDTH}").view(np.uint32).reshape(len(words), WIDTH)]


def kernel(words: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Subsequences of ``ORDER`` letters that each word shares with the landmark in the same row, weighted by ``DECAY`` for every gap in either."""
    used = np.flatnonzero(words.any(0))
    words, landmarks = np.ascontiguousarray(words.T[: used[-1] + 1 if len(used) else 0]), np.ascontiguousarray(landmarks.T)
    total = np.zeros(landmarks.shape[1], np.float32)
    ends = np.zeros((ORDER, *landmarks.shape), np.float32)  # by length less 1: sequences that end at a landmark's letter, decayed since
    for column in words:
        same = ((column == landmarks) & (column != 0)).astype(np.float32)
        new = [same]
        for shorter in ends[:-1]:
            before, grown = np.zeros_like(total), np.empty_like(same)
            for j, ending in enumerate(shorter):
                grown[j] = before
                before *= DECAY
                before += ending
            grown *= same
            new.append(grown)
        total += new[-1].sum(0)
        ends *= DECAY
        for held, more in zip(ends, new):
            held += more
    return total


def _letter_sets(words: np.ndarray) -> np.ndarray:
    """The letters of each word as 64 bits; letters may share a bit."""
    return np.bitwise_or.reduce(np.where(words > 0, np.uint64(1) << (words % 64).astype(np.uint64), np.uint64(0)), axis=1)


def likeness(words: np.ndarray, landmarks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The kernel as a share of each landmark's own value, at most 1, so that long words don't add up.

    Returns a word's row, a landmark's row and their value for all pairs above 0. Most words lack letters that any
    sequence of a landmark needs; only the other pairs are compared.
    """
    own, letters = np.maximum(kernel(landmarks, landmarks), 1e-6), _letter_sets(landmarks)
    needed = np.bitwise_count(letters).astype(int) - ((landmarks > 0).sum(1) - ORDER)
    found = [(np.empty(0, int), np.empty(0, int), np.empty(0, np.float32))]
    for first in range(0, len(words), 4096):
        some = words[first : first + 4096]
        word, landmark = np.nonzero(np.bitwise_count(_letter_sets(some)[:, None] & letters) >= needed)
        order = np.argsort((some > 0).sum(1)[word], kind="stable")  # short words together, as the longest sets the steps
        for at in np.array_split(order, len(order) // 4096 + 1):
            w, m = word[at], landmark[at]
            value = np.minimum(kernel(some[w], landmarks[m]) / own[m], 1)
            found.append((first + w[value > 0], m[value > 0], value[value > 0]))
    return tuple(np.concatenate(x) for x in zip(*found))


_LIMIT = float(np.log(0.7 / 0.3))


@dataclass
class Model:
    landmarks: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0
    stems: tuple[str, ...] = ()
    most_share: float = np.inf

    def margins(self, words: list[str]) -> np.ndarray:
        """The machine's margin for each word of at most ``WIDTH`` characters."""
        if not len(self.landmarks) or not words:
            return np.full(len(words), self.bias, np.float32)
        word, landmark, value = likeness(codes(words), self.landmarks)
        return self.bias + np.bincount(word, value * self.weights[landmark], len(words))

    def score(self, worst: np.ndarray, share: np.ndarray) -> np.ndarray:
        """From 0 to 1; 0.7 where the worst word or the share of suspicious words is at its limit."""
        odds = self.slope * worst + self.shift
        if self.stems:
            odds = np.maximum(odds, 4 * (share / self.most_share - 1) + _LIMIT)
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def words_of(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct lower-case words of ``texts``, and pairs of (word's number, text's number)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    found = pc.ascii_split_whitespace(pc.utf8_lower(texts))
    coded = found.flatten().dictionary_encode()
    word, text = coded.indices.to_numpy(), pc.list_parent_indices(found).to_numpy()
    names = coded.dictionary.to_pylist()
    more_words, more_texts = [], []
    for k in np.flatnonzero(pc.match_substring_regex(texts, _SPELT).to_numpy(zero_copy_only=False)).tolist():
        for run in _SPELT_RUN.findall(texts[k].as_py().lower()):
            names.append("".join(run.split()))
            more_words.append(len(names) - 1)
            more_texts.append(k)
    return names, np.append(word, np.array(more_words, word.dtype)), np.append(text, np.array(more_texts, text.dtype))


def signals(model: Model, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The margin of each text's worst word, and its share of suspicious words."""
    names, word, text = words_of(texts)
    margin = np.full(len(names), -np.inf, np.float32)
    long = [k for k, w in enumerate(names) if len(w) > WIDTH]
    margin[:] = model.margins([w[:WIDTH] for w in names])
    parts = [(k, names[k][a : a + WIDTH]) for k in long for a in range(STEP, len(names[k]) - STEP, STEP)]
    if parts:
        np.maximum.at(margin, np.array([k for k, _ in parts]), model.margins([w for _, w in parts]))
    out = np.full(len(texts), model.bias, np.float32)
    np.maximum.at(out, text, margin[word])
    plain, known = pa.array(names, pa.string()), pa.array(model.stems, pa.string())
    suspicious = sum(pc.is_in(pc.utf8_slice_codeunits(plain, 0, n), known).to_numpy(zero_copy_only=False).astype(np.int8) for n in STEMS) > 0
    return out, np.bincount(text, suspicious[word], len(texts)) / (np.bincount(text, minlength=len(texts)) + FEW)


def _stems(texts: list[set[str]], toxic: np.ndarray) -> tuple[str, ...]:
    """All beginnings of words that toxic texts hold at least four times as often as clean ones, and not by chance."""
    bad, good = Counter(), Counter()
    for words, is_toxic in zip(texts, toxic):
        (bad if is_toxic else good).update({w[:n] for w in words for n in STEMS})
    m, n = int(toxic.sum()), max(1, int((~toxic).sum()))
    found = []
    for stem, a in bad.items():
        b, even = good[stem], (a + good[stem]) / (m + n)
        if a / m >= 4 * b / n and a * np.log(a / m / even) + (b * np.log(b / n / even) if b else 0) >= 12:
            found.append(stem)
    return tuple(sorted(found))


def _cut(signal: np.ndarray, toxic: np.ndarray) -> tuple[float, int]:
    """The limit that parts toxic texts from clean ones best, and what it gains."""
    order = np.argsort(-signal, kind="stable")
    gain = np.cumsum(np.where(toxic[order], 1, -10))  # clean documents are many times as frequent among all as among the labelled ones drawn
    gain[:-1][signal[order][:-1] == signal[order][1:]] = -len(signal)
    best = int(np.argmax(gain))
    below = signal[order[best + 1]] if best + 1 < len(order) else signal[order[best]] - 1
    return float(signal[order[best]] + below) / 2, int(gain[best])


def _telling(texts: list[set[str]], toxic: np.ndarray) -> list[str]:
    """Strings of 4 or 5 letters that toxic texts hold far more often than chance allows and clean ones hardly ever."""
    held: defaultdict[str, set[int]] = defaultdict(set)
    clean: Counter = Counter()
    for words in (w for w, bad in zip(texts, toxic) if not bad):
        clean.update({w[a : a + n] for w in words for n in (4, 5) for a in range(len(w) - n + 1)})
    for k in np.flatnonzero(toxic).tolist():
        for gram in {w[a : a + n] for w in texts[k] for n in (4, 5) for a in range(len(w) - n + 1)}:
            held[gram].add(k)
    rate, good = max(1e-3, toxic.mean()), max(1, int((~toxic).sum()))
    left = {g: x for g, x in held.items() if len(x) * -np.log10(rate) >= 4 and clean[g] <= 0.02 * len(x) * good / max(1, toxic.sum())}
    chosen: list[str] = []
    while left:
        best = max(left, key=lambda g: (len(left[g]), len(g), g))
        if len(left[best]) * -np.log10(rate) < 4:
            break
        chosen.append(best)
        seen = left.pop(best)
        same = set(best[a : a + 4] for a in range(len(best) - 3))
        left = {g: x for g, x in left.items() if not (any(s in g for s in same) and len(x & seen) > 0.5 * len(x))}
    return chosen


def _table(found: tuple[np.ndarray, np.ndarray, np.ndarray], rows: int, columns: int) -> np.ndarray:
    row, column, value = found
    out = np.zeros((rows, columns))
    out[row, column] = value
    return out


def train(texts: list[str], toxic: np.ndarray) -> Model:
    """The model of labelled texts. Without telling strings or beginnings of words every score is the toxic share.

    Words are learned from two thirds of the texts and the limits from the others, whose words are as new to the model as
    those of any document to come. If there are fewer than three toxic texts, all set the limits.
    """
    distinct = {t: bool(y) for t, y in zip(texts, toxic)}
    texts, toxic = list(distinct), np.array(list(distinct.values()), bool)
    aside = np.where(toxic, np.cumsum(toxic), np.cumsum(~toxic)) % 3 == 0
    limits = (texts, toxic) if not toxic[aside].any() else ([t for t, out in zip(texts, aside) if out], toxic[aside])
    if toxic[aside].any():
        texts, toxic = [t for t, out in zip(texts, aside) if not out], toxic[~aside]
    words = [set(t.lower().split()) for t in texts]
    share = np.clip(toxic.mean() if len(toxic) else 0.0, 0.001, 0.5)
    strings = _telling([{w[:WIDTH] for w in x} for x in words], toxic) if toxic.any() else []
    if not strings:
        model = Model(np.empty((0, 7), np.uint32), np.empty(0, np.float32), 0.0, 1.0, float(np.log(share / (1 - share))))
        return _with_limits(replace(model, stems=_stems(words, toxic)), *limits) if toxic.any() else model
    landmarks = codes(strings)[:, :7]
    bad = pa.array(sorted({w[:WIDTH] for x, y in zip(words, toxic) if y for w in x}), pa.string())
    bad = bad.filter(pc.match_substring_regex(bad, "|".join(map(re.escape, strings)))).to_pylist()
    good = sorted({w[:WIDTH] for x, y in zip(words, toxic) if not y for w in x})
    gram = _table(likeness(landmarks, landmarks), len(landmarks), len(landmarks))
    value, vector = np.linalg.eigh((gram + gram.T) / 2 + 1e-3 * np.eye(len(gram)))
    root = vector @ np.diag(np.maximum(value, 1e-3) ** -0.5) @ vector.T  # maps kernel values to the landmarks' own space
    positive = _table(likeness(codes(bad), landmarks), len(bad), len(landmarks)) @ root
    word, landmark, value = likeness(codes(good), landmarks)
    hard = np.zeros(len(good), bool)  # the clean words to learn from: some of all, then those that look worst
    hard[:: max(1, len(good) // 4000)] = True
    for _ in range(3):
        held, row = hard[word], np.cumsum(hard) - 1
        negative = _table((row[word[held]], landmark[held], value[held]), hard.sum(), len(landmarks)) @ root
        table = np.concatenate([positive, negative])
        side = np.concatenate([np.ones(len(bad)), -np.ones(len(negative))])
        cost = np.where(side > 0, 0.5 / len(bad), 0.5 / max(1, len(negative)))
        table = np.column_stack([table, np.ones(len(table))])
        w, ridge = np.zeros(table.shape[1]), 1e-4 * np.eye(table.shape[1])
        for _ in range(30):  # squared hinge loss: least squares over the rows within the margin, until they stay the same
            near = side * (table @ w) < 1
            own = table[near] * cost[near, None]
            w = np.linalg.solve(own.T @ table[near] + ridge, own.T @ side[near])
        w, b = w[:-1], w[-1]
        model = Model(landmarks, (root @ w).astype(np.float32), float(b))
        margin = np.bincount(word, value * model.weights[landmark], len(good))
        hard[np.argsort(-margin, kind="stable")[:2000]] = True
    return _with_limits(replace(model, stems=_stems(words, toxic)), *limits)


def _with_limits(model: Model, texts: list[str], toxic: np.ndarray) -> Model:
    """``model`` with its limit for the worst word, and with suspicious words if their share tells more toxic texts."""
    worst, share = np.concatenate([signals(model, pa.array(texts[a : a + 500], pa.string())) for a in range(0, len(texts), 500)], axis=1)
    left = np.ones(len(texts), bool)
    if len(model.landmarks):
        cut = _cut(worst, toxic)[0]
        model, left = replace(model, slope=8.0, shift=_LIMIT - 8.0 * cut), worst < cut
    limit, gain = _cut(share[left], toxic[left]) if left.any() else (0.0, 0)
    return replace(model, most_share=limit) if gain > 0 and limit > 0 else replace(model, stems=())


def learnable() -> Column:
    """Two thirds of all documents, by a checksum of the id; the others are held out."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 != 1


def fit(docs: DataFrame, labels: DataFrame, sample: int = 1000) -> Model:
    """A model of at most ``sample`` toxic and twice as many clean documents, drawn by a hash of their ids from all that may be learned from."""
    ranked = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & learnable()).select("doc_id", (F.col("toxic") == 1).alias("is_toxic")).distinct()
    draw = lambda bad, n: ranked.where(F.col("is_toxic") == bad).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
    chosen = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(draw(True, sample).union(draw(False, 2 * sample))), "doc_id")
    rows = chosen.select("text", "is_toxic").toArrow().sort_by([("text", "ascending")])
    return train(rows["text"].to_pylist(), rows["is_toxic"].to_numpy().astype(bool))


def toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with a last column ``toxicity`` from 0 to 1, in place of one of that name.

    Every word of the whole text counts, and runs of four or more single characters count as a word. A null, empty
    or blank text gets the score of a text without any suspicious word. Only text is read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in texts:
            _, at = text_bytes(array)
            parts = [signals(shared.value, array[a:b]) for a, b in slices(at, 8 << 20)]
            worst, share = np.concatenate([*parts, np.empty((2, 0))], axis=1)
            yield pa.array(shared.value.score(worst, share))

    return docs.withColumn("toxicity", F.arrow_udf(score, "double")("text"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, learned from the labels of two thirds of the documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    scored = toxicity(docs.select("doc_id", "text"), fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
    return scored.select("doc_id", (~learnable()).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.7).cast("int").alias("predicted"))
