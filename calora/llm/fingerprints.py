"""Fingerprints of documents that survive edits: I-Match over several random parts of the lexicon.

Only terms that are neither common nor very rare in the corpus count. A document's different terms of that kind are
sorted, and each of several random parts of the lexicon gives the hash of those that it holds. An edit changes the
hashes of the parts that hold a changed term and leaves the others alone.

A part holds about one or two terms of a document, whatever the document's length: it takes a share of the lexicon
that halves as the number of terms doubles. Every fingerprint has the hashes for two neighbouring shares, so that
texts of similar length have one in common.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from calora.llm.arrays import ALPHANUMERIC, mixed, running_hash, slices, span_hash, text_bytes, word_hashes

PARTS = 24  # random parts of the lexicon


def distinct_terms(words: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different terms of each text, sorted, and each term's text; ``at`` has the first word of every text, with the end."""
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))
    words = words[at[0] : at[-1]]
    order = np.lexsort((words, text))
    words, text = words[order], text[order]
    new = np.ones(len(words), bool)
    new[1:] = (words[1:] != words[:-1]) | (text[1:] != text[:-1])
    return words[new], text[new]


def band_terms(docs: DataFrame, least_idf: float = 2.0, most_idf: float = 9.0) -> np.ndarray:
    """The sorted hashes of all terms whose inverse document frequency, ln(documents / documents with the term), is in the band.

    Every document counts, copies included. A term of the band is in at least ``exp(-most_idf)`` of the documents, so
    there are at most ``exp(most_idf)`` (8,103) times as many as the mean document has different terms, whatever the
    size of the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, words, at in word_hashes(batch["text"], ALPHANUMERIC):
                terms, n = np.unique(distinct_terms(words, at)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(n)], ["term", "n"])

    total = docs.count()
    counts = docs.select("text").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
    found = counts.where(F.col("n").between(math.exp(-most_idf) * total, math.exp(-least_idf) * total)).select("term").toArrow()
    return np.sort(found["term"].to_numpy().view(np.uint64))


def text_fingerprints(texts: pa.Array, band: np.ndarray) -> list[str]:
    """The fingerprint of each text: two groups ``share:hash,hash,...``, an empty hash where a part holds none of its terms.

    A text without any term of the band counts with all its terms, one without terms as a term of its own.
    """
    out = []
    data, starts = text_bytes(texts)
    for (first, words, at), (_, last) in zip(word_hashes(texts, ALPHANUMERIC), slices(starts)):
        terms, text = distinct_terms(words, at)
        place = np.minimum(np.searchsorted(band, terms), max(0, len(band) - 1))
        known = band[place] == terms if len(band) else np.zeros(len(terms), bool)
        n = last - first
        keep = known | ~(np.bincount(text[known], minlength=n) > 0)[text]
        terms, text = terms[keep], text[keep]
        bare = np.setdiff1d(np.arange(n), text)
        if len(bare):
            own = starts[first : last + 1] - starts[first]
            whole = span_hash(running_hash(data[starts[first] : starts[last]].astype(np.uint64) + np.uint64(1)), own[bare], own[bare + 1])
            order = np.argsort(np.concatenate([text, bare]), kind="stable")
            terms, text = np.concatenate([terms, whole])[order], np.concatenate([text, bare])[order]
        share = np.floor(np.log2(np.bincount(text, minlength=n))).astype(np.uint64)
        groups = []
        for extra in (0, 1):
            columns = []
            for part in range(PARTS):
                held = mixed(terms, part + 1) >> np.uint64(1) <= (np.uint64(2**63 - 1) >> (share + np.uint64(extra)))[text]
                edge = np.searchsorted(text[held], np.arange(n + 1))
                codes = span_hash(running_hash(mixed(terms[held])), edge[:-1], edge[1:]) >> np.uint64(32)
                columns.append([f"{code:08x}" if some else "" for code, some in zip(codes.tolist(), np.diff(edge).tolist())])
            groups.append([f"{level}:{','.join(codes)}" for level, codes in zip((share + np.uint64(extra)).tolist(), zip(*columns))])
        out += [" ".join(pair) for pair in zip(*groups)]
    return out


def fingerprinter(docs: DataFrame):
    """A function from a text column to its fingerprints, over the lexicon of ``docs`` (text).

    Equal texts have equal fingerprints; a null text counts as empty. Words are runs of letters and digits, A-Z as a-z.
    """
    band = docs.sparkSession.sparkContext.broadcast(band_terms(docs))

    @F.arrow_udf("string")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(text_fingerprints(texts, band.value), pa.string())

    return fingerprint


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1: of the parts that hold a term of either text, the share with equal hashes.

    It is taken over the smaller share of the lexicon that both have; texts of very different length have none, and 0.
    """
    ours, theirs = F.split(a, " "), F.split(b, " ")
    level, other = (F.substring_index(groups[0], ":", 1).cast("int") for groups in (ours, theirs))

    def codes(groups: Column, second: Column) -> Column:
        return F.split(F.substring_index(F.when(second, groups[1]).otherwise(groups[0]), ":", -1), ",")

    equal = F.zip_with(codes(ours, level <= other), codes(theirs, other <= level), lambda x, y: F.when((x != "") | (y != ""), x == y))
    held, same = F.size(F.filter(equal, lambda e: e.isNotNull())), F.size(F.filter(equal, lambda e: e))
    return F.when(a == b, 1.0).when((F.abs(level - other) > 1) | (held == 0), 0.0).otherwise(same / held)


def alike(left: str, right: str) -> float:
    """``likeness`` of two single fingerprints."""
    if left == right:
        return 1.0
    ours, theirs = (dict(group.split(":") for group in text.split(" ")) for text in (left, right))
    common = ours.keys() & theirs.keys()
    if not common:
        return 0.0
    share = max(common, key=int)
    pairs = [(x, y) for x, y in zip(ours[share].split(","), theirs[share].split(",")) if x or y]
    return sum(x == y for x, y in pairs) / len(pairs) if pairs else 0.0
