"""Texts of an Arrow batch as byte arrays: words, their hashes and the hashes of runs of words.

Spark partitions the texts and hands them over in Arrow batches; these helpers turn a batch into
numpy arrays in slices of about a megabyte, so that memory stays bounded whatever a batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output bits."""
    x = x + np.uint64((seed * 0xD1B54A32D192ED03 + 0x632BE59BD9B4E019) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A code for each byte, for hashes of spans.
BYTES = mixed(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd number modulo 2^64, and of its inverse."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        inverse = np.uint64(pow(int(_ODD), -1, 2**64))
        _powers = tuple(np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, f, np.uint64)])) for f in (_ODD, inverse))
    return _powers[0][:n], _powers[1][:n]


def running_hash(codes: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``span_hash`` takes the hash of any span; ``codes`` has one number a place."""
    out = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers(len(codes))[0], out=out[1:])
    return out


def span_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mixed((prefix[end] - prefix[start]) * powers(len(prefix))[1][start])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and each text's first place in them, with the end; null counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    return (np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data else np.empty(0, np.uint8)), at - at[0]


def slices(at: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts of about ``size`` bytes; a longer text is a range of its own."""
    first = 0
    while first < len(at) - 1:
        last = max(first + 1, int(np.searchsorted(at, at[first] + size, "right")) - 1)
        yield first, last
        first = last


def byte_classes(separators: str) -> tuple[np.ndarray, np.ndarray]:
    """Lookup tables by byte for words between ``separators``: is it a word's, and its code with A-Z as a-z."""
    inside = np.ones(256, bool)
    inside[[ord(c) for c in separators]] = False
    lower = np.arange(256)
    lower[65:91] += 32
    return inside, BYTES[lower]


SPACED = byte_classes(" \t\n\x0b\f\r")
ALPHANUMERIC = byte_classes("".join(chr(c) for c in range(128) if not chr(c).isalnum()))


def word_hashes(texts: pa.Array, classes: tuple[np.ndarray, np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For ranges of texts: the first text's index, the hash of each word, and each text's first word, with the end."""
    data, at = text_bytes(texts)
    inside, codes = classes
    for first, last in slices(at):
        own, own_at = data[at[first] : at[last]], at[first : last + 1] - at[first]
        word = np.zeros(len(own) + 2, bool)
        word[1:-1] = inside[own]
        cut = np.zeros(len(own) + 1, bool)
        cut[own_at] = True
        starts = np.flatnonzero(word[1:] & (cut | ~word[:-1]))
        ends = np.flatnonzero(word[:-1] & (cut | ~word[1:]))
        yield first, span_hash(running_hash(codes[own]), starts, ends), np.searchsorted(starts, own_at)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` words, by its first word."""
    n = len(words) - length + 1
    out = np.zeros(max(0, n), np.uint64)
    for k in range(length if n > 0 else 0):
        out = out * _ODD + words[k : k + n]
    return mixed(out)
