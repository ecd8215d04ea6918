"""Packing of tokenised documents into sequences of one length, by minimum bin slack.

Each task packs its own documents as they stream by. A window takes the longest piece that waits, then the multiset
of waiting lengths that fills the rest best: a bitset holds every sum that the lengths seen so far can make, and
walking back through the bitsets gives how many pieces of each length to take.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from calora.llm.arrays import slices, text_bytes

#: Words whose token ids a worker remembers before it starts anew.
KNOWN_WORDS = 400_000
_PLAIN = re.compile(r"([a-zß-öø-ÿ]+)([.,]?)")


class WordTokens:
    """Token ids of texts, by a tokenizer that drops white space, so that each distinct word is encoded once.

    ASCII white space splits words; the tokenizer itself deals with what else a word holds. Words of plain letters
    go straight to its vocabulary model, all others through its whole chain.
    """

    _shared: dict[str, WordTokens] = {}

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        keep = [*range(33, 127), *range(161, 173), *range(174, 256)]
        self.letters = {b: chr(b) for b in keep} | {b: chr(256 + k) for k, b in enumerate(b for b in range(256) if b not in keep)}
        self.forget()

    @classmethod
    def of(cls, path: str) -> WordTokens:
        """The worker's own instance, kept from task to task."""
        return cls._shared.setdefault(path, None) or cls._shared.__setitem__(path, cls(path)) or cls._shared[path]

    def forget(self) -> None:
        self.words: dict[str, int] = {}
        self.parts: dict[str, list[int]] = {}
        self.ids: list[list[int]] = []

    def part(self, text: str) -> list[int]:
        if (ids := self.parts.get(text)) is None:
            ids = self.parts[text] = [t.id for t in self.tokenizer.model.tokenize(text.encode().decode("latin-1").translate(self.letters))]
        return ids

    def learn(self, words: list[str]) -> None:
        rest = []
        for word in words:
            self.words[word] = len(self.ids)
            if m := _PLAIN.fullmatch(word.lower()):
                self.ids.append(self.part(m[1]) + self.part(m[2]) if m[2] else self.part(m[1]))
            else:
                rest.append((len(self.ids), word))
                self.ids.append([])
        for (at, _), found in zip(rest, self.tokenizer.encode_batch_fast([w for _, w in rest], add_special_tokens=False)):
            self.ids[at] = found.ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids, and each text's first place in them, with the end."""
        words = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.words) > KNOWN_WORDS:
            self.forget()
        self.learn([w for w in distinct if w not in self.words])
        own = [self.ids[self.words[w]] for w in distinct]
        sizes = np.fromiter(map(len, own), np.int64, len(own))
        flat = np.fromiter((i for ids in own for i in ids), np.uint32, int(sizes.sum()))
        table = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(flat))
        at = coded.indices.to_numpy(zero_copy_only=False)
        ends = np.concatenate([[0], np.cumsum(sizes[at])])
        return table.take(coded.indices).flatten().to_numpy(), ends[np.asarray(words.offsets) - words.offsets[0].as_py()]


def fullest(counts: dict[int, int], room: int) -> list[int]:
    """The multiset of lengths, at most ``counts`` of each, whose sum comes closest to ``room`` from below."""
    sums, mask, steps = 1, (1 << room + 1) - 1, []
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, many = counts[length], 1
        while left and length * many <= room:
            take = min(many, left)
            steps.append((length, take, sums))
            sums |= sums << length * take & mask
            left, many = left - take, many * 2
        if sums >> room & 1:
            break
    total, taken = sums.bit_length() - 1, []
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            taken += [length] * take
            total -= length * take
    return taken


def pack(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096, waiting: int = 256) -> DataFrame:
    """``docs`` as token sequences of ``capacity``: (doc_id, start, length, tokens, doc_tokens, sequence_id, offset), a row a piece.

    ``docs`` needs doc_id and text; other columns are ignored. ``tokenizer`` is the file of a tokenizer that drops
    white space. Every text ends with ``end_id``; a null or empty text is that id alone. Documents longer than a
    window fill whole windows first; the rest of each stays in one piece. About ``waiting`` windows' worth of pieces
    wait for better company. What is left at the end of a task fills windows end to end, and the last rest is cut
    into sequences whose lengths are powers of two, which need no padding. ``tokens`` are little-endian unsigned
    32-bit ids. Equal ids stay rows of their own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sequence = WordTokens.of(tokenizer), TaskContext.get().partitionId() << 33
        pool: defaultdict[int, list] = defaultdict(list)
        held, out = 0, []

        def put(pieces: list) -> None:
            nonlocal sequence
            offset = 0
            for doc, start, ids, total in pieces:
                out.append((doc, start, len(ids), ids.tobytes(), total, sequence, offset))
                offset += len(ids)
            sequence += 1

        def window() -> int:
            counts = {n: len(x) for n, x in pool.items()}
            longest = max(counts)
            counts[longest] -= 1
            pieces = []
            for n in [longest, *fullest(counts, capacity - longest)]:
                pieces.append(pool[n].pop())
                if not pool[n]:
                    del pool[n]
            put(pieces)
            return sum(len(p[2]) for p in pieces)

        def drain() -> None:
            rest = [p for n in sorted(pool, reverse=True) for p in pool[n]]
            left = sum(len(p[2]) for p in rest)
            while left:
                room = capacity if left >= capacity else 1 << left.bit_length() - 1
                left, pieces = left - room, []
                while room:
                    doc, start, ids, total = rest.pop()
                    if len(ids) > room:
                        rest.append((doc, start + room, ids[room:], total))
                    pieces.append((doc, start, ids[:room], total))
                    room -= len(pieces[-1][2])
                put(pieces)

        def rows() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out), (kind, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()))], names=names)
            out.clear()
            return batch

        kind = None
        for batch in batches:
            kind = batch.column(0).type
            _, places = text_bytes(batch.column(1))
            for first, last in slices(places, 8 << 20):
                ids, at = encoder.encode(batch.column(1)[first:last])
                for doc, a, b in zip(batch.column(0)[first:last].to_pylist(), at[:-1].tolist(), at[1:].tolist()):
                    own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                    whole = len(own) // capacity * capacity
                    for start in range(0, whole, capacity):
                        put([(doc, start, own[start : start + capacity], len(own))])
                    if whole < len(own):
                        pool[len(own) - whole].append((doc, whole, own[whole:], len(own)))
                        held += len(own) - whole
                while held > waiting * capacity:
                    held -= window()
                if out:
                    yield rows()
        while held > 4 * capacity:
            held -= window()
        drain()
        if out:
            yield rows()

    names = ["doc_id", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset"]
    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, start bigint, length bigint, tokens binary, doc_tokens bigint, sequence_id bigint, offset bigint")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, with a checksum of each piece's ids."""
    pieces = pack(spark.read.parquet(f"{data_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
