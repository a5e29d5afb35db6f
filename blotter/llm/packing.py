"""Best-fit packing: token sequences of a fixed length, filled with whole documents.

Only lengths matter for packing, and there are at most ``LENGTH`` of them, so
the plan is made on the driver over a table of how many pieces have each
length.  Longest pieces come first.  The gap behind one is filled exactly
where single lengths, pairs or triples still available add up to it (their
sums are looked up in bit sets of the available lengths), else by the longest
piece that fits, and so on.  A fill is repeated for as many sequences as its
lengths last, so the plan stays small at any number of documents.

Pieces are then numbered within their length (by counting per input partition,
never by sorting a length in one task) and take the plan's places in order.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.store import documents, written

LENGTH = 4096
END = 1
VOCABULARY = "word_bpe_49k.json"
#: ASCII punctuation without the apostrophe, which can belong to a word.
_PUNCTUATION = b"!\"#$%&()*+,-./:;=>?@[\\]^_`{|}~"
#: Words whose ids a task remembers at most before it starts anew.
REMEMBERED = 300_000


class Ids:
    """Token ids of whole texts.  The vocabulary drops white space and case, so words are encoded once and remembered."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.known: dict[bytes, bytes] = {}
        self.last = np.zeros(self.tokenizer.get_vocab_size(), bool)  # ids that end a word
        for token, number in self.tokenizer.get_vocab().items():
            self.last[number] = token.endswith("</w>")

    def __call__(self, text: bytes | None) -> bytes:
        """Ids of the UTF-8 text and the end id, as little-endian unsigned 32-bit numbers."""
        text = text or b""
        words = (text if b"<|" in text else text.lower()).split()  # names of special tokens keep their case
        new = {w for w in words if w not in self.known}
        if new:
            if len(self.known) + len(new) > REMEMBERED:
                self.known, new = {}, set(words)
            self._learn(new)
        return b"".join([self.known[w] for w in words]) + END.to_bytes(4, "little")

    def _learn(self, words: set[bytes]) -> None:
        """Encode new words.  Punctuation behind a letter or digit is a token run of its own, so it is taken off first."""
        known, tailed, parts = self.known, [], set()
        for word in words:
            core = word if b"<|" in word else word.rstrip(_PUNCTUATION)
            if len(core) == len(word) or not core[-1:].isalnum() and not core.decode().lower()[-1:].isalnum():
                parts.add(word)
            else:
                tail = word[len(core) :]
                tailed.append((word, core, tail))
                parts.add(core)
                parts.add(tail)
        texts = [part.decode() for part in parts if part not in known]
        plain = [text for text in texts if text.isalpha()]
        ids = np.array(self.tokenizer.encode(" ".join(plain), add_special_tokens=False).ids, "<u4")
        ends = np.flatnonzero(self.last[ids]) + 1
        if len(ends) == len(plain):  # each run of letters is one word to the vocabulary
            blob, low = ids.tobytes(), 0
            for text, high in zip(plain, (4 * ends).tolist()):
                known[text.encode()] = blob[low:high]
                low = high
            texts = [text for text in texts if not text.isalpha()]
        for text in texts:  # few; a batch would start threads for them
            found = self.tokenizer.encode(text, add_special_tokens=False)
            known[text.encode()] = np.array(found.ids, "<u4").tobytes()
        for word, core, tail in tailed:
            known[word] = known[core] + known[tail]


@lru_cache(maxsize=1)
def _ids(vocabulary: str) -> Ids:
    """One vocabulary for all tasks that a Python worker runs."""
    return Ids(vocabulary)


PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, nth long"


def _pieces(docs: DataFrame, vocabulary: str, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task, seen = _ids(vocabulary), TaskContext.get().partitionId(), [0] * (length + 1)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary())):
                ids = encode(text.as_py())
                for piece, low in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[low : low + 4 * length]
                    size = len(part) // 4
                    rows.append((doc, piece, low // 4, size, zlib.crc32(part), task, seen[size]))
                    seen[size] += 1
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
            names = [part.split()[0] for part in PIECE.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(zip(*rows), kinds)], names)
        encode.known.clear()  # the worker lives on, perhaps for other jobs

    return documents(docs, "doc_id", "text").withColumn("doc_id", F.col("doc_id").cast("long")).mapInArrow(run, PIECE)


class Available:
    """How many pieces of each length are left; answers which of them fill a gap exactly."""

    def __init__(self, counts: dict[int, int], length: int):
        self.counts, self.length = Counter({k: v for k, v in counts.items() if v > 0}), length
        self.bits = sum(1 << k for k in self.counts)  # bit k: a piece of length k is left
        self.turned = sum(1 << (length - k) for k in self.counts)  # the same from the other end

    def take(self, size: int, number: int) -> None:
        self.counts[size] -= number
        if not self.counts[size]:
            del self.counts[size]
            self.bits &= ~(1 << size)
            self.turned &= ~(1 << (self.length - size))

    def longest(self, most: int, used: Counter) -> int:
        """The longest piece of at most ``most`` tokens that ``used`` leaves, or 0."""
        bits = self.bits & ((1 << (most + 1)) - 1)
        while bits:
            size = bits.bit_length() - 1
            if self.counts[size] > used[size]:
                return size
            bits &= ~(1 << size)
        return 0

    def pair(self, total: int, used: Counter) -> tuple[int, ...]:
        """Two lengths left that add up to ``total``."""
        bits = self.bits & (self.turned >> (self.length - total)) & ((1 << total) - 1)
        while bits:
            a = bits.bit_length() - 1
            b = total - a
            if a < b:
                return ()
            if all(self.counts[k] >= used[k] + n for k, n in Counter((a, b)).items()):
                return a, b
            bits &= ~(1 << a)
        return ()

    def exact(self, gap: int, used: Counter) -> tuple[int, ...]:
        """One, two or three lengths left that fill the gap exactly."""
        if self.counts[gap] > used[gap]:
            return (gap,)
        if found := self.pair(gap, used):
            return found
        largest = self.longest(gap - 2, used) if gap > 2 else 0
        while 3 * largest >= gap:
            if found := self.pair(gap - largest, used + Counter((largest,))):
                return largest, *found
            largest = self.longest(largest - 1, used)
        return ()


def plan(counts: dict[int, int], length: int = LENGTH) -> list[tuple[int, int, int, int, int, int]]:
    """Places for every piece: (size, first, last, together, sequence, offset).

    Pieces ``first`` to ``last`` (exclusive) of that size go, ``together`` at a time, into the
    sequences from ``sequence`` on, at ``offset`` and behind one another.
    """
    left, taken, places, sequence = Available(counts, length), Counter(), [], 0
    while left.counts:
        used, gap = Counter(), length
        while gap:
            found = left.exact(gap, used) if used else ()
            if not found:
                size = left.longest(gap, used)
                if not size:
                    break
                found = (size,)
            used.update(found)
            gap -= sum(found)
        times, offset = min(left.counts[k] // n for k, n in used.items()), 0
        for size, together in used.items():
            places.append((size, taken[size], taken[size] + together * times, together, sequence, offset))
            taken[size] += together * times
            left.take(size, together * times)
            offset += together * size
        sequence += times
    return places


def pack(docs: DataFrame, vocabulary: str, length: int = LENGTH) -> DataFrame:
    """Where each piece of every document lies in token sequences of at most ``length`` ids.

    Columns: doc_id, piece, start, length, ids_crc32, sequence_id, offset.  Documents longer than a
    sequence are cut, others stay whole.  A null or empty text is the end id alone; repeated rows are
    packed as often as they occur; an empty table gives no sequence.
    """
    pieces = written(_pieces(docs, vocabulary, length), "pieces")
    per_task = pieces.groupBy("length", "task").count()
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    first = per_task.select("length", "task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    counts = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    places = np.array(sorted(plan(counts, length)), np.int64).reshape(-1, 6)
    keys = (places[:, 0] << 48) + places[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, nth = (batch.column(k).to_numpy(zero_copy_only=False) for k in ("length", "place"))
            at = places[np.searchsorted(keys, (size << 48) + nth, "right") - 1]
            number = nth - at[:, 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(at[:, 4] + number // at[:, 3]),
                 pa.array(at[:, 5] + number % at[:, 3] * size)],
                [*batch.schema.names[:5], "sequence_id", "offset"])

    return (pieces.join(first, ["length", "task"])
            .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("first") + F.col("nth")).alias("place"))
            .mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, "
                               "sequence_id long, offset long"))


def default_vocabulary() -> str:
    """The packing vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents of the table, packed into sequences of 4096 tokens."""
    return pack(spark.read.parquet(f"{root}/documents.parquet"), default_vocabulary())
