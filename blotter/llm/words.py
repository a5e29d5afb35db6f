"""Words of many texts at once, as arrays of 64-bit hashes.

The text operators compare words and runs of words.  Doing that on Python
strings costs a call per word; here a whole Arrow batch is one byte array, and
word borders, word hashes and hashes of word runs come from a few numpy passes
over it.  A word is a run of bytes that are not separators, so by default
exactly the matches of ``[^\\x20\\x09-\\x0D]+``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed in one go; bounds the temporary arrays (24 bytes for each).
BLOCK = 1 << 21
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0xD6E8FEB86659FD93)

SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
#: Separators that leave only letters and digits (and every non-ASCII byte) in words.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def mixed(values: np.ndarray) -> np.ndarray:
    """The 64-bit values scrambled so that all their bits depend on all input bits."""
    out = values ^ (values >> np.uint64(32))
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(29)
    out *= np.uint64(0x94D049BB133111EB)
    out ^= out >> np.uint64(32)
    return out


_CODES = mixed(np.arange(1, 257, dtype=np.uint64))
_FOLDED = _CODES.copy()
_FOLDED[65:91] = _CODES[97:123]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, BLOCK + 1), _powers(_INVERSE, BLOCK + 1)


@dataclass
class Words:
    """Words of a column of texts: ``hashes`` in order, row r's at ``offsets[r]:offsets[r + 1]``.

    ``starts`` and ``ends`` are byte positions in ``data``; row r's text lies at ``bounds[r]:bounds[r + 1]``.
    ``prefixes[k]`` holds the hash of each word's first k bytes (of the whole word if it is shorter).
    """

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    bounds: np.ndarray
    prefixes: dict[int, np.ndarray]

    def runs(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of each run of ``size`` words inside one row, and the index of its first word."""
        n = len(self.hashes) - size + 1
        if n <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        out = self.hashes[:n].copy()
        for k in range(1, size):
            out *= _STEP
            out += self.hashes[k : k + n]
        last = np.repeat(self.offsets[1:], np.diff(self.offsets))[:n]
        at = np.flatnonzero(last - np.arange(n) >= size)
        return mixed(out[at]), at


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column (nulls are empty), and where each row begins and ends in them."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def find_words(texts: pa.Array, separators: np.ndarray = SPACES, fold: bool = False,
               prefixes: Iterable[int] = ()) -> Words:
    """Words of every text; ``fold`` reads A-Z as a-z.  Null and empty texts have none."""
    data, bounds = text_bytes(texts)
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(separators[data], out=inside[1:-1])
    first, last = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    cuts = bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    first[cuts] = inside[1:-1][cuts]
    last[cuts - 1] = inside[1:-1][cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    del inside, first, last
    prefixes = tuple(prefixes)
    hashes = np.empty(len(starts), np.uint64)
    heads = {k: np.empty(len(starts), np.uint64) for k in prefixes}
    codes = _FOLDED if fold else _CODES
    begin = 0
    while begin < len(starts):
        low = starts[begin]
        stop = max(begin + 1, int(np.searchsorted(ends, low + BLOCK, "right")))
        size = int(ends[stop - 1] - low)
        up, down = (_UP, _DOWN) if size <= BLOCK else (_powers(_BASE, size + 1), _powers(_INVERSE, size + 1))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(codes[data[low : low + size]] * up[:size], out=sums[1:])
        s, e = starts[begin:stop] - low, ends[begin:stop] - low
        base, scale = sums[s], down[s]
        hashes[begin:stop] = mixed((sums[e] - base) * scale)
        for k in prefixes:
            heads[k][begin:stop] = mixed((sums[np.minimum(s + k, e)] - base) * scale)
        begin = stop
    return Words(hashes, np.searchsorted(starts, bounds), starts, ends, data, bounds, heads)


def pieces(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """The batches cut so that the texts of each piece hold about ``size`` bytes, or are one longer text."""
    for batch in batches:
        _, bounds = text_bytes(batch.column(column))
        begin = 0
        while begin < batch.num_rows:
            stop = max(begin + 1, int(np.searchsorted(bounds, bounds[begin] + size, "right")) - 1)
            yield batch.slice(begin, stop - begin)
            begin = stop
        pa.default_memory_pool().release_unused()  # workers live on between tasks
