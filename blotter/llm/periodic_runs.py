"""Periodic runs: stretches of a text in which the same words come round three times or more.

Periods are searched scale by scale, each twice as large as the one before.  A
run whose period is near ``size`` holds one of the text's blocks at multiples of
``size`` and, one period later, that block again.  Where this happens is read
from the sum of squared differences between the block and the words behind it,
at all distances at once: it is a convolution, done in exact integers by number
theoretic transforms, and zero where every word matches.  Each such distance is
extended to both sides as far as words repeat.  Blocks with a word that does not
come again within two sizes can't repeat there and are not transformed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.store import documents
from blotter.llm.words import Words, find_words, mixed, pieces

LEAST_WORDS, LEAST_TURNS = 24, 3
#: Smallest scale; the shortest runs hold a block of this size and its next occurrence.
SMALLEST = 8
#: Words of a block that are compared; enough, as every distance found is checked when it is extended.
LONGEST = 2048
#: Values transformed in one go.
BATCH = 1 << 19
PRIME, ROOT = 998_244_353, 3
_P = np.uint64(PRIME)


@cache
def _twiddles(half: int, inverse: bool) -> np.ndarray:
    """Powers of a root of unity of order ``2 * half``."""
    base = pow(ROOT, (PRIME - 1) // (2 * half), PRIME)
    base = pow(base, -1, PRIME) if inverse else base
    out = np.ones(half, np.uint64)
    size = 1
    while size < half:  # the second half is the first one times base ** size
        out[size : 2 * size] = out[:size] * np.uint64(pow(base, size, PRIME)) % _P
        size *= 2
    return out


def transform(values: np.ndarray) -> np.ndarray:
    """Number theoretic transform of each row, a power of two long; the result is in bit-reversed order."""
    rows, size = values.shape
    half = size // 2
    while half:
        parts = values.reshape(rows, -1, 2, half)
        a, b = parts[:, :, 0], parts[:, :, 1]
        values = np.stack([(a + b) % _P, (a + _P - b) * _twiddles(half, False) % _P], axis=2)
        half //= 2
    return values.reshape(rows, size)


def restore(values: np.ndarray) -> np.ndarray:
    """The inverse of ``transform``."""
    rows, size = values.shape
    half = 1
    while half < size:
        parts = values.reshape(rows, -1, 2, half)
        a, b = parts[:, :, 0], parts[:, :, 1] * _twiddles(half, True) % _P
        values = np.stack([(a + b) % _P, (a + _P - b) % _P], axis=2)
        half *= 2
    return values.reshape(rows, size) * np.uint64(pow(size, -1, PRIME)) % _P


def matches(block: np.ndarray, window: np.ndarray) -> np.ndarray:
    """Where each row of ``block`` occurs in the same row of ``window``: (row, place) for places that fit.

    Values are residues below ``PRIME``.  Every match is found; a chance zero is one in a billion.
    """
    rows, size = block.shape
    places = window.shape[1] - size + 1
    length = 1 << int(window.shape[1] - 1).bit_length()
    turned = np.zeros((2, rows, length), np.uint64)
    turned[0, :, -np.arange(size)] = block.T
    turned[1, :, : window.shape[1]] = window
    ahead = transform(turned.reshape(2 * rows, length)).reshape(2, rows, length)
    products = restore(ahead[0] * ahead[1] % _P)[:, :places]
    squares = np.zeros((rows, window.shape[1] + 1), np.uint64)
    np.cumsum(window * window % _P, axis=1, out=squares[:, 1:])
    own = (block * block % _P).sum(axis=1, dtype=np.uint64)[:, None]
    sums = own + squares[:, size : size + places] - squares[:, :places] + np.uint64(2) * (_P - products)
    return np.argwhere(sums % _P == 0)


def _next_places(hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many words later each word comes again in its text; a large number if it doesn't."""
    order = np.argsort(hashes, kind="stable")
    same = hashes[order[1:]] == hashes[order[:-1]]
    out = np.full(len(hashes), 1 << 60, np.int64)
    at, later = order[:-1][same], order[1:][same]
    out[at] = np.where(later < ends[at], later - at, 1 << 60)
    return out


class _Repeats:
    """How far words go on repeating from two places, from hashes of all stretches of 1, 2, 4, ... words."""

    def __init__(self, hashes: np.ndarray, longest: int):
        self.levels = [hashes]
        while 2 << len(self.levels) - 1 <= longest:
            last, half = self.levels[-1], 1 << len(self.levels) - 1
            self.levels.append(mixed(last[: len(last) - half] * np.uint64(0xD6E8FEB86659FD93) + last[half:]))

    def ahead(self, a: np.ndarray, b: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Equal words from ``a`` and ``b`` > a on, before ``end``."""
        start, a, b = b, a.copy(), b.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            fits = np.flatnonzero(b + (1 << k) <= end)
            fits = fits[self.levels[k][a[fits]] == self.levels[k][b[fits]]]
            a[fits] += 1 << k
            b[fits] += 1 << k
        return b - start

    def behind(self, a: np.ndarray, b: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Equal words right before ``a`` and ``b`` > a, not before ``start``."""
        end, a, b = a, a.copy(), b.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            fits = np.flatnonzero(a - (1 << k) >= start)
            fits = fits[self.levels[k][a[fits] - (1 << k)] == self.levels[k][b[fits] - (1 << k)]]
            a[fits] -= 1 << k
            b[fits] -= 1 << k
        return end - a


def _seeds(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, again: np.ndarray,
           size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(place, distance) where a block of texts ``starts`` to ``ends`` occurs again, for periods near ``size``."""
    counts = -(-(ends - starts) // size)
    nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    blocks = np.repeat(starts, counts) + nth * size
    stops = np.repeat(ends, counts)
    taken = min(size, LONGEST)
    late = np.append(0, np.cumsum(again >= 2 * size))
    inside = blocks + taken <= stops
    blocks, stops = blocks[inside], stops[inside]
    alive = late[blocks + taken] == late[blocks]
    blocks, stops = blocks[alive], stops[alive]
    values = np.append(hashes % _P, np.uint64(0))
    nearest, spread = 1 if size == SMALLEST else size, max(taken, 2 * SMALLEST)
    for low in range(nearest, 2 * size, spread):
        places = min(2 * size - low, spread)
        step = max(1, BATCH // (4 * taken))
        for i in range(0, len(blocks), step):
            own, stop = blocks[i : i + step, None], stops[i : i + step, None]
            window = own + low + np.arange(places + taken - 1)
            found = matches(values[own + np.arange(taken)], values[np.where(window < stop, window, len(hashes))])
            at, distance = blocks[i + found[:, 0]], found[:, 1] + low
            fits = at + distance < stops[i + found[:, 0]]
            yield at[fits], distance[fits]


def find_runs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(row, start, length, period) of every run, by row, start and period; starts count from a row's first word."""
    sizes = np.diff(words.offsets)
    ends = np.repeat(words.offsets[1:], sizes)
    again = _next_places(words.hashes, ends)
    found = [np.zeros((0, 4), np.int64)]
    repeats, size = None, SMALLEST
    while LEAST_TURNS * size <= max(sizes.max(initial=0), LEAST_WORDS):
        long = sizes >= max(LEAST_WORDS, LEAST_TURNS * (1 if size == SMALLEST else size))
        if not long.any():
            break
        for at, period in _seeds(words.hashes, words.offsets[:-1][long], words.offsets[1:][long], again, size):
            if not len(at):
                continue
            repeats = repeats or _Repeats(words.hashes, int(sizes.max()))
            row = np.searchsorted(words.offsets, at, "right") - 1
            first = at - repeats.behind(at, at + period, words.offsets[row])
            length = at + period + repeats.ahead(at, at + period, words.offsets[row + 1]) - first
            full = length >= np.maximum(LEAST_WORDS, LEAST_TURNS * period)
            found.append(np.unique(np.column_stack([row, first, length, period])[full], axis=0))
        size *= 2
    runs = np.unique(np.concatenate(found), axis=0)  # of equal stretches the smallest period comes first
    new = np.append(True, (runs[1:, :3] != runs[:-1, :3]).any(axis=1))[: len(runs)]
    runs = runs[new]
    runs[:, 1] -= words.offsets[runs[:, 0]]
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def repeated_words(runs: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which words lie in a run behind its first period."""
    change = np.zeros(offsets[-1] + 1, np.int64)
    starts = offsets[runs[:, 0]] + runs[:, 1]
    np.add.at(change, starts + runs[:, 3], 1)
    np.add.at(change, starts + runs[:, 2], -1)
    return np.cumsum(change[:-1]) > 0


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _joined(words: Words, left: np.ndarray) -> pa.Array:
    """The words marked in ``left``, joined by one space for each text."""
    at = np.flatnonzero(left)
    sizes = words.ends[at] - words.starts[at] + 1
    places = np.append(0, np.cumsum(sizes))
    data = np.append(words.data, np.uint8(32))[np.arange(places[-1]) + np.repeat(words.starts[at] - places[:-1], sizes)]
    data[places[1:] - 1] = 32
    text, bounds = data.tobytes(), places[np.searchsorted(at, words.offsets)]
    return pa.array([text[a : max(a, b - 1)] for a, b in zip(bounds, bounds[1:])], pa.binary()).cast(pa.string())


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
COLLAPSED = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text string"


def collapse(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, runs, text): the runs of each text, and its words without their repetitions.

    A run is a stretch of words with smallest period p, at least 24 words and three periods long, that can't be
    made longer.  Runs are in order of their start and period; ``text`` holds the words that are left, joined by
    one space: each run keeps its first period.  Null and empty texts have no words and no runs.  Rows with the
    same id are treated each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            words = find_words(batch.column("text"))
            runs = find_runs(words)
            cuts = np.searchsorted(runs[:, 0], np.arange(batch.num_rows + 1)).astype(np.int32)
            own = pa.StructArray.from_arrays([pa.array(runs[:, k].copy()) for k in (1, 2, 3)], fields=list(_RUN))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(words.offsets)), pa.ListArray.from_arrays(pa.array(cuts), own),
                 _joined(words, ~repeated_words(runs, words.offsets))], ["doc_id", "n_words", "runs", "text"])

    return documents(docs, "doc_id", "text").withColumn("doc_id", F.col("doc_id").cast("long")).mapInArrow(run, COLLAPSED)


def summary(collapsed: DataFrame) -> DataFrame:
    """One line for each row of ``collapse``: how many runs, the one repeated most often, and checksums.

    The run with most periods is the first one of equals; texts without runs have nulls there.  ``runs_sha256`` is
    taken over a line ``start,length,period`` for each run, ``collapsed_sha256`` over the text that is left.
    """
    most = F.aggregate("runs", F.lit(None).cast("struct<start: long, length: long, period: long>"),
                       lambda best, r: F.when(best.isNull() | (r["length"] * best["period"] > best["length"] * r["period"]),
                                              r).otherwise(best))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]),
                                                                F.lit("\n"))), "")
    return (collapsed.withColumn("most", most)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
                    F.expr("1000 * most.length div most.period").alias("exponent_milli"),
                    F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
                    F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256")))
