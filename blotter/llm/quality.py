"""Quality rules: boosted trees over statistics of a document, after two plain limits.

The statistics of a text come from one pass.  Trees are fitted on the driver
with at most ``SAMPLE`` labelled rows of statistics (no texts).  Features that
tell of junk may only lower the verdict, never raise it: a split that would
break this is not taken, and bounds are handed down to later splits.  The trees
are flattened into numpy arrays, so that a batch walks all of them level by level.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.store import documents, written
from blotter.llm.words import find_words, mixed, pieces

SAMPLE = 20_000
TREES, DEPTH, RATE, BINS, LEAST_ROWS = 60, 4, 0.2, 32, 10
MIN_WORDS = 50

_SYMBOLS, _UPPER, _DIGITS, _LINES = (np.array([chr(b) in which for b in range(256)])
                                     for which in ("#*$%&|<>", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "\n"))
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_digits")


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    order = np.argsort(keys)
    found = keys[order]
    same = found[1:] == found[:-1]
    out = np.zeros(len(keys), bool)
    out[order] = np.append(same, False) | np.append(False, same) if len(keys) else False
    return out


def text_statistics(texts: pa.Array) -> np.ndarray:
    """A row of ``STATISTICS`` for each text."""
    words = find_words(texts)
    data, bounds = words.data, words.bounds

    def count(which: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(which, dtype=np.int64))[bounds])

    def per_row(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(marks))[offsets])

    space = np.isin(data, np.frombuffer(b" \t\n\x0b\x0c\r", np.uint8))
    lines = find_words(texts, _LINES)
    filled = np.searchsorted(words.starts, lines.starts) < np.searchsorted(words.starts, lines.ends)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(lines.offsets))
    keys = mixed(lines.hashes ^ mixed(row.astype(np.uint64)))[filled]
    first = np.unique(keys, return_index=True)[1]
    again = np.zeros(len(row))
    again[np.delete(np.flatnonzero(filled), first)] = 1
    runs, at = words.runs(3)
    row_of = np.searchsorted(words.offsets, at, "right") - 1
    found = at[_repeated(mixed(runs ^ mixed(row_of.astype(np.uint64))))]
    covered = np.zeros(len(words.hashes), bool)
    for k in range(3):
        covered[found + k] = True
    return np.column_stack([
        np.diff(words.offsets), count((data & 0xC0) != 0x80) - count(space), count(_SYMBOLS[data]),
        per_row(again, lines.offsets), per_row(covered, words.offsets), per_row(filled, lines.offsets),
        count(_UPPER[data]), count(_DIGITS[data])]).astype(np.int64)


def statistics(docs: DataFrame) -> DataFrame:
    """doc_id and ``STATISTICS`` of every row of ``docs`` (doc_id, text); null texts have no words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            found = text_statistics(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c.copy()) for c in found.T)],
                                             ["doc_id", *STATISTICS])

    return (documents(docs, "doc_id", "text").withColumn("doc_id", F.col("doc_id").cast("long"))
            .mapInArrow(run, "doc_id long, " + ", ".join(f"{name} long" for name in STATISTICS)))


def features(rows: np.ndarray) -> np.ndarray:
    """What the trees see: sizes, and shares that do not depend on them."""
    words, chars, symbols, dup_lines, repeats, lines, upper, digits = np.maximum(rows, 0).astype(float).T
    per_word, per_char = np.maximum(words, 1), np.maximum(chars, 1)
    return np.column_stack([np.log1p(words), chars / per_word, symbols / per_word, dup_lines / np.maximum(lines, 1),
                            repeats / per_word, upper / per_char, digits / per_char])


#: -1: a larger feature may only lower the score.  In the order of ``features``.
MONOTONE = np.array([0, 0, -1, -1, -1, -1, 0])


@dataclass
class Trees:
    """All nodes of all trees; ``feature`` is -1 at a leaf, whose children are itself."""

    feature: np.ndarray
    limit: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    start: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.start)
        for root in self.roots:
            at = np.full(len(rows), root)
            for _ in range(DEPTH):
                low = rows[np.arange(len(rows)), self.feature[at]] <= self.limit[at]
                at = np.where(low, self.left[at], self.right[at])
            total += self.value[at]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _best_split(bins: np.ndarray, slope: np.ndarray, bend: np.ndarray, monotone: np.ndarray, bounds: tuple[float, float]):
    """(gain, feature, bin, value left, value right) of the best allowed split of these rows, or None."""
    best, whole = None, slope.sum() ** 2 / (bend.sum() + 1)
    for k in range(bins.shape[1]):
        g, h, n = (np.cumsum(np.bincount(bins[:, k], w, minlength=BINS)) for w in (slope, bend, None))
        left, right = g / (h + 1), (g[-1] - g) / (h[-1] - h + 1)
        gain = g * left + (g[-1] - g) * right - whole
        left, right = np.clip(left, *bounds), np.clip(right, *bounds)
        allowed = (n >= LEAST_ROWS) & (n[-1] - n >= LEAST_ROWS) & ((right - left) * monotone[k] >= 0)
        gain = np.where(allowed, gain, 0)
        at = int(gain.argmax())
        if gain[at] > 1e-6 and (best is None or gain[at] > best[0]):
            best = (gain[at], k, at, left[at], right[at])
    return best


def boost(rows: np.ndarray, good: np.ndarray, monotone: np.ndarray) -> Trees:
    """Trees for the log odds that a row is good."""
    share = (good.sum() + 0.5) / (len(good) + 1)
    start = float(np.log(share / (1 - share)))
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[1:-1])) for column in rows.T] if len(rows) else []
    bins = np.column_stack([np.searchsorted(c, column) for c, column in zip(cuts, rows.T)]) if cuts else None
    nodes: list[list] = []
    roots, total = [], np.full(len(good), start)
    for _ in range(TREES if len(good) and 0 < good.sum() < len(good) else 0):
        p = 1 / (1 + np.exp(-total))
        slope, bend = good - p, p * (1 - p)
        roots.append(len(nodes))
        nodes.append([0, 0.0, len(nodes), len(nodes), float(slope.sum() / (bend.sum() + 1))])
        todo = [(roots[-1], np.arange(len(good)), (-4.0, 4.0), 0)]
        while todo:
            node, own, bounds, depth = todo.pop()
            split = _best_split(bins[own], slope[own], bend[own], monotone, bounds) if depth < DEPTH else None
            if split is None or split[2] >= len(cuts[split[1]]):
                total[own] += RATE * nodes[node][4]
                continue
            _, k, at, left, right = split
            nodes[node][:4] = [k, float(cuts[k][at]), len(nodes), len(nodes) + 1]
            nodes += [[0, 0.0, len(nodes) + i, len(nodes) + i, float(v)] for i, v in enumerate((left, right))]
            middle = (left + right) / 2
            near = {-1: ((middle, bounds[1]), (bounds[0], middle)), 1: ((bounds[0], middle), (middle, bounds[1])),
                    0: (bounds, bounds)}[int(monotone[k])]
            low = bins[own, k] <= at
            todo += [(nodes[node][2], own[low], near[0], depth + 1), (nodes[node][3], own[~low], near[1], depth + 1)]
    table = np.array(nodes, float).reshape(-1, 5)
    feature, left, right = (table[:, k].astype(int) for k in (0, 2, 3))
    return Trees(feature, table[:, 1], left, right, RATE * table[:, 4], np.array(roots, int), start)


def base_failed() -> Column:
    """Too few words, or more than half of them in repeated three-word runs."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def judge(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """doc_id, statistics, base_failed, score and kept for every row of ``docs`` (doc_id, text).

    ``labels`` (doc_id, quality) is learnt from in the order of a hash of the ids, up to ``sample`` rows.
    Without labels of both kinds the score is the share of good ones.  Empty and null texts fail.
    """
    rows = written(statistics(docs), "statistics")
    known = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality"))
             .filter("doc_id is not null and quality in (0, 1)").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    train = np.array(sorted(tuple(r) for r in rows.join(F.broadcast(known), "doc_id")
                            .filter(~base_failed()).select(*STATISTICS, "quality").collect()),
                     np.int64).reshape(-1, len(STATISTICS) + 1)
    trees = boost(features(train[:, :-1]), train[:, -1].astype(float), MONOTONE)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.column_stack([batch.column(name).to_numpy() for name in STATISTICS])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(trees.score(features(found)))],
                                             [*batch.schema.names, "score"])

    scored = rows.mapInArrow(run, ", ".join(f"{n} long" for n in ("doc_id", *STATISTICS)) + ", score double")
    return (scored.withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= 0.5))
            .select("doc_id", *STATISTICS[:5], "base_failed", "kept", "score", *STATISTICS[5:]))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality verdict on every document, learnt from the labelled ones."""
    return judge(*(spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels")))
