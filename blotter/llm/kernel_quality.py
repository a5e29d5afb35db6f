"""Quality scores: kernel regression over document statistics, calibrated to probabilities.

Random Fourier features stand in for a Gaussian kernel over the statistics of a
text, so that the fit is a linear one.  Every task sums its labelled rows into
normal equations; only these sums travel, and all labels count at any size.
Sums are kept for each of four folds: what all but one give together is tried on
the fourth.  This picks the ridge penalty, and gives every labelled row a score
from equations without it.  Those scores are turned into shares of good
documents that never fall where the score rises.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.quality import text_statistics
from blotter.llm.store import documents, written
from blotter.llm.words import pieces, text_bytes

THRESHOLD = 0.3
#: Waves that stand in for the kernel, and how fast they turn: 1 over the kernel's width in standard deviations.
WAVES, PACE = 256, 0.3
PENALTIES = (0.01, 0.1, 1.0, 10.0)
FOLDS = 4
#: Raw scores from -0.5 to 1.5 are counted in this many steps.
STEPS = 2000

_MARKS = np.array([chr(b) in "!\"'(),-./:;?@[]^_`{}~\\+=" for b in range(256)])
STATISTICS = ("words", "word_size", "symbols", "repeated_lines", "repeated_words", "capitals", "digits", "marks", "lines")


def statistics(docs: DataFrame) -> DataFrame:
    """doc_id and ``STATISTICS`` of every text: logarithms of sizes, and square roots of shares."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            n, chars, symbols, dup_lines, repeats, lines, upper, digits = (
                np.maximum(text_statistics(batch.column("text")), 0).astype(float).T)
            data, bounds = text_bytes(batch.column("text"))
            marks = np.diff(np.append(0, np.cumsum(_MARKS[data]))[bounds])
            words, letters = np.maximum(n, 1), np.maximum(chars, 1)
            shares = [symbols / words, dup_lines / np.maximum(lines, 1), repeats / words, upper / letters,
                      digits / letters, marks / letters]
            found = [np.log1p(n), chars / words, *(np.sqrt(s) for s in shares), np.log1p(lines)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, found)], ["doc_id", *STATISTICS])

    return (documents(docs, "doc_id", "text").withColumn("doc_id", F.col("doc_id").cast("long"))
            .mapInArrow(run, "doc_id long, " + ", ".join(f"{name} double" for name in STATISTICS)))


@dataclass
class Waves:
    """Random Fourier features of statistics that are first brought to mean 0 and deviation 1."""

    mean: np.ndarray
    deviation: np.ndarray

    def __call__(self, batch: pa.RecordBatch) -> np.ndarray:
        draw = np.random.default_rng(1)
        turns, shifts = PACE * draw.normal(size=(len(STATISTICS), WAVES)), draw.uniform(0, 2 * np.pi, WAVES)
        rows = np.column_stack([batch.column(name).to_numpy() for name in STATISTICS])
        rows = np.clip((rows - self.mean) / self.deviation, -5, 5)
        return np.column_stack([np.ones(len(rows)), np.sqrt(2 / WAVES) * np.cos(rows @ turns + shifts)])


def normal_equations(train: DataFrame, waves: Waves) -> np.ndarray:
    """For each fold the summed products of all waves and labels, as one matrix; labels are its last row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((FOLDS, WAVES + 2, WAVES + 2))
        for batch in batches:
            rows = np.column_stack([waves(batch), batch.column("label").to_numpy()])
            fold = batch.column("fold").to_numpy()
            for k in range(FOLDS):
                sums[k] += rows[fold == k].T @ rows[fold == k]
        used = [(k, i) for k in range(FOLDS) if sums[k].any() for i in range(WAVES + 2)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([k for k, _ in used], pa.int64()), pa.array([i for _, i in used], pa.int64()),
             pa.array([sums[k, i].tobytes() for k, i in used], pa.binary())], ["fold", "line", "sums"])

    def add(table: pa.Table) -> pa.Table:
        parts = sorted(table.column("sums").to_pylist())  # one order, so that results repeat
        total = sum(np.frombuffer(part) for part in parts)
        return pa.table([table.column("fold")[:1], table.column("line")[:1], pa.array([total.tobytes()], pa.binary())],
                        ["fold", "line", "sums"])

    kind = "fold long, line long, sums binary"
    out = np.zeros((FOLDS, WAVES + 2, WAVES + 2))
    for row in train.mapInArrow(run, kind).groupBy("fold", "line").applyInArrow(add, kind).collect():
        out[row["fold"], row["line"]] = np.frombuffer(row["sums"])
    return out


def solve(sums: np.ndarray, penalty: float) -> np.ndarray:
    """Ridge weights of summed normal equations; the constant is not held back."""
    ridge = penalty * np.eye(len(sums) - 1)
    ridge[0, 0] = 1e-9
    return np.linalg.solve(sums[:-1, :-1] + ridge, sums[:-1, -1])


def left_out_error(sums: np.ndarray, penalty: float) -> float:
    """Squared error on each fold, of weights from the others."""
    total, error = sums.sum(axis=0), 0.0
    for own in sums:
        weights = np.append(solve(total - own, penalty), -1)
        error += weights @ own @ weights
    return error


def rising_shares(counts: np.ndarray, good: np.ndarray) -> np.ndarray:
    """The closest shares of ``good`` in ``counts`` that never fall from one step to the next."""
    blocks: list[list[float]] = []  # good, count, steps
    for g, n in zip(good, counts):
        blocks.append([float(g), float(n), 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            g, n, steps = blocks.pop()
            blocks[-1] = [blocks[-1][0] + g, blocks[-1][1] + n, blocks[-1][2] + steps]
    return np.repeat([g / n for g, n, _ in blocks], [int(steps) for _, _, steps in blocks])


@dataclass
class Model:
    """Raw score from the waves, and the probability at each of some raw scores."""

    waves: Waves
    weights: np.ndarray
    at: np.ndarray
    share: np.ndarray

    def score(self, batch: pa.RecordBatch) -> np.ndarray:
        raw = np.clip(self.waves(batch) @ self.weights, -0.5, 1.5)
        return 0.999 * np.interp(raw, self.at, self.share) + 0.0005 * (raw + 0.5)  # texts on one level keep their order


def fold_of(doc_id: str = "doc_id") -> F.Column:
    """The fold of a row, from the checksum of its id; -1 for the rows in five that no label is learnt from."""
    return (F.crc32(F.col(doc_id).cast("string")) % (FOLDS + 1)).cast("long") - 1


def learn(rows: DataFrame, labels: DataFrame) -> Model:
    """A model of ``statistics`` rows and all ``labels`` (doc_id, quality) outside the rows held out."""
    known = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("double").alias("label"))
             .withColumn("fold", fold_of()).filter("fold >= 0 and label in (0, 1)"))
    train = written(rows.join(known, "doc_id").sortWithinPartitions("doc_id"), "labelled")
    about = train.select(*(f(name).alias(f"{name}_{f.__name__}") for name in STATISTICS for f in (F.avg, F.stddev_pop))).first()
    mean, deviation = (np.array([about[f"{name}_{part}"] or 0.0 for name in STATISTICS]) for part in ("avg", "stddev_pop"))
    waves = Waves(mean, np.where(deviation > 1e-9, deviation, 1.0))
    sums = normal_equations(train, waves)
    penalty = min(PENALTIES, key=lambda p: left_out_error(sums, p))
    total = sums.sum(axis=0)
    without = np.column_stack([solve(total - own, penalty) for own in sums])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = (waves(batch) @ without)[np.arange(batch.num_rows), batch.column("fold").to_numpy()]
            step = np.round((np.clip(raw, -0.5, 1.5) + 0.5) * STEPS / 2).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(step), batch.column("label")], ["step", "label"])

    found = np.array(sorted(tuple(r) for r in train.mapInArrow(run, "step long, label double").groupBy("step")
                            .agg(F.count("*"), F.sum("label")).collect())).reshape(-1, 3)
    counts, good = found[:, 1], found[:, 2]
    prior = (good.sum() + 0.5) / (counts.sum() + 1)
    if not len(found):
        return Model(waves, np.zeros(WAVES + 1), np.zeros(1), np.array([prior]))
    return Model(waves, solve(total, penalty), found[:, 0] * 2 / STEPS - 0.5, rising_shares(counts, good))


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score) of every row of ``docs`` (doc_id, text): the probability that it is a good document.

    Null and empty texts are scored by their statistics, all zero; rows with the same id are scored each.  Without
    labels every score is near 0.5, with labels of one kind near that label.
    """
    rows = written(statistics(docs), "statistics")
    model = learn(rows, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(batch))], ["doc_id", "score"])

    return rows.mapInArrow(run, "doc_id long, score double")


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document: held_out rows had no part in the fit; predicted is 1 from a score of 0.3."""
    return (judge(*(spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels")))
            .select("doc_id", (fold_of() < 0).alias("held_out"), "score",
                    (F.col("score") >= THRESHOLD).cast("int").alias("predicted")))
