"""Toxicity: a linear-chain conditional random field marks toxic words, and documents are scored by them.

Only documents carry labels, so word labels are worked out first: words and
prefixes are telling if toxic documents hold them far more often than chance
allows.  Documents that none of these explains may add weaker ones.  Telling
words in toxic documents are the positive examples, all others the negative ones.

Learning takes ``SAMPLE`` documents of each label, of any length.  Their texts stay
in Spark, which counts words and prefixes in whole texts.  The driver gets
``EXCERPT`` words of each at most, from lines with telling words first, and trains
the field on them.  Scoring runs forward and backward over every line of every text,
many lines at a time; a document's score comes from the expected number of toxic
words in it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.store import documents, written
from blotter.llm.words import PUNCTUATION, Words, find_words, mixed, pieces

SAMPLE, EXCERPT = 1000, 600
THRESHOLD = 0.3
PREFIXES = (3, 4, 5, 6, 7, 8)
SLOTS = 1 << 20
#: Natural log of how unlikely a feature's spread over toxic and clean documents must be by chance.
SURPRISE = 14
#: Words of one line that a chain holds at most; longer lines are several chains.
CHAIN = 512
EPOCHS = 25
_MINIMA = mixed(np.arange(1, 4, dtype=np.uint64)) | np.uint64(1)


def _words(texts: pa.Array) -> Words:
    return find_words(pc.utf8_lower(texts.cast(pa.large_string())), PUNCTUATION, prefixes=PREFIXES)


def _slots(words: Words) -> list[np.ndarray]:
    """For each kind of feature, every word's slot in the weight table; 0 where a word is too short for a prefix."""
    last = np.uint64(SLOTS - 1)
    sizes = words.ends - words.starts
    out = [(mixed(words.hashes ^ np.uint64(77)) & last).astype(np.int32) | 1]
    for k in PREFIXES:
        out.append(np.where(sizes >= k, (words.prefixes[k] & last).astype(np.int32) | 1, 0))
    return out


def _chains(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each chain of words: a line, or ``CHAIN`` words of a longer one."""
    n = len(words.hashes)
    breaks = np.searchsorted(words.starts, np.flatnonzero(words.data == 10))
    cuts = np.unique(np.concatenate([[0], breaks, words.offsets]))
    cuts = cuts[cuts < n]
    sizes = np.diff(np.append(cuts, n))
    parts = -(-sizes // CHAIN)
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    starts = np.repeat(cuts, parts) + nth * CHAIN
    return starts, np.minimum(np.repeat(sizes, parts) - nth * CHAIN, CHAIN)


def _steps(starts: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """The t-th word of every chain that has one, for each t; longer chains come first."""
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[order], sizes[order]
    having = np.searchsorted(-sizes, -np.arange(1, (sizes[0] if len(sizes) else 0) + 1), "right")
    return [starts[:n] + t for t, n in enumerate(having)]


def marginals(scores: np.ndarray, moves: np.ndarray, steps: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each word is toxic, and the expected count of each move between labels.

    ``scores`` favour label 1 over 0; ``moves[a, b]`` is the score of label b after label a.
    """
    ratio = np.exp(np.clip(scores, -30, 30))
    t = np.exp(moves)
    ahead, behind = np.empty(len(scores)), np.full(len(scores), 0.5)  # share of label 1
    counts = np.zeros((2, 2))
    for k, at in enumerate(steps):
        if k == 0:
            one, zero = ratio[at], 1.0
        else:
            a = ahead[steps[k - 1][: len(at)]]
            one = ((1 - a) * t[0, 1] + a * t[1, 1]) * ratio[at]
            zero = (1 - a) * t[0, 0] + a * t[1, 0]
        ahead[at] = one / (one + zero)
    for k in range(len(steps) - 1, 0, -1):
        at = steps[k]
        before = steps[k - 1][: len(at)]
        b, r, a = behind[at], ratio[at], ahead[before]
        one = t[1, 0] * (1 - b) + t[1, 1] * r * b
        zero = t[0, 0] * (1 - b) + t[0, 1] * r * b
        behind[before] = one / (one + zero)
        joint = np.array([[(1 - a) * t[0, 0] * (1 - b), (1 - a) * t[0, 1] * r * b],
                          [a * t[1, 0] * (1 - b), a * t[1, 1] * r * b]])
        counts += (joint / joint.sum(axis=(0, 1))).sum(axis=2)
    one = ahead * behind
    return one / (one + (1 - ahead) * (1 - behind)), counts


@dataclass
class Model:
    """Weights of the field, and of the logistic curve over a document's expected toxic words."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(SLOTS, np.float32))
    bias: float = -8.0
    moves: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    curve: np.ndarray = field(default_factory=lambda: np.array([-8.0, 0.0, 0.0]))

    def words(self, slots: list[np.ndarray]) -> np.ndarray:
        return self.bias + sum(self.weights[s] for s in slots).astype(float)

    def documents(self, likely: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_summary(likely, offsets) @ self.curve, -30, 30)))


def _summary(likely: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(likely)])[offsets]
    expected, sizes = np.maximum(np.diff(sums), 0), np.diff(offsets)
    return np.column_stack([np.ones(len(sizes)), np.log(expected + 0.01), np.log1p(sizes) / 10])


def telling_slots(bad: np.ndarray, clean: np.ndarray, share: float, pairs: np.ndarray) -> np.ndarray:
    """Which features tell of toxic documents, from the number of toxic and clean ones that hold each.

    ``share`` is the number of clean documents for each toxic one.  ``pairs`` are (document, feature) of the toxic
    ones: documents that no telling feature explains add the feature that explains most of them, time and again.
    """
    both = np.maximum(bad + clean, 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        surprise = (np.where(bad > 0, bad * np.log(bad / both * (1 + share)), 0)
                    + np.where(clean > 0, clean * np.log(clean / both * (1 + share) / share), 0))
    telling = (surprise >= SURPRISE) & (bad * share >= 8 * clean)
    left = pairs[~np.isin(pairs[:, 0], pairs[telling[pairs[:, 1]], 0])]
    while len(left):
        found = np.bincount(left[:, 1], minlength=len(bad))
        worth = np.where(found * share >= 8 * (clean + 0.5), found - 2.0 * clean / share, 0)
        best = int(worth.argmax())
        if worth[best] < 6:
            break
        telling[best] = True
        left = left[~np.isin(left[:, 0], left[left[:, 1] == best, 0])]
    return telling


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Three least hashes of the five-word runs of each text, or of its words if it has fewer."""
    for batch in pieces(batches):
        words = find_words(batch.column("text"), fold=True)
        runs, at = words.runs(5)
        cuts, least = np.searchsorted(at, words.offsets), []
        for row in range(batch.num_rows):
            own = runs[cuts[row] : cuts[row + 1]]
            own = own if len(own) else words.hashes[words.offsets[row] : words.offsets[row + 1]]
            least.append([int((own * m).min().view(np.int64)) for m in _MINIMA] if len(own) else [])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(least, pa.list_(pa.int64()))], ["doc_id", "least"])


def apart(rows: list[tuple]) -> list[int]:
    """Ids of (id, fingerprint) rows without those that share a hash with an earlier one: most near-copies.

    Copies of a passage would make it look like a telling one.  Texts without words have no fingerprint and go too.
    """
    seen, kept = set(), []
    for doc, least in sorted(rows):
        own = set(enumerate(least))
        if own and not own & seen:
            kept.append(doc)
        seen |= own
    return kept


def _own_slots(words: Words) -> np.ndarray:
    """(row, slot) of every feature that a row has, once each."""
    rows = np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.offsets))
    pairs = np.unique(np.concatenate([np.unique(rows * SLOTS + s) for s in _slots(words)]))
    pairs = pairs[pairs % SLOTS > 0]
    return np.column_stack([pairs // SLOTS, pairs % SLOTS])


def _count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, SLOTS), np.int32)
    for batch in pieces(batches):
        own = _own_slots(_words(batch.column("text")))
        toxic = batch.column("toxic").to_numpy()[own[:, 0]]
        for label in (0, 1):
            counts[label] += np.bincount(own[toxic == label, 1], minlength=SLOTS).astype(np.int32)
    used = np.flatnonzero(counts.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(c[used].astype(np.int64)) for c in counts)],
                                     ["slot", "clean", "bad"])


def find_telling(texts: DataFrame) -> np.ndarray:
    """The telling features of labelled texts (doc_id, text, toxic), as marks over all slots.

    Only features of four toxic documents or more reach the driver, and which of the toxic documents hold them.
    """
    sizes = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    share = sizes.get(0, 0) / max(1, sizes.get(1, 0))
    counts = (texts.mapInArrow(_count_slots, "slot long, clean long, bad long")
              .groupBy("slot").agg(F.sum("clean").alias("clean"), F.sum("bad").alias("bad"))
              .filter((F.col("bad") >= 4) & (F.col("bad") * share >= 8 * F.col("clean"))).collect())
    found = np.array(sorted(tuple(r) for r in counts), np.int64).reshape(-1, 3)
    slots = found[:, 0]

    def hold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            own = _own_slots(_words(batch.column("text")))
            own = own[np.isin(own[:, 1], slots)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(own[:, 0])),
                                              pa.array(np.searchsorted(slots, own[:, 1]))], ["doc_id", "feature"])

    pairs = texts.filter("toxic = 1").mapInArrow(hold, "doc_id long, feature long").toArrow()
    pairs = np.column_stack([pairs.column(k).to_numpy() for k in range(2)]).astype(np.int64)
    telling = np.zeros(SLOTS, bool)
    telling[slots[telling_slots(found[:, 2], found[:, 1], share, pairs)]] = True
    return telling


def excerpts(texts: DataFrame, telling: np.ndarray) -> list[tuple[str, int]]:
    """(excerpt, toxic): lines of each text up to ``EXCERPT`` words, those of telling words first, then spread ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            words = _words(batch.column("text"))
            marks = np.append(0, np.cumsum(np.logical_or.reduce([telling[s] for s in _slots(words)])))
            starts, sizes = _chains(words)
            rows = np.searchsorted(words.offsets, starts, "right") - 1
            spread = mixed(starts.astype(np.uint64))
            order = np.lexsort((spread, marks[starts + sizes] == marks[starts], rows))
            before = np.cumsum(sizes[order]) - sizes[order]
            own = before - words.offsets[rows[order]]
            taken = np.sort(order[own < EXCERPT])
            room = np.minimum(sizes[taken], EXCERPT)
            data = words.data.tobytes()
            lines = [[] for _ in range(batch.num_rows)]
            for row, start, size in zip(rows[taken], starts[taken], room):
                lines[row].append(data[words.starts[start] : words.ends[start + size - 1]])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([b"\n".join(own) for own in lines], pa.binary())
                                              .cast(pa.string()), batch.column("toxic")], ["doc_id", "text", "toxic"])

    return [tuple(r[1:]) for r in sorted(texts.mapInArrow(run, "doc_id long, text string, toxic long").collect())]


def train(texts: list[str], toxic: np.ndarray, telling: np.ndarray) -> Model:
    """The field's weights, from texts whose telling words are toxic ones if the text is."""
    model = Model()
    words = _words(pa.array(texts, pa.large_string()))
    slots, (starts, sizes) = _slots(words), _chains(words)
    words.prefixes.clear()
    rows = np.repeat(toxic, np.diff(words.offsets))
    steps, truth = _steps(starts, sizes), (np.logical_or.reduce([telling[s] for s in slots]) & rows).astype(float)
    target = np.zeros((2, 2))
    for k in range(1, len(steps)):
        a, b = truth[steps[k - 1][: len(steps[k])]], truth[steps[k]]
        target += [[((1 - a) * (1 - b)).sum(), ((1 - a) * b).sum()], [(a * (1 - b)).sum(), (a * b).sum()]]
    n, counts = len(truth), np.zeros(SLOTS)
    model.bias = float(np.log((truth.sum() + 1) / (n + 1)))
    weights = np.zeros(SLOTS)
    for s in slots:
        counts += np.bincount(s, minlength=SLOTS)
    for _ in range(EPOCHS):  # each slot's step is scaled by how often its feature occurs
        model.weights = weights.astype(np.float32)
        likely, moved = marginals(model.words(slots), model.moves, steps)
        gap = truth - likely
        slope = sum(np.bincount(s, gap, minlength=SLOTS) for s in slots) - 0.05 * weights
        weights += 4 * slope / (counts + 4) * (counts > 0)
        weights[0] = 0
        model.moves = np.clip(model.moves + 0.5 * (target - moved) / (target.sum(axis=1, keepdims=True) + 10), -5, 5)
    model.weights = weights.astype(np.float32)
    return model


def fit_curve(x: np.ndarray, toxic: np.ndarray, share: float) -> np.ndarray:
    """The logistic curve over summaries of whole documents; ``share`` is the part that is toxic outside the sample."""
    y = toxic.astype(float)
    weight = np.where(toxic, share / y.mean(), (1 - share) / (1 - y.mean()))
    curve = np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        slope = x.T @ (weight * (y - p)) - 0.01 * curve
        bend = (x * (weight * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(3)
        curve += np.clip(np.linalg.solve(bend, slope), -4, 4)
    return curve


def in_training(doc_id: str = "doc_id") -> F.Column:
    """Whether labels may be learnt from a row: the checksum of its id puts three rows in four there."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 != 2


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Learn from at most ``sample`` documents of each label, taken in the order of a hash of their ids."""
    known = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("long").alias("toxic"))
             .filter("doc_id is not null and toxic in (0, 1)").filter(in_training()))
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    model = Model()
    if len(sizes) < 2:
        model.curve[0] = 8.0 if 1 in sizes else -8.0
        return model
    drawn = [known.filter(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
             for value in (0, 1)]
    texts = written(documents(docs, "doc_id", "text").join(F.broadcast(drawn[0].unionByName(drawn[1])), "doc_id")
                    .select(F.col("doc_id").cast("long").alias("doc_id"), "text", "toxic").dropDuplicates(["doc_id"]), "labelled")
    kept = apart([tuple(r) for r in texts.select("doc_id", "text")
                  .mapInArrow(_fingerprints, "doc_id long, least array<long>").collect()])
    texts = texts.filter(F.col("doc_id").isin(kept))
    lines = excerpts(texts, telling := find_telling(texts))
    toxic = np.array([label for _, label in lines], bool)
    if not toxic.any() or toxic.all():
        return model
    model = train([text for text, _ in lines], toxic, telling)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            words = _words(batch.column("text"))
            likely, _ = marginals(model.words(_slots(words)), model.moves, _steps(*_chains(words)))
            found = _summary(likely, words.offsets)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("toxic"), *(pa.array(c.copy()) for c in found.T)],
                                             ["doc_id", "toxic", "one", "expected", "size"])

    rows = np.array(sorted(tuple(r) for r in texts.mapInArrow(
        summarise, "doc_id long, toxic long, one double, expected double, size double").collect()))
    model.curve = fit_curve(rows[:, 2:], rows[:, 1] > 0, sizes[1] / sum(sizes.values()))
    return model


SCORED = "doc_id long, score double, spans array<struct<start: long, end: long>>"


def score(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score, spans) of every row; spans are the toxic words in code points, end exclusive.

    Null and empty texts get the score of a text without toxic words.  Repeated rows are scored each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            words = _words(batch.column("text"))
            likely, _ = marginals(model.words(_slots(words)), model.moves, _steps(*_chains(words)))
            spans: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            toxic = np.flatnonzero(likely >= 0.5)
            rows = np.searchsorted(words.offsets, toxic, "right") - 1
            for row in np.unique(rows):
                low = words.bounds[row]
                place = np.cumsum(np.append(0, (words.data[low : words.bounds[row + 1]] & 0xC0) != 0x80))
                own = toxic[rows == row]
                spans[row] = [{"start": int(place[words.starts[w] - low]), "end": int(place[words.ends[w] - low])}
                              for w in own]
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(model.documents(likely, words.offsets)), pa.array(spans, kind)],
                ["doc_id", "score", "spans"])

    return documents(docs, "doc_id", "text").withColumn("doc_id", F.col("doc_id").cast("long")).mapInArrow(run, SCORED)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document: held_out rows had no part in training; predicted is 1 from a score of 0.3."""
    docs, labels = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels"))
    return (score(docs, learn(docs, labels))
            .select("doc_id", (~in_training()).alias("held_out"), "score",
                    (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "spans"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs``, with all their columns, without those that score as toxic; null and empty texts stay."""
    model = learn(docs, labels)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            words = _words(batch.column("text"))
            likely, _ = marginals(model.words(_slots(words)), model.moves, _steps(*_chains(words)))
            yield batch.filter(pa.array(model.documents(likely, words.offsets) < THRESHOLD))

    return docs.mapInArrow(keep, docs.schema)
