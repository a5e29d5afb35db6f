"""Mixing: documents sampled so that sources, languages and topics have stated shares of all tokens.

Tokens (words) are counted per combination of source, language and topic.
Iterative proportional fitting rakes these counts: the combinations are scaled
to the wanted shares of one column after another until all columns agree.  The
ratio of a combination's fitted to its present tokens is the probability with
which each of its documents is kept, decided by a hash of its id and text, so a
repeated run keeps the same documents.

A table has no topic column; topics are the nearest of ``TOPICS`` centres over
the kinds of words in a text.  They start from a sample of distinct texts and
settle over all documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from blotter.llm.store import documents, written
from blotter.llm.words import PUNCTUATION, find_words, pieces

TOPICS = 8
#: Distinct texts, in the order of their hashes, that topic centres start from, and rounds over all documents at most.
SAMPLE, ROUNDS = 2000, 10
SLOTS = 256
#: Profiles are stored as whole numbers up to this one, so their sums are the same in any order.
UNIT = 65535
#: Wanted shares are present shares to this power, scaled to one: large parts shrink, small ones grow.
EXPONENT = 0.7
#: Part of all tokens that the mix keeps.
KEPT = 0.75
MARGINS = ("source", "lang", "topic")


def word_profiles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each text, the square roots of its words' shares over ``SLOTS`` hashed kinds, and its number of words."""
    words = find_words(texts, PUNCTUATION, fold=True)
    sizes = np.diff(words.offsets)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    counts = np.bincount(rows * SLOTS + (words.hashes % np.uint64(SLOTS)).astype(np.int64),
                         minlength=len(sizes) * SLOTS).reshape(-1, SLOTS)
    return np.sqrt(counts / np.maximum(sizes, 1)[:, None]), sizes


def topic_centres(profiles: np.ndarray, topics: int = TOPICS) -> np.ndarray:
    """Centres of word profiles: equal parts along the direction of most variance, then means settle."""
    if len(profiles) < topics:
        return np.zeros((1, SLOTS))
    spread = profiles - profiles.mean(axis=0)
    along = spread @ np.linalg.eigh(spread.T @ spread)[1][:, -1]
    centres = np.array([profiles[part].mean(axis=0) for part in np.array_split(np.argsort(along), topics)])
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    for _ in range(10):
        own = (profiles @ centres.T).argmax(axis=1)
        for k in range(len(centres)):
            if (own == k).any():
                mean = profiles[own == k].mean(axis=0)
                centres[k] = mean / max(np.linalg.norm(mean), 1e-9)
    return centres


def _profiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        profiles, sizes = word_profiles(batch.column("text"))
        rows = np.flatnonzero(sizes)
        stored = np.rint(profiles[rows] * UNIT).astype("<u2")
        yield pa.RecordBatch.from_arrays([batch.column("copy").take(pa.array(rows)),
                                          pa.array([row.tobytes() for row in stored], pa.binary())], ["copy", "profile"])


def _read(profiles: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(profiles.to_pylist()), "<u2").reshape(-1, SLOTS)


def settled(profiles: DataFrame, centres: np.ndarray) -> np.ndarray:
    """The centres moved to the means of the profiles nearest to them, until they stay or ``ROUNDS`` are over."""
    for _ in range(ROUNDS):
        def sums(batches: Iterator[pa.RecordBatch], centres: np.ndarray = centres) -> Iterator[pa.RecordBatch]:
            total = np.zeros(centres.shape, np.int64)
            for batch in batches:
                own = _read(batch.column("profile"))
                nearest = (own @ centres.T).argmax(axis=1)
                for k in np.unique(nearest):
                    total[k] += own[nearest == k].sum(axis=0, dtype=np.int64)
            topic, slot = np.nonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(topic), pa.array(slot), pa.array(total[topic, slot])],
                                             ["topic", "slot", "total"])

        found = (profiles.select("profile").mapInArrow(sums, "topic long, slot long, total long")
                 .groupBy("topic", "slot").agg(F.sum("total").alias("total")).collect())
        moved = np.zeros(centres.shape)
        for r in found:
            moved[r["topic"], r["slot"]] = r["total"]
        norms = np.linalg.norm(moved, axis=1, keepdims=True)
        moved = np.where(norms > 0, moved / np.maximum(norms, 1), centres)
        if np.abs(moved - centres).max() < 1e-6:
            break
        centres = moved
    return centres


def find_topics(docs: DataFrame) -> np.ndarray:
    """Topic centres of a table, settled over all its documents."""
    texts = documents(docs, "text").select(F.xxhash64("text").alias("copy"), "text")
    profiles = written(texts.mapInArrow(_profiled, "copy long, profile binary"), "profiles")
    drawn = profiles.select("copy").distinct().orderBy("copy").limit(SAMPLE)
    sample = profiles.join(F.broadcast(drawn), "copy").dropDuplicates(["copy"]).collect()
    start = topic_centres(_read(pa.array([bytes(r["profile"]) for r in sorted(sample)], pa.binary())) / UNIT)
    return settled(profiles, start) if len(start) > 1 else start


def _topics(texts: pa.Array, centres: np.ndarray) -> tuple[list[str], np.ndarray]:
    profiles, sizes = word_profiles(texts)
    return [f"topic{k}" for k in (profiles @ centres.T).argmax(axis=1)], sizes


def _draw() -> Column:
    """A document's fixed random number below 1."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 11) / float(1 << 53)


def with_topics(docs: DataFrame, centres: np.ndarray) -> DataFrame:
    """(doc_id, source, lang, topic, n_tokens, draw) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            topics, sizes = _topics(batch.column("text"), centres)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k) for k in ("doc_id", "source", "lang")), pa.array(topics, pa.string()),
                 pa.array(sizes), batch.column("draw")],
                ["doc_id", "source", "lang", "topic", "n_tokens", "draw"])

    return documents(docs, "doc_id", "text", "source", "lang").select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", F.col("source").cast("string").alias("source"),
        F.col("lang").cast("string").alias("lang"), _draw().alias("draw")).mapInArrow(
        run, "doc_id long, source string, lang string, topic string, n_tokens long, draw double")


def rake(tokens: np.ndarray, margins: list[np.ndarray], targets: list[np.ndarray], part: float = KEPT,
         rounds: int = 300) -> np.ndarray:
    """How many tokens of each cell to keep: ``part`` of all, none beyond what the cell has.

    Cells with margins[m] == v hold targets[m][v] of the kept tokens, for every m and v, as far as they
    have enough; cells that lack tokens are kept whole.
    """
    total = part * tokens.sum()
    fitted = part * tokens
    for _ in range(rounds):
        before = fitted
        for own, wanted in zip(margins, targets):
            present = np.bincount(own, fitted, minlength=len(wanted))
            scale = np.divide(total * wanted, present, out=np.ones_like(wanted), where=present > 0)
            fitted = np.minimum(fitted * scale[own], tokens)
        if np.abs(fitted - before).max(initial=0) <= 1e-9 * total:
            break
    return fitted


Targets = Mapping[str, Mapping[str | None, float]]


def fit(tagged: DataFrame, targets: Targets | None = None) -> DataFrame:
    """(s, l, t, rate): the probability of keeping a document for each source, language and topic.

    Every value has a wanted share of its own, its present one drawn together by ``EXPONENT``, unless
    ``targets`` names the column.
    """
    cells = (tagged.groupBy(*MARGINS).agg(F.sum("n_tokens").cast("double").alias("n")).filter("n > 0")
             .orderBy(*MARGINS).toArrow())
    tokens, margins, wanted = cells["n"].to_numpy(), [], []
    for column in MARGINS:
        coded = pa.array(cells[column].to_pylist(), pa.string()).dictionary_encode("encode")
        own, given = coded.indices.to_numpy(), (targets or {}).get(column)
        if given:
            places = {value: k for k, value in enumerate(given)}
            own = np.array([places.get(v, len(given)) for v in coded.dictionary.to_pylist()], np.int64)[own]
            shares = np.array([*given.values(), max(0.0, 1 - sum(given.values()))])
        else:
            shares = np.bincount(own, tokens) ** EXPONENT
            shares = shares / max(shares.sum(), 1e-9)
        margins.append(own)
        wanted.append(shares)
    rates = rake(tokens, margins, wanted) / np.maximum(tokens, 1e-9)
    table = pa.table([*(cells[c].cast(pa.string()) for c in MARGINS), pa.array(rates, pa.float64())], ["s", "l", "t", "rate"])
    return written(tagged.sparkSession.createDataFrame(table, "s string, l string, t string, rate double"), "rates")


def _rated(tagged: DataFrame, rates: DataFrame, *columns: str) -> DataFrame:
    """``tagged`` with the rate of each row's source, language and topic, which ``columns`` name; at most one matches."""
    same = [F.col(c).cast("string").eqNullSafe(F.col(k)) for c, k in zip(columns, ("_s", "_l", "_t"))]
    return tagged.join(rates.toDF("_s", "_l", "_t", "_rate"), same[0] & same[1] & same[2], "left")


def mix(docs: DataFrame, targets: Targets | None = None) -> DataFrame:
    """(doc_id, source, lang, topic, n_tokens, probability, kept) of every row of ``docs``.

    ``targets`` gives wanted token shares by column (source, lang, topic) and value; values it leaves
    out share what it leaves of one.  Without it, shares are the present ones drawn together.  Parts
    that lack tokens for their share are kept whole, so no document is needed twice.  Null sources and
    languages count as a value; texts without words have no tokens to weigh and are kept; an empty
    table gives an empty result.
    """
    tagged = written(with_topics(docs, find_topics(docs)), "mix")
    rate = F.when(F.col("n_tokens") > 0, F.col("_rate")).otherwise(1.0)
    return (_rated(tagged, fit(tagged, targets), *MARGINS)
            .select("doc_id", *MARGINS, "n_tokens", rate.alias("probability"), (F.col("draw") < rate).alias("kept")))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its weight in the mix and whether it is drawn."""
    return mix(spark.read.parquet(f"{root}/documents.parquet"))


def sampled(docs: DataFrame, targets: Targets | None = None) -> DataFrame:
    """``docs``, with all their columns, without the documents that ``mix`` leaves out."""
    centres = find_topics(docs)
    rates = fit(written(with_topics(docs, centres), "mix"), targets)

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            topics, sizes = _topics(batch.column("text"), centres)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(topics, pa.string()), pa.array(sizes, pa.int64())],
                                             [*batch.schema.names, "_topic", "_tokens"])

    drawn = docs.select("*", _draw().alias("_draw"))
    kinds = StructType([*drawn.schema.fields, StructField("_topic", StringType()), StructField("_tokens", LongType())])
    return (_rated(drawn.mapInArrow(tag, kinds), rates, "source", "lang", "_topic")
            .filter((F.col("_tokens") == 0) | (F.col("_draw") < F.col("_rate"))).select(*docs.columns))
