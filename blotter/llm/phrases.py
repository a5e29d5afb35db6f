"""Phrase mining: word pairs and triples of each language that occur together more than their parts suggest.

Counts come from suffix trees over words, cut off at a depth of three words and
built in groups that fit into a task's memory.  First the suffixes below each
two-word prefix are counted, in a fixed number of hash slots.  Slots are then put
together into groups of at most ``BUDGET`` suffixes; a slot above it is dealt
over several groups by its third word.  Every task sorts the suffixes of its
texts, so that equal ones travel once, and a group merges them into its subtree:
sorted suffixes, whose totals are the leaves, and whose shared beginnings are the
inner nodes.  No group needs another one, and none grows with the corpus.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.store import documents, written
from blotter.llm.words import find_words, mixed, pieces

#: Suffixes of one group; about 100 bytes of memory each while its tree is built.
BUDGET = 1 << 19
#: Hash slots in which two-word prefixes are counted; their counts are all that reaches the driver.
SLOTS = 1 << 17
#: Bytes of text sorted together before suffixes leave a task.
CHUNK = 1 << 22
LEAST, TOP, INSIDE_PERCENT = 10, 2000, 50
#: Parts in which each language is ranked before its best phrases meet in one task.
RANKED_IN = 64

_BREAKS = np.array([chr(b) in ".,;:!?\n\x0b\x0c\r" for b in range(256)])
_SEPARATORS = _BREAKS | np.array([chr(b) in " \t" for b in range(256)])
_PAIR = np.uint64(0x9E3779B97F4A7C15)
_END = np.uint64(0)


def _word_keys(batch: pa.RecordBatch) -> tuple:
    """Words of the texts, and a key of each that differs between languages."""
    words = find_words(batch.column("text"), _SEPARATORS, fold=True)
    langs = batch.column("lang").dictionary_encode()
    salts = np.array([int.from_bytes(hashlib.blake2b(value.encode(), digest_size=8).digest(), "little")
                      for value in langs.dictionary.to_pylist()], np.uint64)
    rows = np.repeat(salts[langs.indices.to_numpy()], np.diff(words.offsets))
    return words, np.maximum(mixed(words.hashes ^ rows), np.uint64(1))


def _suffixes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first three words of each suffix of a piece that has two or more; ``_END`` stands for a missing third."""
    words, keys = _word_keys(batch)
    piece = np.cumsum(_BREAKS[words.data], dtype=np.int32)[words.starts]
    joined = np.zeros(len(keys) + 1, bool)  # with the next word
    joined[: max(len(keys) - 1, 0)] = piece[1:] == piece[:-1]
    joined[words.offsets[1:] - 1] = False
    at = np.flatnonzero(joined)
    padded = np.append(keys, [_END, _END])
    return keys[at], padded[at + 1], np.where(joined[at + 1], padded[at + 2], _END)


def _slots(first: np.ndarray, second: np.ndarray, slots: int) -> np.ndarray:
    return (mixed(first * _PAIR + second) & np.uint64(slots - 1)).astype(np.int64)


def _sorted_totals(keys: list[np.ndarray], counts: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct rows of ``keys`` in order, and the sum of ``counts`` of each."""
    order = np.lexsort(keys[::-1])
    keys = [key[order] for key in keys]
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    cuts = np.flatnonzero(new)
    return [key[cuts] for key in keys], np.add.reduceat(counts[order], cuts) if len(cuts) else counts


def word_counts(docs: DataFrame) -> DataFrame:
    """(key, lang, word, n): how often each word occurs in each language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, size=CHUNK):
            words, keys = _word_keys(batch)
            found, at, counts = np.unique(keys, return_index=True, return_counts=True)
            text = words.data.tobytes().lower()  # of bytes, so only A-Z change
            rows = np.searchsorted(words.offsets, at, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.view(np.int64)), batch.column("lang").take(pa.array(rows)),
                 pa.array([text[a:b] for a, b in zip(words.starts[at], words.ends[at])], pa.binary()).cast(pa.string()),
                 pa.array(counts)], ["key", "lang", "word", "n"])

    return (docs.mapInArrow(run, "key long, lang string, word string, n long")
            .groupBy("key", "lang", "word").agg(F.sum("n").alias("n")))


def _groups(docs: DataFrame, budget: int, slots: int) -> tuple[np.ndarray, np.ndarray]:
    """For each slot of two-word prefixes its first group, and over how many groups it is dealt."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = np.zeros(slots, np.int64)
        for batch in pieces(batches, size=CHUNK):
            first, second, _ = _suffixes(batch)
            sizes += np.bincount(_slots(first, second, slots), minlength=slots)
        found = np.flatnonzero(sizes)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(sizes[found])], ["slot", "n"])

    sizes = np.zeros(slots, np.int64)
    for row in docs.mapInArrow(run, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).collect():
        sizes[row["slot"]] = row["n"]
    parts = np.maximum(-(-sizes // budget), 1)
    starts, group, filled = np.zeros(slots, np.int64), 0, 0
    for slot in range(slots):
        if parts[slot] > 1 or filled + sizes[slot] > budget:
            group, filled = group + (filled > 0), 0
        starts[slot] = group
        if parts[slot] > 1:
            group += int(parts[slot])
        else:
            filled += int(sizes[slot])
    return starts, parts


_PACKED = ("first", "second", "third", "n")


def phrase_counts(docs: DataFrame, least: int = LEAST, budget: int = BUDGET, slots: int = SLOTS) -> DataFrame:
    """(first, second, third, n): word keys of every pair and triple found ``least`` times; third is 0 in pairs."""
    starts, parts = _groups(docs, budget, slots)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, size=CHUNK):
            keys = list(_suffixes(batch))
            (first, second, third), counts = _sorted_totals(keys, np.ones(len(keys[0]), np.int64))
            slot = _slots(first, second, slots)
            split = parts[slot] > 1
            group = starts[slot] + np.where(split, (mixed(third) % parts[slot].astype(np.uint64)).astype(np.int64), 0)
            order = np.argsort(group, kind="stable")
            columns = [c[order] for c in (first, second, third, counts.astype(np.uint32))]
            group, split = group[order], split[order]
            cuts = np.flatnonzero(np.append(True, group[1:] != group[:-1])) if len(group) else np.zeros(0, int)
            ends = np.append(cuts[1:], len(group))
            yield pa.RecordBatch.from_arrays(
                [pa.array(group[cuts]), pa.array(split[cuts]),
                 *(pa.array([c[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary()) for c in columns)],
                ["part", "split", *_PACKED])

    def subtree(key: tuple, table: pa.Table) -> pa.Table:
        columns = [np.concatenate([np.frombuffer(v.as_buffer(), np.uint64 if name != "n" else np.uint32)
                                   for v in table.column(name)]) for name in _PACKED]
        leaves, totals = _sorted_totals(columns[:3], columns[3].astype(np.int64))
        pairs, sums = _sorted_totals(leaves[:2], totals)
        full = (totals >= least) & (leaves[2] != _END)
        wanted = sums >= (1 if key[1].as_py() else least)  # a split pair has a share of its count in each group
        out = [np.concatenate([leaf[full], pair[wanted]])
               for leaf, pair in zip(leaves, [*pairs, np.full(len(sums), _END)])]
        return pa.table([*(pa.array(c.view(np.int64)) for c in out),
                         pa.array(np.concatenate([totals[full], sums[wanted]]))], list(_PACKED))

    packed = docs.mapInArrow(deal, "part long, split boolean, " + ", ".join(f"{name} binary" for name in _PACKED))
    return (packed.groupBy("part", "split").applyInArrow(subtree, ", ".join(f"{name} long" for name in _PACKED))
            .groupBy("first", "second", "third").agg(F.sum("n").alias("n")).filter(F.col("n") >= least))


def collocations(docs: DataFrame, least: int = LEAST, top: int = TOP, budget: int = BUDGET,
                 slots: int = SLOTS) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    ``docs`` has text and lang.  A-Z count as a-z, phrases lie between punctuation marks, and ``a`` is how often
    one occurs.  It is cut into two parts, found ``l`` and ``r`` times, where ``1000000 * a * a / (l * r)`` is
    lowest; that is its score.  Phrases that mostly occur inside a longer one are left out.  ``n`` counts the
    language's words.  Null texts have no words, and rows without a language form the language ``und``.
    """
    docs = documents(docs, "text", "lang").withColumn("lang", F.coalesce("lang", F.lit("und")))
    words = written(word_counts(docs), "words")
    counts = written(phrase_counts(docs, least, budget, slots), "phrases")
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    frequent = words.filter(F.col("n") >= least)
    pairs, triples = counts.filter("third = 0"), counts.filter("third <> 0")

    def word(at: str) -> DataFrame:
        lang = [F.col("lang")] if at == "first" else []
        return frequent.select(F.col("key").alias(at), F.col("word").alias(f"{at}_word"), F.col("n").alias(f"{at}_n"), *lang)

    def part(first: str, second: str, name: str) -> DataFrame:
        return pairs.select(F.col("first").alias(first), F.col("second").alias(second), F.col("n").alias(name))

    holders = (triples.select("first", "second", "n")
               .unionByName(triples.select(F.col("second").alias("first"), F.col("third").alias("second"), "n"))
               .groupBy("first", "second").agg(F.max("n").alias("longer")))
    pairs_left = (pairs.join(holders, ["first", "second"], "left")
                  .filter(F.expr(f"longer is null or 100 * longer < {INSIDE_PERCENT} * n"))
                  .join(word("first"), "first").join(word("second"), "second")
                  .select("lang", F.concat_ws(" ", "first_word", "second_word").alias("phrase"), F.col("n").alias("a"),
                          F.col("first_n").alias("l"), F.col("second_n").alias("r"),
                          F.lit(None).cast("long").alias("l2"), F.lit(None).cast("long").alias("r2")))
    triples_left = (triples.join(part("first", "second", "head"), ["first", "second"])
                    .join(part("second", "third", "tail"), ["second", "third"])
                    .join(word("first"), "first").join(word("second"), "second").join(word("third"), "third")
                    .select("lang", F.concat_ws(" ", "first_word", "second_word", "third_word").alias("phrase"),
                            F.col("n").alias("a"), F.col("first_n").alias("l"), F.col("tail").alias("r"),
                            F.col("head").alias("l2"), F.col("third_n").alias("r2")))

    def score(left: str, right: str) -> F.Column:
        whole = "decimal(19, 0)"
        return F.expr(f"(1000000 * (cast(a as {whole}) * a)) div (cast({left} as {whole}) * {right})")

    later = F.col("later") < F.col("score")
    scored = (pairs_left.unionByName(triples_left).withColumns({"score": score("l", "r"), "later": score("l2", "r2")})
              .select("lang", "phrase", "a", F.when(later, F.col("l2")).otherwise(F.col("l")).alias("l"),
                      F.when(later, F.col("r2")).otherwise(F.col("r")).alias("r"),
                      F.least("score", "later").alias("score"))
              .withColumn("part", F.pmod(F.hash("phrase"), F.lit(RANKED_IN))))
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    for keys in (["lang", "part"], ["lang"]):
        scored = (scored.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*best)))
                  .filter(F.col("rank") <= top))
    return scored.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l",
                                             "r", "n", "score")


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The strongest phrases of each language in the documents."""
    return collocations(spark.read.parquet(f"{root}/documents.parquet"))
