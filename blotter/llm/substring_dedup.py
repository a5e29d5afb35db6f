"""Substring dedup: passages of 20 and more words that occurred earlier are found and cut.

Every document is parsed relative to all text before it (smaller ids, and its
own earlier words) as in relative Lempel-Ziv coding: a factor is a stretch of
words copied from one place in the reference.  Each run of ``WINDOW`` words is
looked up by itself, also where one factor ends and the next begins, so no
repeated run is missed.  Words that no lookup covers are literals and stay.

The reference index is spread over the cluster in blocks.  The smallest hash of
any five words inside a run decides its block, so neighbouring runs mostly go
together, as one row with a few bytes for each run.  Runs already repeated
within a task's batch are not sent: the first occurrence there stands for them,
which also keeps a passage that fills the corpus from meeting in one block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.store import documents
from blotter.llm.words import find_words, mixed, pieces

WINDOW, ANCHOR = 20, 5
#: Bytes of a run's hash that are sent; with the 8 bytes that choose the block they tell runs apart.
TAG = 6

FACTOR = ["doc_id", "start", "size", "ref_doc", "ref_start"]
INDEXED = "block long, doc_id long, start long, size int, ref_doc long, ref_start long, tags binary"


def _first_of(keys: np.ndarray) -> np.ndarray:
    """For every key, the index of its first occurrence."""
    order = np.argsort(keys, kind="stable")
    found = keys[order]
    new = np.append(True, found[1:] != found[:-1])[: len(keys)]
    out = np.empty(len(keys), np.int64)
    out[order] = order[np.flatnonzero(new)[np.cumsum(new) - 1]] if len(keys) else order
    return out


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, size=1 << 23):  # the larger, the fewer runs are sent
        batch = batch.sort_by("doc_id")
        ids, words = batch.column("doc_id").to_numpy(), find_words(batch.column("text"))
        tags, at = words.runs(WINDOW)
        if not len(at):
            continue
        grams, places = words.runs(ANCHOR)
        least = np.full(len(words.hashes), np.iinfo(np.uint64).max, np.uint64)
        least[places] = grams
        for step in (1, 2, 4, 8):  # the least of WINDOW - ANCHOR + 1 = 16 neighbours
            least = np.minimum(least[:-step], least[step:])
        block = least[at].view(np.int64)
        rows = np.searchsorted(words.offsets, at, "right") - 1
        docs, start = ids[rows], at - words.offsets[rows]
        first = _first_of(tags)
        known = (docs[first] != docs) | (start[first] != start)
        follows = (np.diff(at) == 1) & (known[1:] == known[:-1])
        follows &= np.where(known[1:], np.diff(first) == 1, block[1:] == block[:-1])
        begins = np.flatnonzero(np.append(True, ~follows))
        sizes = np.diff(np.append(begins, len(at)))
        told = known[begins]
        sent = np.where(told, 0, sizes)
        ends = np.append(0, np.cumsum(sent * TAG)).astype(np.int32)
        blob = tags[~known].view(np.uint8).reshape(-1, 8)[:, :TAG].tobytes()
        origin = first[begins]
        block = np.where(told, mixed((docs[begins] ^ start[begins]).view(np.uint64)).view(np.int64), block[begins])
        yield pa.RecordBatch.from_arrays(
            [pa.array(block), pa.array(docs[begins]), pa.array(start[begins]), pa.array(sizes.astype(np.int32)),
             pa.array(docs[origin], mask=~told), pa.array(start[origin], mask=~told),
             pa.Array.from_buffers(pa.binary(), len(begins), [None, pa.py_buffer(ends), pa.py_buffer(blob)])],
            ["block", *FACTOR, "tags"])


def _factors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Factors of all rows; those of a block follow one another, earlier text first, over batches too."""
    last, held = None, [np.zeros(0, kind) for kind in (np.uint64, np.int64, np.int64)]
    for batch in batches:
        told = batch.column("ref_doc").is_valid().to_numpy(zero_copy_only=False)
        if told.any():
            yield batch.filter(pa.array(told)).select(FACTOR)
        batch = batch.filter(pa.array(~told))
        if not batch.num_rows:
            continue
        block, docs, start, sizes = (batch.column(k).to_numpy() for k in ("block", "doc_id", "start", "size"))
        row = np.repeat(np.arange(len(sizes)), sizes)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        tags = np.zeros((len(row), 8), np.uint8)
        tags[:, :TAG] = np.frombuffer(b"".join(batch.column("tags").to_pylist()), np.uint8).reshape(-1, TAG)
        keys = mixed(mixed(tags.view(np.uint64).ravel()) ^ block[row].view(np.uint64))
        if block[0] != last:
            held = [x[:0] for x in held]
        before = len(held[0])
        keys, docs, start = (np.append(a, b) for a, b in zip(held, (keys, docs[row], start[row] + nth)))
        first = _first_of(keys)
        own = np.append(np.full(before, block[0]), block[row])
        last = block[-1]
        kept = np.flatnonzero((first == np.arange(len(first))) & (own == last))
        held = [keys[kept], docs[kept], start[kept]]
        again = np.flatnonzero((docs[first] != docs) | (start[first] != start))
        if len(again):
            ref_doc, ref_start = docs[first[again]], start[first[again]]
            follows = ((np.diff(again) == 1) & (np.diff(docs[again]) == 0) & (np.diff(start[again]) == 1)
                       & (np.diff(ref_doc) == 0) & (np.diff(ref_start) == 1))
            begins = np.flatnonzero(np.append(True, ~follows))
            size = np.diff(np.append(begins, len(again))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (docs[again][begins], start[again][begins], size, ref_doc[begins],
                                       ref_start[begins])], FACTOR)


def factors(docs: DataFrame) -> DataFrame:
    """(doc_id, start, size, ref_doc, ref_start): ``size`` runs of 20 words from word ``start`` on occurred earlier.

    The earlier words begin at word ``ref_start`` of ``ref_doc``.  Rows without an id or with fewer words
    take no part.
    """
    docs = documents(docs, "doc_id", "text").withColumn("doc_id", F.col("doc_id").cast("long"))
    return (docs.filter("doc_id is not null").mapInArrow(_runs, INDEXED).repartition("block")
            .sortWithinPartitions("block", "doc_id", "start")
            .mapInArrow(_factors, "doc_id long, start long, size int, ref_doc long, ref_start long"))


CUT = "doc_id long, n_words long, n_removed long, kept_sha256 string"


def _cut(batches: Iterator[pa.RecordBatch], texts: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        columns = (batch.column("doc_id"), batch.column("text").cast(pa.binary()), batch.column("spans"))
        for doc, text, spans in zip(*(column.to_pylist() for column in columns)):
            words = (text or b"").split()
            kept = words
            if spans:
                depth = np.zeros(len(words) + 1, np.int64)
                # Rows with the same id share their spans, which may lie behind the end of a shorter text.
                np.add.at(depth, [min(s["start"], len(words)) for s in spans], 1)
                np.add.at(depth, [min(s["start"] + s["size"] + WINDOW - 1, len(words)) for s in spans], -1)
                kept = list(compress(words, np.cumsum(depth)[:-1] == 0))
            joined = b" ".join(kept)
            rows.append((doc, len(words), len(words) - len(kept), hashlib.sha256(joined).hexdigest(),
                         *[joined.decode()] * texts))
        kinds = [pa.int64()] * 3 + [pa.string()] * 2
        names = ["doc_id", "n_words", "n_removed", "kept_sha256"] + ["kept_text"] * texts
        yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(zip(*rows), kinds)], names)


def without_repeats(docs: DataFrame, texts: bool = True) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_sha256) of every row of ``docs`` (doc_id, text), and kept_text on request.

    A word goes if it lies in 20 words that also start earlier: in a document with a smaller id, or
    earlier in its own.  Words are runs without ASCII white space; the kept ones are joined by one
    space.  Null and empty texts have none.  Rows that repeat an id and a text do not count as earlier
    than each other.
    """
    docs = documents(docs, "doc_id", "text").withColumn("doc_id", F.col("doc_id").cast("long"))
    spans = factors(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "size")).alias("spans"))
    # Spans grow with the documents, so they are merged with the texts at every size, never broadcast.
    return docs.join(spans.hint("merge"), "doc_id", "left").mapInArrow(
        lambda batches: _cut(batches, texts), CUT + ", kept_text string" * texts)


def deduplicated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with how many of its words are repeats, and a digest of what stays."""
    return without_repeats(spark.read.parquet(f"{root}/documents.parquet"), texts=False)
