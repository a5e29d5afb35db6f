"""Approximate nearest neighbours by largest inner product, from a permutation index.

A vector is represented by its ``PREFIX`` nearest pivots, in order.  The index is
an inverted file for each pivot: the place that the pivot has in every vector's
order.  A query reads the files of its own pivots only, which give the footrule
distance between its order and every other; the inner product is computed for
the part ``RERANKED`` of vectors that are nearest by it, and ``SPARE`` more: the
nearest are a larger part of a small block.

The index is cut into blocks of about ``BLOCK`` vectors, and the queries into
groups of about ``GROUP``; a task searches one block for one group.  Equal vectors
are indexed once, with the smallest ids that hold them: ties go to smaller ids, so
no larger one can enter a result.  Equal queries are searched once too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.store import documents, written

NEAREST, EVERY = 20, 20
PIVOTS, PREFIX = 256, 128
#: Part of a block whose inner products are computed for a query, and how many vectors on top.
RERANKED, SPARE = 0.15, 550
#: Vectors held by so many ids are always compared: missing one costs as many neighbours.
COMMON = 5
BLOCK, GROUP = 16_384, 4_096


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Usable vectors as the bytes of their doubles."""
    for batch in batches:
        ids, blobs = [], []
        for vec_id, vector in zip(batch.column("vec_id").to_pylist(), batch.column("embedding").to_pylist()):
            if vec_id is None or not vector or None in vector:
                continue
            values = np.array(vector, "<f8") + 0.0  # a negative zero becomes a plain one
            if np.isfinite(values).all() and values.any():
                ids.append(vec_id)
                blobs.append(values.tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(blobs, pa.binary())], ["vec_id", "vector"])


def _matrix(blobs: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(blobs), "<f8").reshape(len(blobs), -1)


def _ordered(pivots: np.ndarray):
    """A task that adds each vector's nearest pivots, nearest first."""
    prefix = min(PREFIX, len(pivots))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for begin in range(0, whole.num_rows, 1024):
                batch = whole.slice(begin, 1024)
                near = -(_matrix(batch.column("vector").to_pylist()) @ pivots.T)
                order = np.argsort(near, axis=1, kind="stable")[:, :prefix].astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(list(order), pa.list_(pa.int32()))], [*batch.schema.names, "pivots"])

    return run


HIT = "query binary, vec_id long, score double"


def _searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nearest found for each query of a group in a block of the index; their rows follow one another."""
    place, rows = None, []

    def found() -> Iterator[pa.RecordBatch]:
        stored, asked = ([r for r in rows if (r[1] is not None) == kind] for kind in (True, False))
        if not stored or not asked:
            return
        vectors, orders = _matrix([r[0] for r in stored]), np.array([r[2] for r in stored])
        size = orders.shape[1]
        files = np.full((PIVOTS, len(stored)), size, np.int16)  # absent pivots count as the place behind the last
        files[orders.T, np.arange(len(stored))] = np.arange(size, dtype=np.int16)[:, None]
        most = SPARE + int(RERANKED * len(stored))
        common = np.array([len(r[1]) >= COMMON for r in stored])
        hits = ([], [], [])
        for blob, _, own in asked:
            there = files[own]
            # For every pivot that only the other has, the distance is size - place; a constant is left out.
            distance = (np.abs(there - np.arange(size, dtype=np.int16)[:, None]) + there).sum(axis=0, dtype=np.int32)
            distance[common] = -1
            wanted = max(most, int(common.sum()))
            best = np.argpartition(distance, wanted)[:wanted] if len(distance) > wanted else np.arange(len(distance))
            scores = (vectors[best] * np.frombuffer(blob, "<f8")).sum(axis=1)
            least = _limit(scores)
            top = sorted((-s, i) for b, s in zip(best, scores) if s >= least for i in stored[b][1])
            for s, i in top[: NEAREST + 1]:
                for column, value in zip(hits, (blob, i, -s)):
                    column.append(value)
        yield pa.RecordBatch.from_arrays([pa.array(hits[0], pa.binary()), pa.array(hits[1], pa.int64()),
                                          pa.array(hits[2], pa.float64())], ["query", "vec_id", "score"])

    for batch in batches:
        columns = (batch.column(k).to_pylist() for k in ("block", "part", "vector", "ids", "pivots"))
        for block, part, vector, ids, order in zip(*columns):
            if (block, part) != place:
                yield from found()
                place, rows = (block, part), []
            rows.append((vector, ids, order))
    yield from found()


def _limit(scores: np.ndarray) -> float:
    """The score of the last vector that can be among the nearest."""
    return -np.inf if len(scores) <= NEAREST else np.partition(scores, -NEAREST - 1)[-NEAREST - 1]


def _numbers(count: int) -> Column:
    """A row for each number below ``count``."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))


def nearest(table: DataFrame, every: int = EVERY, block: int = BLOCK, group: int = GROUP) -> DataFrame:
    """(query_id, rank, vec_id, score): the 20 nearest found for every row whose vec_id is divisible by ``every``.

    A row is never its own neighbour; ties go to the smaller vec_id.  Vectors that are null, zero or
    hold null or non-finite components take no part; all others have one length.  A table without
    vectors gives an empty result.  ``block`` and ``group`` are about how many vectors and queries a task
    searches at once.
    """
    vectors = written(documents(table, "vec_id", "embedding").mapInArrow(_read, "vec_id long, vector binary"), "vectors")
    order = Window.partitionBy("vector").orderBy("vec_id")
    distinct = (vectors.withColumn("_n", F.row_number().over(order)).filter(F.col("_n") <= NEAREST + 1)
                .groupBy("vector").agg(F.array_sort(F.collect_set("vec_id")).alias("ids")))
    drawn = distinct.select("vector").orderBy(F.xxhash64("vector"), "vector").limit(PIVOTS).collect()
    pivots = _matrix([bytes(r["vector"]) for r in drawn]) if drawn else np.zeros((1, 1))
    index = written(distinct.mapInArrow(_ordered(pivots), "vector binary, ids array<long>, pivots array<int>"), "index")
    queries = vectors.filter(F.col("vec_id") % every == 0)
    asked = index.join(queries.select("vector").distinct(), "vector", "left_semi")
    blocks, groups = (max(1, -(-rows.count() // size)) for rows, size in ((index, block), (asked, group)))
    stored = index.select(F.pmod(F.xxhash64("vector"), F.lit(blocks)).alias("block"),
                          _numbers(groups).alias("part"),
                          "vector", "ids", "pivots")
    asked = asked.select(_numbers(blocks).alias("block"),
                         F.pmod(F.xxhash64("vector"), F.lit(groups)).alias("part"),
                         "vector", F.lit(None).cast("array<long>").alias("ids"), "pivots")
    hits = (stored.unionByName(asked).repartition("block", "part").sortWithinPartitions("block", "part")
            .mapInArrow(_searched, HIT))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    top = hits.withColumn("_n", F.row_number().over(best)).filter(F.col("_n") <= NEAREST + 1)
    lists = top.groupBy("query").agg(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("away"), "vec_id")))
                                     .alias("found"))
    others = F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("query_id")), 1, NEAREST)
    return (queries.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query")).join(lists, "query")
            .select("query_id", F.posexplode(others).alias("_at", "_hit"))
            .select("query_id", (F.col("_at") + 1).alias("rank"), F.col("_hit.vec_id").alias("vec_id"),
                    (-F.col("_hit.away")).alias("score")))


def vector_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The nearest neighbours of one in twenty vectors of the table, among all of them."""
    return nearest(spark.read.parquet(f"{root}/embeddings.parquet"))
