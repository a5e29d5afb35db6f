"""N-gram Jaccard join: groups of documents whose word-shingle sets overlap by 75 % or more.

Documents with the same set are one node of the link graph, so exact copies
cost nothing further.  The other nodes are dealt into blocks: a node's set is
summed up by ``BANDS`` keys, each the hash of three independent minima over
the set, and the smallest id holding a key names the block of everyone holding
it.  Two sets at the threshold share no key with a probability below 1e-9.

Inside a block a signature tree finds the links.  A leaf is a document's bitmap
of hashed shingles; a node above holds its children's bitmaps OR-combined and
AND-combined and their range of sizes.  Two nodes are walked together and
dropped once their largest possible overlap is too small, or once everything
below them is linked already.  What remains is compared shingle by shingle, so
a link is exact.  A block returns a spanning set of links, never all pairs.

A block too large for one task is cut into cells, each holding the block's
first document as well.  Documents that a cell could not link to it are then
compared with every other cell.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.store import documents, written
from blotter.llm.words import Words, find_words, mixed, pieces
from blotter.operators.graph import connected_components

SHINGLE = 5
BANDS, ROWS = 40, 3
#: Shingles that one cell holds at most (8 bytes each), its largest document apart.
CELL_SHINGLES = 2_000_000
FANOUT = 8

_SEEDS = mixed(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)
_BAND = mixed(np.arange(1000, 1000 + BANDS, dtype=np.uint64))


def shingle_sets(words: Words) -> Iterator[np.ndarray]:
    """Each row's distinct shingle hashes, sorted; fewer words than a shingle count as one whole."""
    hashes, at = words.runs(SHINGLE)
    cuts = np.searchsorted(at, words.offsets)
    for row in range(len(words.offsets) - 1):
        low, high = cuts[row], cuts[row + 1]
        if high > low:
            found = np.sort(hashes[low:high])
            yield found[np.r_[True, found[1:] != found[:-1]]]
        else:
            few = words.hashes[words.offsets[row] : words.offsets[row + 1]]
            whole = np.uint64(len(few))
            for value in few:
                whole = mixed(np.array([whole ^ value]))[0]
            yield np.array([whole] if len(few) else [], np.uint64)


def _keys(shingles: np.ndarray) -> np.ndarray:
    least = np.full(len(_SEEDS), np.iinfo(np.uint64).max, np.uint64)
    for begin in range(0, len(shingles), 2048):
        np.minimum(least, (shingles[begin : begin + 2048, None] * _SEEDS).min(axis=0), out=least)
    bands = least.reshape(BANDS, ROWS)
    out = _BAND.copy()
    for k in range(ROWS):
        out = mixed(out ^ bands[:, k])
    return out.view(np.int64)


SKETCH = "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>"


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        sizes, sums, keys = [], [], []
        for shingles in shingle_sets(find_words(batch.column("text"), fold=True)):
            sizes.append(len(shingles))
            sums.append((mixed(shingles).sum(dtype=np.uint64), mixed(~shingles).sum(dtype=np.uint64)))
            keys.append(_keys(shingles) if len(shingles) else shingles.view(np.int64))
        sums = np.array(sums, np.uint64).view(np.int64)
        ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.array(sizes, np.int64)), pa.array(sums[:, 0].copy()),
             pa.array(sums[:, 1].copy()), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(keys)))],
            ["doc_id", "n_shingles", "set_a", "set_b", "keys"])


MEMBER = "block long, cell int, doc_id long, shingles binary"


def _with_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of (doc_id, text, places) as one row for each place, with the document's shingles."""
    for batch in pieces(batches, size=1 << 21):
        ids, places = batch.column("doc_id").to_pylist(), batch.column("places").to_pylist()
        rows = {"block": [], "cell": [], "doc_id": [], "shingles": []}
        held = 0
        for doc, at, shingles in zip(ids, places, shingle_sets(find_words(batch.column("text"), fold=True))):
            blob = shingles.tobytes()
            for place in at:
                for name, value in zip(rows, (place["block"], place["cell"], doc, blob)):
                    rows[name].append(value)
                held += len(blob)
                if held > 1 << 24:
                    yield _member_batch(rows)
                    rows, held = {name: [] for name in rows}, 0
        yield _member_batch(rows)


def _member_batch(rows: dict[str, list]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int32(), pa.int64(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(rows.values(), kinds)], list(rows))


class SignatureTree:
    """Finds a spanning set of the links between shingle sets (sorted, distinct, not empty)."""

    def __init__(self, sets: list[np.ndarray]):
        self.order = sorted(range(len(sets)), key=lambda i: int(sets[i][0]))  # alike sets often share their least shingle
        self.sets = [sets[i] for i in self.order]
        self.sizes = np.array([len(s) for s in self.sets])
        self.parent = list(range(len(sets)))
        self.links: list[tuple[int, int]] = []
        width = 1 << int(np.clip(np.ceil(np.log2(4 * np.median(self.sizes))), 8, 13))
        bits = np.zeros((len(sets), width // 8), np.uint8)
        for i, s in enumerate(self.sets):
            at = (s >> np.uint64(20)).astype(np.int64) & (width - 1)
            np.bitwise_or.at(bits[i], at >> 3, (1 << (at & 7)).astype(np.uint8))
        bits = bits.view(np.uint64)
        #: For each level, from the leaves up: bits of any member, bits of all members, least and largest size.
        self.levels = [(bits, bits, self.sizes, self.sizes)]
        while len(self.levels[-1][0]) > 1:
            some, every, low, high = self.levels[-1]
            at = np.arange(0, len(some), FANOUT)
            self.levels.append((np.bitwise_or.reduceat(some, at), np.bitwise_and.reduceat(every, at),
                                np.minimum.reduceat(low, at), np.maximum.reduceat(high, at)))

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def link(self, i: int, j: int) -> None:
        a, b = self.root(i), self.root(j)
        if a != b:
            self.parent[max(a, b)] = min(a, b)
            self.links.append((self.order[i], self.order[j]))

    def compare(self, i: int, others: np.ndarray) -> None:
        """Link i with each of the others that is alike, shingle by shingle."""
        mine = self.sets[i]
        for begin in range(0, len(others), 1024):
            part = others[begin : begin + 1024]
            flat = np.concatenate([self.sets[j] for j in part])
            found = mine[np.minimum(np.searchsorted(mine, flat), len(mine) - 1)] == flat
            sizes = self.sizes[part]
            shared = np.add.reduceat(found.astype(np.int64), np.cumsum(sizes) - sizes)
            for j in part[100 * shared >= 75 * (len(mine) + sizes - shared)]:
                self.link(i, int(j))

    def joined(self, level: int, a: int, b: int) -> bool:
        """Whether everything below both nodes is linked already."""
        step = FANOUT ** level
        first = self.root(a * step)
        return all(self.root(i) == first for node in (a, b)
                   for i in range(node * step, min((node + 1) * step, len(self.sets))))

    def possible(self, level: int, a: int, b: np.ndarray) -> np.ndarray:
        """Which nodes b may hold a set that overlaps enough with one below a."""
        some, every, low, high = self.levels[level]
        lacks_a = np.bitwise_count(every[a] & ~some[b]).sum(axis=1, dtype=np.int64)  # in all of a, in none of b
        lacks_b = np.bitwise_count(every[b] & ~some[a]).sum(axis=1, dtype=np.int64)
        # 7 |A and B| >= 3 (|A| + |B|) is the same as a similarity of 0.75
        return (4 * high[a] - 3 * low[b] >= 7 * lacks_a) & (4 * high[b] - 3 * low[a] >= 7 * lacks_b)

    def find(self, pivot: int | None = None) -> list[tuple[int, int]]:
        """Links that join everything that is alike, directly or over others; pivot: compared with all at first."""
        if pivot is not None:
            at = self.order.index(pivot)
            self.compare(at, np.array([i for i in range(len(self.sets)) if i != at], np.int64))
        stack = [(len(self.levels) - 1, 0, 0)]
        while stack:
            level, a, b = stack.pop()
            if self.joined(level, a, b):
                continue
            if level == 0:
                self.compare(a, np.array([b]))
                continue
            count = len(self.levels[level - 1][0])
            left, right = (np.arange(x * FANOUT, min((x + 1) * FANOUT, count)) for x in (a, b))
            for i in left:
                near = right[right >= i] if a == b else right
                near = near[self.possible(level - 1, i, near)]
                stack += [(level - 1, int(i), int(j)) for j in near if level > 1 or i != j]
        return self.links


LINK = "src long, dst long"


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links inside each cell; the rows of a cell follow one another, over batches too."""
    place, ids, sets = None, [], []

    def ended() -> pa.RecordBatch:
        found = []
        if len(ids) > 1:
            found = SignatureTree(sets).find(ids.index(place[0]) if place[0] in ids else None)
        ends = np.array([(ids[i], ids[j]) for i, j in found], np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(ends[:, 0].copy()), pa.array(ends[:, 1].copy())], ["src", "dst"])

    for batch in batches:
        rows = zip(*(batch.column(k).to_pylist() for k in ("block", "cell", "doc_id", "shingles")))
        for block, cell, doc, shingles in rows:
            if (block, cell) != place:
                if len(ids) > 1:
                    yield ended()
                place, ids, sets = (block, cell), [], []
            ids.append(doc)
            sets.append(np.frombuffer(shingles, np.uint64))
    if len(ids) > 1:
        yield ended()


def _linked(docs: DataFrame, places: DataFrame) -> DataFrame:
    """Links (src, dst) between documents that share a (block, cell) of ``places``."""
    own = places.groupBy("doc_id").agg(F.collect_set(F.struct("block", "cell")).alias("places"))
    # The places grow with the documents, so they are merged with the texts at every size, never broadcast.
    return (docs.join(own.hint("merge"), "doc_id").mapInArrow(_with_shingles, MEMBER)
            .repartition("block", "cell").sortWithinPartitions("block", "cell").mapInArrow(_links, LINK))


def _blocks(nodes: DataFrame) -> DataFrame:
    """(block, doc_id, n_shingles): nodes that share a key, under the smallest id that holds it."""
    posts = nodes.select(F.explode("keys").alias("key"), "doc_id", "n_shingles")
    heads = posts.groupBy("key").agg(F.min("doc_id").alias("block"), F.max("doc_id").alias("_last"))
    heads = heads.filter(F.col("block") < F.col("_last")).select("key", "block")
    return posts.join(heads, "key").select("block", "doc_id", "n_shingles").distinct()


def near_duplicates(docs: DataFrame, cell_shingles: int = CELL_SHINGLES) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    A-Z count as a-z; words are runs without ASCII white space.  Documents link when
    100 * |A and B| >= 75 * |A or B| over their sets of distinct five-word shingles; fewer words are
    one shingle as a whole.  ``component_id`` is the smallest doc_id reachable over links.  Null,
    empty and blank texts have no shingles and link with nothing; so do rows without an id.  ids
    are taken to be unique; an empty table gives an empty result.
    """
    docs = documents(docs, "doc_id", "text").withColumn("doc_id", F.col("doc_id").cast("long"))
    sketches = written(docs.mapInArrow(_sketch, SKETCH), "sketches")
    same = ["n_shingles", "set_a", "set_b"]
    known = sketches.filter("doc_id is not null and n_shingles > 0")
    nodes = known.groupBy(*same).agg(F.min("doc_id").alias("node"))
    firsts = known.join(nodes.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
    blocks = written(_blocks(firsts), "blocks")
    cells = (blocks.groupBy("block").agg(F.ceil(F.sum("n_shingles") / cell_shingles).cast("int").alias("cells")))
    placed = written(blocks.join(cells, "block"), "places")
    own = F.pmod(F.xxhash64("doc_id"), F.col("cells")).cast("int")
    every = F.sequence(F.lit(0), F.col("cells") - 1)
    places = placed.select("block", "doc_id", F.explode(F.when(F.col("doc_id") == F.col("block"), every)
                                                        .otherwise(F.array(own))).alias("cell"))
    links = written(_linked(docs, places), "links")
    labels = connected_components(links)
    large = placed.filter("cells > 1")
    if large.take(1):
        marks = labels.withColumnRenamed("node", "doc_id")
        heads = marks.select(F.col("doc_id").alias("block"), F.col("label").alias("_head"))
        apart = (large.join(marks, "doc_id", "left").join(heads, "block", "left")
                 .filter(F.coalesce("label", "doc_id") != F.coalesce("_head", "block")))
        again = large.join(apart.select("block").distinct(), "block", "left_semi")
        places = (again.select("block", "doc_id", own.alias("cell"))
                  .unionByName(apart.select("block", "doc_id", F.explode(every).alias("cell"))).distinct())
        labels = connected_components(links.unionByName(written(_linked(docs, places), "links")))
    labels = labels.select(F.col("node"), "label")
    by_set = nodes.join(labels, "node", "left").select(*same, F.coalesce("label", "node").alias("_component"))
    return (sketches.join(by_set, same, "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("_component", "doc_id")).alias("component_id")))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document of the table with the group of near-duplicates it belongs to."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))


def distinct_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, the one with the smallest id."""
    groups = near_duplicates(docs).filter("component_id != doc_id").select(F.col("doc_id").alias("_copy"))
    # The copies grow with the documents, so they are merged with them at every size, never broadcast.
    return docs.join(groups.hint("merge"), F.col("doc_id") == F.col("_copy"), "left_anti")
