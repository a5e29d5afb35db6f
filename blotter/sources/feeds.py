"""Extraction: the CSV feeds of a list of sources, as text columns tagged with their feed.

Addresses on a file system that Spark knows (``s3a://``, ``hdfs://``, ``file://``,
plain paths) are read by Spark's CSV reader; a folder of files is read by several
tasks.  ``http(s)://`` addresses are fetched page by page in a stated order, each
page by a task of its own, so a task that is run again fetches the same rows.
Both bind columns by position: short records are padded with nulls, extra fields
are dropped and empty fields are null.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from urllib.parse import parse_qsl, urlencode, urlsplit, urlunsplit

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from blotter.functions.text import id_order_key
from blotter.operators.ranking import id_starts
from blotter.schemas import RAW_INCIDENT_COLUMNS

SOURCE_NAME = "feed_pages"
#: Rows of one page, and the query parameters that ask for it.
PAGE_ROWS = 50_000
LIMIT, OFFSET, ORDER, ROW_ID = "$limit", "$offset", "$order", ":id"


@dataclass(frozen=True)
class Feed:
    """One source: its feed number, address, and for web addresses how many rows to ask for (None: all)."""

    feed: int
    uri: str
    limit: int | None = None

    @property
    def remote(self) -> bool:
        return urlsplit(self.uri).scheme in ("http", "https")


class Page(InputPartition):
    """Rows ``offset`` to ``offset + rows`` of a feed in the order of its row ids; ``last``: and all behind them."""

    def __init__(self, uri: str, offset: int, rows: int, last: bool):
        super().__init__((uri, offset))
        self.uri, self.offset, self.rows, self.last = uri, offset, rows, last

    def address(self, offset: int) -> str:
        parts = urlsplit(self.uri)
        asked = dict(parse_qsl(parts.query)) | {LIMIT: self.rows, OFFSET: offset, ORDER: ROW_ID}
        return urlunsplit(parts._replace(query=urlencode(asked, safe="$:")))


class PageReader(DataSourceReader):
    def __init__(self, options: dict):
        self.uri, self.width = options["uri"], int(options["width"])
        self.limit = int(options["limit"]) if "limit" in options else None
        self.timeout = float(options.get("timeout", "600"))

    def partitions(self) -> Sequence[InputPartition]:
        if self.limit is None:
            return [Page(self.uri, 0, PAGE_ROWS, True)]
        return [Page(self.uri, at, min(PAGE_ROWS, self.limit - at), False) for at in range(0, self.limit, PAGE_ROWS)]

    def read(self, partition: Page) -> Iterator[tuple]:
        import csv
        import io
        import urllib.request

        offset, more = partition.offset, True
        while more:
            found = 0
            with urllib.request.urlopen(partition.address(offset), timeout=self.timeout) as answer:
                records = csv.reader(io.TextIOWrapper(answer, encoding="utf-8-sig", newline=""))
                next(records, None)
                for fields in filter(None, records):
                    found += 1
                    values = [v or None for v in fields[: self.width]]
                    yield tuple(values + [None] * (self.width - len(values)))
            offset += found
            more = partition.last and found == partition.rows


class FeedPages(DataSource):
    """``spark.read.format('feed_pages')`` with options ``uri``, ``width`` and ``limit``."""

    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self) -> str:
        return ", ".join(f"c{i} string" for i in range(int(self.options["width"])))

    def reader(self, schema) -> DataSourceReader:
        return PageReader(self.options)


def read_feed(spark: SparkSession, feed: Feed, columns: Sequence[str] = RAW_INCIDENT_COLUMNS) -> DataFrame:
    """One feed: its number and its text columns.  The first line names columns and is skipped."""
    if not feed.remote:
        # Line breaks inside quotes are part of a value, so a file is read by one task; serve large feeds as several.
        rows = (spark.read.schema(", ".join(f"`{c}` string" for c in columns))
                .options(header=True, multiLine=True, escape='"', mode="PERMISSIVE").csv(feed.uri))
    else:
        from pyspark import cloudpickle

        cloudpickle.register_pickle_by_value(sys.modules[__name__])
        spark.dataSource.register(FeedPages)
        asked = {"uri": feed.uri, "width": len(columns)} | ({} if feed.limit is None else {"limit": feed.limit})
        rows = spark.read.format(SOURCE_NAME).options(**asked).load().toDF(*columns)
    return rows.select(F.lit(feed.feed).alias("feed"), *(F.col(f"`{c}`") for c in columns))


def read_feeds(spark: SparkSession, feeds: Sequence[Feed], columns: Sequence[str] = RAW_INCIDENT_COLUMNS) -> DataFrame:
    """All feeds as one DataFrame; a row served by two feeds appears twice."""
    return reduce(DataFrame.unionByName, [read_feed(spark, feed, columns) for feed in feeds])


def capped(rows: DataFrame, limits: Mapping[int, int | None]) -> DataFrame:
    """``rows`` of ``read_feeds`` with the first ``limits[feed]`` of each feed, whatever order its files came in.

    Order: the first text column as an ID (64-bit integers, then other text), then all columns, nulls first.
    Counts for each ID tell at which one a feed reaches its limit; only that ID's rows are put in order.
    """
    caps = {feed: limit for feed, limit in limits.items() if limit is not None}
    if not caps:
        return rows
    name = rows.columns[1]
    cap = F.create_map(*(F.lit(x) for pair in caps.items() for x in pair))[F.col("feed")]
    cut = (id_starts(rows, "feed", name).filter((F.col("before") <= cap) & (F.col("before") + F.col("n") > cap))
           .select("feed", id_order_key(name).alias("_cut"), (cap - F.col("before")).alias("_left")))
    joined = rows.join(F.broadcast(cut), "feed", "left").withColumn("_key", id_order_key(name))
    whole = joined.filter(F.col("_cut").isNull() | (F.col("_key") < F.col("_cut"))).select(*rows.columns)
    order = [F.col(c).asc_nulls_first() for c in rows.columns[1:]]
    last = (joined.filter(F.col("_key") == F.col("_cut"))
            .groupBy("feed", "_left", *rows.columns[1:]).agg(F.count("*").alias("_n")))
    before = F.sum("_n").over(Window.partitionBy("feed").orderBy(*order)) - F.col("_n")
    last = (last.withColumn("_take", F.least("_n", F.col("_left") - before)).filter("_take > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_take"))).select(*rows.columns))
    return whole.unionByName(last)
