"""Feed extraction: files through Spark's reader, web addresses page by page.  All feed contents are made up."""

import io
import os
import urllib.request
from urllib.parse import parse_qs, urlsplit

import pytest

from blotter.sources import feeds
from blotter.sources.feeds import Feed, capped, read_feeds

COLUMNS = ["id", "block", "n"]


def _write(path, text):
    with open(path, "w", newline="") as fh:
        fh.write(text)
    return "file://" + path


def test_reads_each_feed_whole_and_bound_by_position(spark, scratch):
    # Quoting, short and long records, a byte-order mark and carriage returns.
    a = _write(os.path.join(scratch, "a.csv"),
               'ID,Block,N\n1,"12XX W ""OLD"" RD",5\n2,"A, B",\n3,short\n4,x,7,extra\n5, y ,""\n')
    b = _write(os.path.join(scratch, "b.csv"), '﻿ID,Block,N\r\n9,"two\nlines",1\r\n8,y,2\r\n')
    df = read_feeds(spark, [Feed(0, a), Feed(1, b)], COLUMNS)
    assert sorted(tuple(r) for r in df.collect()) == [
        (0, "1", '12XX W "OLD" RD', "5"),
        (0, "2", "A, B", None),
        (0, "3", "short", None),
        (0, "4", "x", "7"),
        (0, "5", " y ", None),
        (1, "8", "y", "2"),
        (1, "9", "two\nlines", "1"),
    ]


def test_a_folder_of_files_is_read_by_several_tasks(spark, scratch):
    for k in range(6):
        _write(os.path.join(scratch, f"{k}.csv"), "ID,Block,N\n" + f"{k},{'x' * 100},1\n" * 20_000)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2m")
    try:
        rows = read_feeds(spark, [Feed(0, scratch)], COLUMNS)
        assert rows.rdd.getNumPartitions() >= 3 and rows.count() == 120_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_cap_keeps_the_same_rows_in_any_order_of_files(spark, scratch):
    # Feed 0 lies in two files, the later IDs first; 7 and 07 are the same number.
    late = _write(os.path.join(scratch, "late.csv"), "ID,Block,N\n10,x,1\n9,x,1\n")
    early = _write(os.path.join(scratch, "early.csv"), "ID,Block,N\nzz,x,1\n2,x,1\n")
    other = _write(os.path.join(scratch, "other.csv"), "ID,Block,N\n7,x,1\n6,x,1\n")
    ties = _write(os.path.join(scratch, "ties.csv"), "ID,Block,N\n7,b,1\n7,a,1\n07,z,1\n7,a,1\n7,,1\n8,x,1\n")
    for files in ([late, early], [early, late]):
        rows = read_feeds(spark, [*(Feed(0, path) for path in files), Feed(1, other), Feed(2, ties)], COLUMNS)
        kept = capped(rows, {0: 2, 1: None, 2: 4}).collect()
        assert sorted((r["feed"], r["id"], r["block"] or "") for r in kept) == [
            (0, "2", "x"), (0, "9", "x"), (1, "6", "x"), (1, "7", "x"),
            (2, "07", "z"), (2, "7", ""), (2, "7", "a"), (2, "7", "a")]


@pytest.fixture
def web(monkeypatch):
    """A pretend server: answers with the asked page of 25 rows."""
    asked = []

    def answer(address, timeout):
        query = {k: v[0] for k, v in parse_qs(urlsplit(address).query).items()}
        asked.append(query)
        first, n = int(query["$offset"]), int(query["$limit"])
        lines = [f'{i},"x, y",{i % 3 or ""}\r\n' for i in range(first, min(25, first + n))]
        return io.BytesIO(("ID,Block,N\r\n" + "".join(lines)).encode("utf-8-sig"))

    monkeypatch.setattr(urllib.request, "urlopen", answer)
    monkeypatch.setattr(feeds, "PAGE_ROWS", 10)
    return asked


@pytest.mark.parametrize("limit,pages,rows", [(12, 2, 12), (40, 4, 25), (None, 1, 25)])
def test_web_feeds_are_read_in_ordered_pages(web, limit, pages, rows):
    uri = "https://data.example/rows.csv?$limit=5&kind=all"
    options = {"uri": uri, "width": "4"} | ({} if limit is None else {"limit": str(limit)})
    reader = feeds.PageReader(options)
    parts = reader.partitions()
    found = [row for part in parts for row in reader.read(part)]
    assert len(parts) == pages and [int(r[0]) for r in found] == list(range(rows))
    assert found[3] == ("3", "x, y", None, None)
    assert all(q["$order"] == ":id" and q["kind"] == "all" for q in web)
    assert list(reader.read(parts[0])) == found[:len(list(reader.read(parts[0])))]
