"""Stored tables: replacement as a whole and by key, failed writes, reruns, file counts."""

import pytest
from pyspark.sql import functions as F

from blotter.sinks.tables import (compact, land_raw, publish_parts, publish_table, published_sources, read_raw,
                                  replace_parts, write_table)


def _rows(spark, rows):
    return spark.createDataFrame(rows, "feed int, id string, v string")


def _sorted(df):
    return sorted(tuple(r) for r in df.select("feed", "id", "v").collect())


def _broken(spark, rows):
    return _rows(spark, rows).withColumn("v", F.raise_error(F.lit("write interrupted")))


def test_relanding_one_feed_replaces_only_that_feed_even_when_empty(spark, scratch):
    zone = f"{scratch}/raw"
    assert land_raw(_rows(spark, [(0, "1", "a"), (1, "2", "b"), (1, "3", "c")]), zone, "crime", [0, 1]) == {0: 1, 1: 2}
    land_raw(_rows(spark, [(1, "4", " d "), (0, "9", "not asked for")]), zone, "crime", [1])
    assert _sorted(read_raw(spark, zone, "crime")) == [(0, "1", "a"), (1, "4", " d ")]
    assert land_raw(_rows(spark, []), zone, "crime", [0]) == {0: 0}
    assert _sorted(read_raw(spark, zone, "crime")) == [(1, "4", " d ")]
    assert _sorted(read_raw(spark, zone, "crime", [0])) == []


def test_a_failed_landing_keeps_every_feed(spark, scratch):
    land_raw(_rows(spark, [(0, "1", "a"), (1, "2", "b")]), scratch, "crime", [0, 1])
    with pytest.raises(Exception, match="write interrupted"):
        land_raw(_broken(spark, [(0, "3", ""), (1, "4", "")]), scratch, "crime", [0, 1])
    assert _sorted(read_raw(spark, scratch, "crime")) == [(0, "1", "a"), (1, "2", "b")]


def test_a_feed_may_be_replaced_by_a_change_of_its_own_rows(spark, scratch):
    land_raw(_rows(spark, [(0, "1", "a"), (1, "2", "b")]), scratch, "crime", [0, 1])
    land_raw(read_raw(spark, scratch, "crime").withColumn("v", F.upper("v")), scratch, "crime", [1])
    assert _sorted(read_raw(spark, scratch, "crime")) == [(0, "1", "a"), (1, "2", "B")]


def test_the_raw_zone_is_one_scan_of_the_wanted_partitions(spark, scratch):
    for i in range(4):
        land_raw(_rows(spark, [(i % 2, str(i), "v")]), scratch, "crime", [i % 2])
    plan = read_raw(spark, scratch, "crime", [1])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "(feed#" in plan.split("PartitionFilters: ")[1].split("]")[0]


def test_first_write_may_be_empty(spark, scratch):
    replace_parts(_rows(spark, []), f"{scratch}/t", "feed", [3])
    assert _sorted(spark.read.parquet(f"{scratch}/t")) == []


def test_publishing_replaces_the_whole_table(spark):
    publish_table(_rows(spark, [(0, "1", "a"), (1, "2", "b")]), "sinks_whole")
    publish_table(_rows(spark, [(1, "2", "b")]), "sinks_whole")
    before = spark.table("sinks_whole")
    with pytest.raises(Exception, match="write interrupted"):
        publish_table(_broken(spark, [(0, "3", "")]), "sinks_whole")
    assert _sorted(spark.table("sinks_whole")) == [(1, "2", "b")]
    publish_table(_rows(spark, []), "sinks_whole")
    assert _sorted(before) == [(1, "2", "b")] and _sorted(spark.table("sinks_whole")) == []


def test_publishing_parts_keeps_the_others_and_notes_sources(spark):
    publish_parts(_rows(spark, [(0, "1", "a"), (1, "2", "b")]), "sinks_parts", "feed", {0: "11", 1: "12"})
    publish_parts(_rows(spark, [(1, "3", "c"), (2, "4", "d")]), "sinks_parts", "feed", {1: "21", 2: "22"})
    assert _sorted(spark.table("sinks_parts")) == [(0, "1", "a"), (1, "3", "c"), (2, "4", "d")]
    with pytest.raises(Exception, match="write interrupted"):
        publish_parts(_broken(spark, [(0, "3", "")]), "sinks_parts", "feed", {0: "31"})
    publish_parts(_rows(spark, []), "sinks_parts", "feed", {2: "32"})
    assert _sorted(spark.table("sinks_parts")) == [(0, "1", "a"), (1, "3", "c")]
    assert published_sources(spark, "sinks_parts") == {"0": "11", "1": "21", "2": "32"}
    assert published_sources(spark, "sinks_never_published") == {}


def test_number_of_files_follows_the_size_of_the_rows(spark, scratch):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "1m")
    files = {}
    try:
        for n in (1_000, 200_000):
            rows = spark.range(n, numPartitions=6).withColumn("v", F.sha2(F.col("id").cast("string"), 256))
            write_table(compact(rows), f"{scratch}/{n}")
            write_table(compact(rows, 3), f"{scratch}/three-{n}")
            files[n] = len(spark.read.parquet(f"{scratch}/{n}").inputFiles())
            assert len(spark.read.parquet(f"{scratch}/three-{n}").inputFiles()) == 3
            assert spark.read.parquet(f"{scratch}/{n}").count() == n
    finally:
        spark.conf.set(size, before)
    assert files[1_000] == 1 and 8 <= files[200_000] <= 32
