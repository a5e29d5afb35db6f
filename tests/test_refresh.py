"""Refresh jobs: idempotent reruns, resumption after a stop, incremental re-derivation."""

import uuid

import oracle
from pyspark.sql import functions as F

from blotter.plans import refresh
from blotter.plans.incident_table import INCIDENT_TABLE_SQL
from blotter.sources import tables

ROOT = oracle.data_root("sf0.001")


def _inputs(spark):
    return (tables.incident_feed(spark, ROOT), tables.feed_runs(spark, ROOT), tables.feed_catalog(spark, ROOT),
            tables.area_lookup(spark, ROOT))


def test_refresh_twice_leaves_one_copy(spark, scratch):
    feed_rows, runs, catalog, areas = _inputs(spark)
    zone, target = f"{scratch}/raw", f"refresh_{uuid.uuid4().hex}"
    refresh.refresh(spark, feed_rows, runs, catalog, areas, zone, target)
    again = refresh.refresh(spark, feed_rows, runs, catalog, areas, zone, target)
    oracle.assert_matches(again, oracle.duck(ROOT), INCIDENT_TABLE_SQL)


def test_refresh_on_older_log_then_newer_replaces_changed_and_deleted(spark, scratch):
    feed_rows, runs, catalog, areas = _inputs(spark)
    zone, target = f"{scratch}/raw", f"refresh_{uuid.uuid4().hex}"
    last_day = runs.agg(F.max("run_day")).first()[0]
    refresh.refresh(spark, feed_rows, runs.filter(F.col("run_day") < last_day), catalog, areas, zone, target)
    final = refresh.refresh(spark, feed_rows, runs, catalog, areas, zone, target)
    oracle.assert_matches(final, oracle.duck(ROOT), INCIDENT_TABLE_SQL)


def test_failed_attempts_never_replace_landed_rows(spark, scratch):
    feed_rows, runs, catalog, _ = _inputs(spark)
    zone = f"{scratch}/raw"
    refresh.replay_attempts(spark, feed_rows, runs, zone, refresh.incident_feeds(catalog))
    landed = refresh.landed_attempts(spark, zone)
    statuses = {r.run_id: r.status for r in runs.collect()}
    assert len(landed) == 5 and all(statuses[v] == "success" for v in landed.values())


def test_resume_after_stop_equals_uninterrupted_run(spark, scratch):
    feed_rows, runs, catalog, _ = _inputs(spark)
    feeds = refresh.incident_feeds(catalog)
    whole, stopped = f"{scratch}/a", f"{scratch}/b"
    refresh.replay_attempts(spark, feed_rows, runs, whole, feeds)
    first = refresh.replay_attempts(spark, feed_rows, runs, stopped, feeds, stop_after=1)
    second = refresh.replay_attempts(spark, feed_rows, runs, stopped, feeds)
    third = refresh.replay_attempts(spark, feed_rows, runs, stopped, feeds)
    assert first == 1 and second == len(feeds) - 1 and third == 0
    a = sorted(tuple(r) for r in refresh.zone_summary(spark, whole, feeds, runs).collect())
    b = sorted(tuple(r) for r in refresh.zone_summary(spark, stopped, feeds, runs).collect())
    assert a == b


def test_incremental_refresh_rederives_only_changed_feeds(spark):
    feed_rows, runs, catalog, areas = _inputs(spark)
    table, feeds = f"incremental_{uuid.uuid4().hex}", refresh.incident_feeds(catalog)
    at = lambda log, lookup: refresh.incremental_refresh_at(spark, feed_rows, log, lookup, table, feeds)
    current = {r.feed: r.run_id for r in refresh.current_attempts(runs).collect()}
    without = runs.filter(F.col("run_id") != current[3])
    assert at(without, areas) == feeds and at(without, areas) == []
    assert at(runs, areas) == [3]
    assert at(runs, areas.filter("COMMUNITY is not null").limit(20)) == feeds  # another lookup changes every feed
    assert at(runs, areas) == feeds
    oracle.assert_matches(spark.table(table).drop("feed"), oracle.duck(ROOT), INCIDENT_TABLE_SQL)


#: Made-up feed contents: a header and 30 fields, of which the table needs a few.
HEADER = ",".join(f"c{i}" for i in range(30)) + "\n"


def _served(path, rows):
    with open(path, "w") as fh:
        fh.write(HEADER)
        for number, area in rows:
            fields = [number, f"case {number}", "03/05/2019 01:07:09 PM", "block", "0110", "", "THEFT", "", "true", "false"]
            fh.write(",".join([*fields, "", "", "", area, *[""] * 5, "41.8", *[""] * 10]) + "\n")
    return path


def test_an_unreadable_source_keeps_its_earlier_rows(spark, scratch):
    areas = f"{scratch}/areas.csv"
    with open(areas, "w") as fh:
        fh.write("the_geom,PERIMETER,AREA,COMAREA,COMAREA_ID,AREA_NUMBA,COMMUNITY,AREA_NUM_1,SHAPE_AREA,SHAPE_LEN\n"
                 ",,,,, 8 ,NEAR,8,,\n,,,,,9.0,FAR,9,,\n")
    one, two = _served(f"{scratch}/one.csv", [("1", "8"), ("2", "9"), ("3", "")]), _served(f"{scratch}/two.csv", [("4", "8")])
    zone, table = f"{scratch}/raw", f"from_feeds_{uuid.uuid4().hex}"
    run = lambda a, b, c: sorted((r["ID"], r["COMMUNITY"], r["Date"], r["Location"]) for r in refresh.refresh_from_feeds(
        spark, [refresh.Feed(0, a), refresh.Feed(1, b)], [refresh.Feed(5, c)], zone, table).collect())
    row = lambda number, area: (number, area, "2019-3-5", "41.8,None")
    assert run(one, two, areas) == [row("1", "NEAR"), row("2", "FAR"), row("4", "NEAR")]
    assert run(one, two, areas) == [row("1", "NEAR"), row("2", "FAR"), row("4", "NEAR")]
    newer = _served(f"{scratch}/newer.csv", [("5", "9")])
    assert run(f"{scratch}/gone.csv", newer, f"{scratch}/gone.csv") == [row("1", "NEAR"), row("2", "FAR"), row("5", "FAR")]
    empty = _served(f"{scratch}/empty.csv", [])
    assert run(empty, newer, areas) == [row("5", "FAR")]


def test_feeds_no_longer_listed_stay_out(spark, scratch):
    areas = _inputs(spark)[3].coalesce(1)
    areas.write.options(header=True, escape='"').csv(f"{scratch}/areas")
    sources = [refresh.Feed(k, _served(f"{scratch}/{k}.csv", [(str(k), "8")])) for k in range(2)]
    lookup, zone, table = [refresh.Feed(5, f"{scratch}/areas")], f"{scratch}/raw", f"from_feeds_{uuid.uuid4().hex}"
    ids = lambda feeds: {r["ID"] for r in refresh.refresh_from_feeds(spark, feeds, lookup, zone, table).collect()}
    assert ids(sources) == {"0", "1"} and ids(sources[:1]) == {"0"}
