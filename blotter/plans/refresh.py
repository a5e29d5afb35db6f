"""Refresh jobs: land feeds in the raw zone, rebuild the incident table, publish it.

The raw zone has a partition for each feed, and landing replaces only the
partitions of the feeds that were read.  A feed that can't be read keeps the rows
it had.  The incident table is always built from the raw zone and published as a
whole under a catalog name, so running a refresh again changes nothing.

Downloads that are already stored are landed attempt by attempt.  A small table
beside the zone notes the attempt that each feed holds: a refresh may stop after
any feed, and goes on without landing one twice or losing one.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.incidents import derive_columns, project_output
from blotter.operators.runs import current_attempts
from blotter.plans.incident_table import INCIDENT_TABLE_SQL, build_incident_table, kept_rows
from blotter.schemas import AREA_COLUMNS, OUTPUT_COLUMNS, RAW_INCIDENT_COLUMNS
from blotter.session import fresh_dir
from blotter.sinks.tables import land_raw, publish_parts, publish_table, published_sources, read_raw, replace_parts
from blotter.sources import tables
from blotter.sources.feeds import Feed, read_feed

INCIDENTS = "crime_data"
AREAS = "comm_areas"
LANDED = "landed"

log = logging.getLogger(__name__)


def land_feeds(spark: SparkSession, feeds: Sequence[Feed], columns: Sequence[str], zone: str, dataset: str) -> list[int]:
    """Read each source and land it, replacing only its own feed; returns the feeds that could be read.

    A source that is missing or breaks off while it is read is logged, and its
    feed keeps the rows it had: new rows replace old ones only once all are written.
    """
    landed = []
    for feed in feeds:
        try:
            land_raw(read_feed(spark, feed, columns), zone, dataset, [feed.feed])
        except (PySparkException, Py4JJavaError) as error:
            log.warning("feed %s could not be read from %s and keeps its earlier rows: %s", feed.feed, feed.uri,
                        str(error).splitlines()[0])
        else:
            landed.append(feed.feed)
    return landed


def refresh_from_feeds(spark: SparkSession, incidents: Sequence[Feed], areas: Sequence[Feed], zone: str,
                       table: str) -> DataFrame:
    """The whole workflow from a list of sources; returns the table published under the name ``table``.

    Only the listed feeds count: what the zone still holds of a feed no longer listed stays out of the table.
    """
    land_feeds(spark, incidents, RAW_INCIDENT_COLUMNS, zone, INCIDENTS)
    land_feeds(spark, areas, AREA_COLUMNS, zone, AREAS)
    return publish_from_zone(spark, zone, table, [f.feed for f in incidents], [f.feed for f in areas])


def publish_from_zone(spark: SparkSession, zone: str, table: str, incidents: Sequence[int] | None = None,
                      areas: Sequence[int] | None = None) -> DataFrame:
    """Build the incident table from the raw zone alone, replace the published one, and return it."""
    lookup = read_raw(spark, zone, AREAS, areas).select(*AREA_COLUMNS)
    publish_table(build_incident_table(read_raw(spark, zone, INCIDENTS, incidents), lookup), table)
    return spark.table(table)


def incident_feeds(catalog: DataFrame) -> list[int]:
    """Numbers of the incident feeds listed in the catalog (a handful of rows)."""
    return sorted(r.feed for r in catalog.filter(F.col("kind") == "incidents").select("feed").collect())


def landed_attempts(spark: SparkSession, zone: str) -> dict[int, int]:
    """For each feed of the zone, the download attempt whose rows it holds."""
    try:
        return {r.feed: r.run_id for r in spark.read.parquet(f"{zone}/{LANDED}").select("feed", "run_id").collect()}
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}


def _land_attempts(spark: SparkSession, feed_rows: DataFrame, attempts: Sequence, zone: str, stop_after: int | None) -> list[int]:
    """Land the attempts in the order they started, each as its feed's only rows; returns the feeds landed."""
    done: list[int] = []
    for attempt in sorted(attempts, key=lambda a: (a.started_at, a.feed))[:stop_after]:
        land_raw(feed_rows.filter(F.col("run_id") == attempt.run_id), zone, INCIDENTS, [attempt.feed])
        note = spark.createDataFrame([(attempt.feed, attempt.run_id)], "feed int, run_id long")
        replace_parts(note, f"{zone}/{LANDED}", "feed", [attempt.feed])
        done.append(attempt.feed)
    return done


def land_current(spark: SparkSession, feed_rows: DataFrame, runs: DataFrame, feeds: list[int], zone: str,
                 stop_after: int | None = None) -> list[int]:
    """Land each listed feed's current download unless it is already landed; returns feeds landed.

    Feeds without a successful attempt keep whatever the zone holds.  With
    ``stop_after`` the job stops after landing that many feeds (a simulated
    interruption); calling it again resumes.
    """
    held = landed_attempts(spark, zone)
    wanted = [a for a in current_attempts(runs).filter(F.col("feed").isin(feeds)).collect()
              if held.get(a.feed) != a.run_id]
    return _land_attempts(spark, feed_rows, wanted, zone, stop_after)


def refresh(spark: SparkSession, feed_rows: DataFrame, runs: DataFrame, catalog: DataFrame, areas: DataFrame,
            zone: str, table: str) -> DataFrame:
    """Land every catalog feed's current download and the lookup, rebuild the table from the zone, publish it."""
    feeds = incident_feeds(catalog)
    land_current(spark, feed_rows, runs, feeds, zone)
    lookup = catalog.filter(F.col("kind") == "areas").first()
    land_raw(areas.withColumn("feed", F.lit(lookup.feed if lookup else -1)), zone, AREAS,
             [lookup.feed if lookup else -1])
    return publish_from_zone(spark, zone, table, feeds)


def refresh_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """End-to-end refresh of the stored downloads through a fresh zone."""
    return refresh(spark, tables.incident_feed(spark, root), tables.feed_runs(spark, root),
                   tables.feed_catalog(spark, root), tables.area_lookup(spark, root),
                   f"{fresh_dir(spark, 'refresh')}/raw", "refreshed_incidents")


def replay_attempts(spark: SparkSession, feed_rows: DataFrame, runs: DataFrame, zone: str, feeds: list[int],
                    stop_after: int | None = None) -> int:
    """Apply attempts in started_at order: a success replaces its feed's raw rows, others change nothing.

    Only the last success attempt of each feed decides its final rows, so each
    feed is landed at most once per call, and not at all if the attempt it holds
    started at or after that one.  Returns the number of feeds landed.
    """
    successes = (runs.filter((F.col("status") == "success") & F.col("feed").isin(feeds))
                 .select("run_id", "feed", "started_at").collect())
    started = {r.run_id: r.started_at for r in successes}
    last = {r.feed: r for r in sorted(successes, key=lambda r: (r.started_at, r.run_id))}
    held = landed_attempts(spark, zone)
    wanted = [a for f, a in last.items() if held.get(f) not in started or started[held[f]] < a.started_at]
    return len(_land_attempts(spark, feed_rows, wanted, zone, stop_after))


def zone_summary(spark: SparkSession, zone: str, feeds: list[int], runs: DataFrame) -> DataFrame:
    """Per feed: the attempt whose rows it holds, its run day, rows (with repeats) and distinct IDs."""
    per_id = read_raw(spark, zone, INCIDENTS).groupBy("feed", "id").agg(F.count("*").alias("_n"))
    counts = per_id.groupBy("feed").agg(F.sum("_n").cast("bigint").alias("rows"), F.count("id").alias("ids"))
    attempts = landed_attempts(spark, zone)
    held = spark.createDataFrame([(f, attempts.get(f)) for f in feeds], "feed int, run_id bigint")
    out = (held.join(runs.select("run_id", "run_day"), "run_id", "left")
           .join(counts, "feed", "left"))
    return out.select("feed", "run_id", "run_day", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                      F.coalesce("ids", F.lit(0)).cast("bigint").alias("ids"))


def resume_refresh(spark: SparkSession, root: str, stop_after: int = 2) -> DataFrame:
    """Replay the run log, stop after ``stop_after`` feeds, resume; summarise the raw zone."""
    feed_rows, runs = tables.incident_feed(spark, root), tables.feed_runs(spark, root)
    zone = f"{fresh_dir(spark, 'resume')}/raw"
    feeds = incident_feeds(tables.feed_catalog(spark, root))
    replay_attempts(spark, feed_rows, runs, zone, feeds, stop_after=stop_after)
    replay_attempts(spark, feed_rows, runs, zone, feeds)
    return zone_summary(spark, zone, feeds, runs)


RESUME_REFRESH_SQL = """
WITH last AS (SELECT feed, arg_max(run_id, started_at) AS run_id FROM feed_runs WHERE status = 'success' GROUP BY feed),
feeds AS (SELECT feed FROM feed_catalog WHERE kind = 'incidents')
SELECT f.feed, l.run_id, r.run_day, count(i.id) AS rows, count(DISTINCT i.id) AS ids
FROM feeds f LEFT JOIN last l ON l.feed = f.feed LEFT JOIN feed_runs r ON r.run_id = l.run_id
LEFT JOIN incident_feed i ON i.run_id = l.run_id
GROUP BY f.feed, l.run_id, r.run_day"""


def with_feed(rows: DataFrame, areas: DataFrame) -> DataFrame:
    """The incident table's nine columns plus the feed each row came from."""
    kept = kept_rows(rows, areas).transform(derive_columns)
    return project_output(kept, [*OUTPUT_COLUMNS, "feed"])


def lookup_version(areas: DataFrame) -> str:
    """A checksum of the lookup's rows, whatever their order; another lookup gives another one."""
    row = areas.agg(F.count("*").alias("n"), F.sum(F.xxhash64(*areas.columns).cast("decimal(38, 0)")).alias("sum")).first()
    return f"{row.n}:{row['sum']}"


def incremental_refresh_at(spark: SparkSession, feed_rows: DataFrame, runs: DataFrame, areas: DataFrame,
                           table: str, feeds: list[int]) -> list[int]:
    """Re-derive only feeds whose current download (per ``runs``) or lookup differs from what was published.

    Each feed is a part of the published table that notes its attempt and the lookup's checksum; unchanged feeds
    keep their rows untouched and unread.  All changes show at once.  Returns the feeds re-derived.
    """
    held, version = published_sources(spark, table), lookup_version(areas)
    latest = current_attempts(runs.filter(F.col("feed").isin(feeds))).select("feed", "run_id").collect()
    changed = {r.feed: r.run_id for r in latest if held.get(str(r.feed)) != f"{r.run_id}/{version}"}
    if changed:
        rows = feed_rows.filter(F.col("run_id").isin(list(changed.values())))
        publish_parts(with_feed(rows, areas), table, "feed", {f: f"{run_id}/{version}" for f, run_id in changed.items()})
    return sorted(changed)


def incremental_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Refresh after each run day in turn, re-deriving only changed feeds; return the final table."""
    feed_rows, runs = tables.incident_feed(spark, root), tables.feed_runs(spark, root)
    areas = tables.area_lookup(spark, root)
    table = f"incidents_by_feed_{uuid.uuid4().hex}"
    feeds = incident_feeds(tables.feed_catalog(spark, root))
    days = sorted(r.run_day for r in runs.select("run_day").distinct().collect())
    for day in days:
        incremental_refresh_at(spark, feed_rows, runs.filter(F.col("run_day") <= day), areas, table, feeds)
    return spark.table(table).select(*OUTPUT_COLUMNS)


REFRESH_SNAPSHOT_SQL = INCIDENT_TABLE_SQL

INCREMENTAL_REFRESH_SQL = INCIDENT_TABLE_SQL
