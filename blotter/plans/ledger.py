"""Stored tables that follow the downloads: a merged incident table and a history of all versions.

Every successful attempt of a feed is applied once, in run order.  Attempts of
different feeds don't touch each other, so the next one of each feed is applied
in the same Spark job.

* The **merged table** has one row per incident of each feed's latest applied
  download.  Applying a download deletes the keys it lacks and gives the others
  its content; ``last_changed_run`` is the attempt since which that content has
  not changed.
* The **history** keeps each version of an incident, known by a checksum of its 30
  columns, with the run days from which and up to which its feed held it.  Every
  attempt adds a partition with the versions it holds and those it closed, and
  earlier partitions are never written again.

Both tell which attempts they have behind them, so applying a download again, or
going on after a stop, changes nothing that is already there.
"""

from __future__ import annotations

import uuid
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.runs import attempt_order
from blotter.plans import history
from blotter.schemas import RAW_INCIDENT_COLUMNS
from blotter.session import fresh_dir
from blotter.sinks.tables import publish_parts, published_sources, replace_parts
from blotter.sources import tables

RAW = RAW_INCIDENT_COLUMNS


#: Columns of a version that the history shows; the checksum tells versions apart.
SHOWN = ["updated_on", "arrest", "primary_type", "community_area"]


def _next_attempts(runs: DataFrame, behind: set[int]) -> list[dict]:
    """The attempts to apply, step by step: in each step at most one of each feed, by feed.

    Attempts that did not succeed are never applied, nor those in ``behind`` and before them.
    """
    attempts = attempt_order(runs).collect()
    held = {a.feed: a.seq for a in sorted(attempts, key=lambda a: a.seq) if a.run_id in behind}
    steps: dict[int, dict] = {}
    for attempt in attempts:
        if attempt.seq > held.get(attempt.feed, 0):
            steps.setdefault(attempt.seq, {})[attempt.feed] = attempt
    return [step for _, step in sorted(steps.items())]


def _versions(feed_rows: DataFrame, steps: list[dict]) -> DataFrame:
    """What the attempts of all steps delivered: the columns shown, and a checksum of all 30.

    Cached, so that catching up with many downloads reads the raw rows once.
    """
    runs = [a.run_id for attempts in steps for a in attempts.values()]
    return (feed_rows.filter(F.col("run_id").isin(runs))
            .select("run_id", "feed", "id", *SHOWN, F.xxhash64(*(F.coalesce(c, F.lit("\0")) for c in RAW)).alias("version")).persist())


def _delivered(versions: DataFrame, attempts: dict) -> DataFrame:
    return versions.filter(F.col("run_id").isin([a.run_id for a in attempts.values()]))


def merge_downloads(feed_rows: DataFrame, runs: DataFrame, table: str) -> int:
    """Bring the merged table, a catalog name, up to the last successful attempt of each feed.

    An incident's content is the set of its distinct rows.  Returns how many attempts were applied.
    """
    spark = feed_rows.sparkSession
    steps = _next_attempts(runs, {int(run_id) for run_id in published_sources(spark, table).values()})
    delivered = _versions(feed_rows, steps)
    for attempts in steps:
        new = _delivered(delivered, attempts).groupBy("feed", "id").agg(
            F.sort_array(F.collect_set("version")).alias("content"), F.max("updated_on").alias("updated_on"),
            F.max("run_id").alias("last_changed_run"))
        if spark.catalog.tableExists(table):
            old = spark.table(table).filter(F.col("feed").isin(list(attempts))).select(
                "feed", "id", F.col("content").alias("_old"), F.col("last_changed_run").alias("_since"))
            new = new.join(old, ["feed", "id"], "left").withColumn(
                "last_changed_run", F.when(F.col("_old") == F.col("content"), F.col("_since"))
                .otherwise(F.col("last_changed_run"))).drop("_old", "_since")
        publish_parts(new, table, "feed", {feed: str(a.run_id) for feed, a in attempts.items()})
    delivered.unpersist()
    return sum(map(len, steps))


def merged_incidents(spark: SparkSession, table: str) -> DataFrame:
    """The merged table as (feed, ID, updated_on, last_changed_run)."""
    return spark.table(table).select("feed", F.col("id").alias("ID"), "updated_on", "last_changed_run")


def _history(spark: SparkSession, folder: str) -> DataFrame | None:
    """All partitions of a history, or None before the first one."""
    try:
        return spark.read.parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def record_history(feed_rows: DataFrame, runs: DataFrame, folder: str) -> int:
    """Bring the history in ``folder`` up to the last successful attempt of each feed; returns how many it added."""
    spark, found = feed_rows.sparkSession, _history(feed_rows.sparkSession, folder)
    behind = {r.run_id for r in found.select("run_id").distinct().collect()} if found else set()
    days = {a.run_id: a for a in attempt_order(runs).collect()}
    last = {a.feed: a.run_id for a in sorted(days.values(), key=lambda a: a.seq) if a.run_id in behind}
    steps = _next_attempts(runs, behind)
    delivered = _versions(feed_rows, steps)
    for attempts in steps:
        versions = _delivered(delivered, attempts).select(
            "feed", "id", "version", *SHOWN, F.lit(None).cast("date").alias("valid_from"), F.lit(True).alias("held"))
        if last:
            before = spark.read.parquet(folder).filter(F.col("run_id").isin([last[f] for f in attempts if f in last]))
            versions = versions.unionByName(before.filter("valid_to is null").withColumn("held", F.lit(False))
                                            .select(*versions.columns))
        about = spark.createDataFrame([(a.feed, a.run_id, a.run_day) for a in attempts.values()],
                                      "feed int, run_id long, run_day date")
        merged = (versions.groupBy("feed", "id", "version")
                  .agg(*(F.max(c).alias(c) for c in (*SHOWN, "valid_from", "held"))).join(F.broadcast(about), "feed")
                  .select("feed", "id", "version", *SHOWN, F.coalesce("valid_from", "run_day").alias("valid_from"),
                          F.when(~F.col("held"), F.col("run_day")).alias("valid_to"), "run_id"))
        replace_parts(merged, folder, "run_id", [a.run_id for a in attempts.values()])
        last |= {feed: a.run_id for feed, a in attempts.items()}
    delivered.unpersist()
    return sum(map(len, steps))


def history_view(spark: SparkSession, runs: DataFrame, folder: str) -> DataFrame:
    """Every version with the days it was valid from and to; the latter is null for versions still held."""
    found = spark.read.parquet(folder)
    applied = found.select("run_id").distinct().join(attempt_order(runs), "run_id")
    last = [r.run_id for r in applied.groupBy("feed").agg(F.max_by("run_id", "seq").alias("run_id")).collect()]
    return (found.filter(F.col("valid_to").isNotNull() | F.col("run_id").isin(last))
            .select("feed", F.col("id").alias("ID"), "valid_from", "valid_to", *SHOWN))


def merge_current_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Merge every successful download in run order into a new table, and return what it then holds."""
    table = f"merged_incidents_{uuid.uuid4().hex}"
    merge_downloads(tables.incident_feed(spark, root), tables.feed_runs(spark, root), table)
    return merged_incidents(spark, table)


def incident_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Record every successful download in run order in a new history, and return it."""
    runs, folder = tables.feed_runs(spark, root), fresh_dir(spark, "incident-history")
    record_history(tables.incident_feed(spark, root), runs, folder)
    return history_view(spark, runs, folder)


MERGE_CURRENT_INCIDENTS_SQL = history.MERGE_CURRENT_INCIDENTS_SQL

INCIDENT_HISTORY_SCD2_SQL = history.INCIDENT_HISTORY_SCD2_SQL
