"""How published counts changed from run day to run day, and what the latest days will show in the end."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions import parse_us_time, strict_int
from blotter.operators.incidents import area_keys
from blotter.operators.runs import attempts_in_force, rows_of
from blotter.plans.incident_table import AREAS_SQL, EVENT_TIME_SQL, STRICT_KEY_SQL
from blotter.session import fresh_dir
from blotter.sinks.tables import write_table
from blotter.sources import tables

#: Days that an estimate covers; older days, up to HISTORY, show how many incidents a day has in the end.
RECENT, HISTORY = 7, 28


def _run_days(runs: DataFrame) -> list:
    """The run days of the log, in order: one small value for each day a refresh was due."""
    return [r[0] for r in runs.select("run_day").distinct().orderBy("run_day").collect()]


def count_revisions(rows: DataFrame, days: list) -> DataFrame:
    """(run_day, month, incidents, added, removed) for every month in the table of a run day or of the one before.

    ``rows`` has ID, month, run_day and replaced_on: the row was published from run_day on, until replaced_on.
    Each ID's spans are joined up, so that only the days on which it enters or leaves a month are counted; no run day's
    table is built again.
    """
    if not days:
        return rows.sparkSession.createDataFrame([], "run_day date, month string, incidents long, added long, removed long")
    place = lambda c: F.array_position(F.array(*map(F.lit, days)), F.col(c)).cast("int")
    spans = (rows.select("ID", "month", place("run_day").alias("begin"),
                         F.coalesce(place("replaced_on"), F.lit(len(days) + 1)).alias("end"))
             .groupBy("ID", "month").agg(F.collect_set(F.struct("begin", "end")).alias("spans")))
    entered = F.filter(F.array_distinct("spans.begin"),
                       lambda day: ~F.exists("spans", lambda s: (s["begin"] < day) & (day <= s["end"])))
    left = F.filter(F.array_distinct("spans.end"), lambda day: (day <= len(days)) & ~F.exists(
        "spans", lambda s: (s["begin"] <= day) & (day < s["end"])))
    change = lambda added, removed: lambda day: F.struct(
        day.alias("at"), F.lit(added).alias("added"), F.lit(removed).alias("removed"))
    changes = (spans.select("month", F.inline(F.concat(F.transform(entered, change(1, 0)), F.transform(left, change(0, 1)))))
               .groupBy("month", "at").agg(F.sum("added").alias("added"), F.sum("removed").alias("removed")))
    every = changes.groupBy("month").agg(F.min("at").alias("at")).select(
        "month", F.explode(F.sequence("at", F.lit(len(days)))).alias("at"), F.lit(0).alias("added"), F.lit(0).alias("removed"))
    known = changes.unionByName(every).groupBy("month", "at").agg(F.sum("added").alias("added"), F.sum("removed").alias("removed"))
    so_far = F.sum(F.col("added") - F.col("removed")).over(Window.partitionBy("month").orderBy("at"))
    return (known.withColumn("incidents", so_far)
            .filter((F.col("incidents") > 0) | (F.col("removed") > 0))
            .select(F.get(F.array(*map(F.lit, days)), F.col("at") - 1).alias("run_day"), "month", "incidents", "added", "removed"))


def published_count_revisions(spark: SparkSession, root: str) -> DataFrame:
    """How each run day's refresh changed the monthly totals of the incident table."""
    runs = tables.feed_runs(spark, root)
    rows = rows_of(tables.incident_feed(spark, root), attempts_in_force(runs), keep=("run_day", "replaced_on"))
    areas = area_keys(tables.area_lookup(spark, root)).select("area_key")
    kept = rows.join(areas, strict_int("community_area") == F.col("area_key"), "left_semi")
    months = kept.select(F.col("id").alias("ID"), F.date_format(parse_us_time("date"), "yyyy-MM").alias("month"),
                         "run_day", "replaced_on")
    return count_revisions(months.dropna(subset=["ID", "month"]), _run_days(runs))


def known_counts(rows: DataFrame, days: list, history: int = HISTORY) -> DataFrame:
    """(run_day, day, known): the distinct IDs that each of the run days ``days`` knew of each day before it.

    ``rows`` has ID, day, run_day and replaced_on.  Days more than ``history`` days before the first run day are left
    out, days without an incident have no row.
    """
    seen = F.filter(F.array(*map(F.lit, days)), lambda at: (
        (F.col("run_day") <= at) & (F.col("replaced_on").isNull() | (at < F.col("replaced_on"))) & (F.col("day") < at)))
    return (rows.filter(F.col("day") >= F.date_sub(F.lit(days[0]), history))
            .select("ID", "day", F.explode(seen).alias("run_day")).distinct()
            .groupBy("run_day", "day").agg(F.count("*").alias("known")))


def nowcast(counts: DataFrame, as_of, recent: int = RECENT, history: int = HISTORY) -> DataFrame:
    """(as_of, day, reported, estimate) for the ``recent`` days before ``as_of``.

    ``counts`` is ``known_counts``; run days after ``as_of`` are ignored.  For each age in days, earlier run days show
    which share of a day's incidents is known at that age.  The estimate adds to the reported count the missing share
    of a usual day, the mean of the older days: unlike a scaled-up count, it holds for days with few or no reports.
    """
    counts = counts.filter(F.col("run_day") <= F.lit(as_of))
    now = counts.filter((F.col("run_day") == F.lit(as_of)) & (F.col("day") >= F.date_sub(F.lit(as_of), history))).select("day", F.col("known").alias("reported"))
    usual = now.agg((F.coalesce(F.sum(F.when(F.col("day") < F.date_sub(F.lit(as_of), recent), F.col("reported"))), F.lit(0))
                     / (history - recent)).alias("usual"))
    ages = counts.sparkSession.range(1, recent + 1).select(F.col("id").cast("int").alias("age"))
    # Every earlier look at a day counts, also one that knew nothing of it yet.
    looks = counts.select("run_day").distinct().filter(F.col("run_day") < F.lit(as_of)).select(
        "run_day", F.explode(F.sequence(F.lit(1), F.lit(recent))).alias("age")).withColumn("day", F.expr("date_sub(run_day, age)"))
    shares = (looks.join(now, "day").join(counts, ["run_day", "day"], "left").groupBy("age")
              .agg(F.least(F.lit(1.0), F.sum(F.coalesce("known", F.lit(0))) / F.sum("reported")).alias("share")))
    days = ages.withColumn("day", F.expr("date_sub(DATE'%s', age)" % as_of))
    return (days.join(now, "day", "left").join(shares, "age", "left").join(usual)  # one row
            .select(F.lit(as_of).alias("as_of"), "day", F.coalesce("reported", F.lit(0)).cast("bigint").alias("reported"),
                    (F.coalesce("reported", F.lit(0)) + (1 - F.coalesce("share", F.lit(1.0))) * F.col("usual")).alias("estimate")))


def recent_days_nowcast(spark: SparkSession, root: str) -> DataFrame:
    """The latest week's incidents once late reports are in, and the week before an earlier run day, estimated blind.

    The earlier run day is the third last; ``reported_later`` shows what the last one knew of its week.
    """
    runs = tables.feed_runs(spark, root)
    days = _run_days(runs)
    if not days:
        return spark.createDataFrame([], "as_of date, day date, reported long, estimate double, reported_later long")
    asked = days[-3:-2] + days[-1:]
    near = [day for day in days if (asked[0] - day).days <= HISTORY]
    rows = rows_of(tables.incident_feed(spark, root), attempts_in_force(runs), keep=("run_day", "replaced_on"))
    rows = rows.select(F.col("id").alias("ID"), F.to_date(parse_us_time("date")).alias("day"), "run_day", "replaced_on")
    path = fresh_dir(spark, "known-counts")  # a few rows, read several times below
    write_table(known_counts(rows.dropna(subset=["ID", "day"]), near), path)
    counts = spark.read.parquet(path)
    later = counts.filter(F.col("run_day") == F.lit(days[-1])).select("day", F.col("known").alias("_later"))
    both = reduce(DataFrame.unionByName, (nowcast(counts, day) for day in asked))
    return both.join(later, "day", "left").select("as_of", "day", "reported", "estimate", F.when(
        F.col("as_of") < F.lit(days[-1]), F.coalesce("_later", F.lit(0))).alias("reported_later"))


_IN_FORCE_SQL = """
days AS (SELECT run_day, lag(run_day) OVER (ORDER BY run_day) AS before FROM (SELECT DISTINCT run_day FROM feed_runs) d),
in_force AS (SELECT on_day, run_id FROM (
  SELECT d.run_day AS on_day, r.run_id, row_number() OVER (PARTITION BY d.run_day, r.feed ORDER BY r.run_day DESC, r.attempt DESC) AS rk
  FROM days d JOIN feed_runs r ON r.run_day <= d.run_day AND r.status = 'success') t WHERE rk = 1)"""

PUBLISHED_COUNT_REVISIONS_SQL = "WITH " + _IN_FORCE_SQL + "," + AREAS_SQL + """,
held AS (SELECT DISTINCT on_day, id, strftime(""" + EVENT_TIME_SQL.format(c="date") + """, '%Y-%m') AS month
  FROM incident_feed JOIN in_force USING (run_id)
  WHERE """ + STRICT_KEY_SQL.format(c="community_area") + """ IN (SELECT area_key FROM areas)),
changes AS (
  SELECT d.run_day, h.month, h.id, true AS now, p.id IS NOT NULL AS earlier FROM days d JOIN held h ON h.on_day = d.run_day
    LEFT JOIN held p ON p.on_day = d.before AND p.id = h.id AND p.month = h.month
  UNION ALL
  SELECT d.run_day, p.month, p.id, false, true FROM days d JOIN held p ON p.on_day = d.before
    ANTI JOIN held h ON h.on_day = d.run_day AND h.id = p.id AND h.month = p.month)
SELECT run_day, month, count(*) FILTER (WHERE now) AS incidents, count(*) FILTER (WHERE now AND NOT earlier) AS added,
  count(*) FILTER (WHERE NOT now) AS removed
FROM changes WHERE month IS NOT NULL GROUP BY run_day, month"""
