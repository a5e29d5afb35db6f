"""Weekly incident forecasts per community area, with recent weeks forecast blind beside them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.plans.incident_table import PUBLISHED_CTES, incident_table
from blotter.sources import tables


def weekly_forecast(incidents: DataFrame, last_day, blind: int = 4, history: int = 8) -> DataFrame:
    """(COMMUNITY, week_start, incidents, forecast) for the last ``blind`` weeks and the coming one.

    ``incidents`` has ID, COMMUNITY and day; weeks are blocks of seven days, the
    last of which ends on ``last_day``.  A forecast is the area's mean over
    ``history`` weeks, empty ones included: those before all blind weeks, or the
    latest ones for the coming week.
    """
    ago = F.floor(F.date_diff(F.lit(last_day), F.col("day")) / 7).cast("int")
    weeks = (incidents.groupBy("COMMUNITY", ago.alias("_ago")).agg(F.count_distinct("ID").alias("_n")))

    def total(first: int, past: int):
        return F.sum(F.when(F.col("_ago").between(first, past), F.col("_n")).otherwise(0))

    def week(number: int, count, mean):
        start = F.date_sub(F.lit(last_day), 7 * number + 6)
        return F.struct(start.alias("week_start"), count.cast("bigint").alias("incidents"), mean.alias("forecast"))

    before, latest = total(blind, blind + history - 1) / history, total(0, history - 1) / history
    rows = [week(-1, F.lit(None), latest), *(week(k, total(k, k), before) for k in range(blind))]
    return weeks.groupBy("COMMUNITY").agg(F.array(*rows).alias("_weeks")).select("COMMUNITY", F.inline("_weeks"))


def area_weekly_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next week's incidents of each area of the incident table; days after the last run day are left out."""
    run_day = tables.feed_runs(spark, root).agg(F.max("run_day")).first()[0]
    days = (incident_table(spark, root).select("ID", "COMMUNITY", F.try_to_date("Date", "yyyy-M-d").alias("day"))
            .filter(F.col("day") <= F.lit(run_day)))
    return weekly_forecast(days, days.agg(F.max("day")).first()[0] or run_day)


AREA_WEEKLY_FORECAST_SQL = PUBLISHED_CTES + """,
days AS (
  SELECT "ID", "COMMUNITY", CAST(strptime("Date", '%Y-%m-%d') AS DATE) AS day FROM published WHERE "Date" IS NOT NULL),
known AS (SELECT *, max(day) OVER () AS last_day FROM days WHERE day <= (SELECT max(run_day) FROM feed_runs)),
counts AS (
  SELECT "COMMUNITY", last_day, (last_day - day) // 7 AS ago, count(DISTINCT "ID") AS n FROM known GROUP BY ALL),
weeks AS (SELECT unnest(range(-1, 4)) AS week)
SELECT "COMMUNITY", last_day - CAST(7 * week + 6 AS INTEGER) AS week_start,
  CASE WHEN week >= 0 THEN CAST(coalesce(sum(n) FILTER (WHERE ago = week), 0) AS BIGINT) END AS incidents,
  coalesce(sum(n) FILTER (WHERE CASE WHEN week < 0 THEN ago BETWEEN 0 AND 7 ELSE ago BETWEEN 4 AND 11 END), 0) / 8.0 AS forecast
FROM counts CROSS JOIN weeks GROUP BY "COMMUNITY", last_day, week"""
