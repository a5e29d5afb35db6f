"""Column profiles of downloads, so that drift in a feed shows before its rows are published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.runs import success_attempts, success_rows
from blotter.schemas import RAW_INCIDENT_COLUMNS
from blotter.sources import tables


def column_profile(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One row for each ``key`` value and column: rows, nulls, blanks, distinct values and the most frequent one.

    Equal texts are counted before the shuffle, so a value that most rows hold
    costs one row per task.  Among equally frequent texts the smallest is the top value.
    """
    texts = rows.select(key, *columns).unpivot(key, columns, "column_name", "_text")
    counts = texts.groupBy(key, "column_name", "_text").agg(F.count("*").alias("_n"))
    text, n = F.col("_text"), F.col("_n")
    blank = text.rlike(r"^[\x20\x09-\x0D]*\z")
    top = F.min(F.when(text.isNotNull(), F.struct((-n).alias("n"), text.alias("text"))))
    profile = counts.groupBy(key, "column_name").agg(
        F.sum(n).alias("rows"),
        F.sum(F.when(text.isNull(), n).otherwise(0)).alias("nulls"),
        F.sum(F.when(blank, n).otherwise(0)).alias("blanks"),
        F.count(text).alias("distinct_values"), top.alias("_top"))
    return profile.select("*", F.col("_top.text").alias("top_value"),
                          F.coalesce(-F.col("_top.n"), F.lit(0)).cast("bigint").alias("top_rows")).drop("_top")


def download_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """The 30 raw columns of every successful download, profiled."""
    runs = tables.feed_runs(spark, root)
    profile = column_profile(success_rows(tables.incident_feed(spark, root), runs), "run_id", list(RAW_INCIDENT_COLUMNS))
    return profile.join(F.broadcast(success_attempts(runs).select("run_id", "feed")), "run_id").select(
        "run_id", "feed", "column_name", "rows", "nulls", "blanks", "distinct_values", "top_value", "top_rows")


DOWNLOAD_COLUMN_PROFILE_SQL = r"""
WITH texts AS (
  SELECT run_id, column_name, v FROM (SELECT run_id, """ + ", ".join(RAW_INCIDENT_COLUMNS) + r""" FROM incident_feed)
  UNPIVOT INCLUDE NULLS (v FOR column_name IN (""" + ", ".join(RAW_INCIDENT_COLUMNS) + r"""))),
ranked AS (
  SELECT run_id, column_name, v, count(*) AS n,
    row_number() OVER (PARTITION BY run_id, column_name ORDER BY v IS NULL, count(*) DESC, v) AS place
  FROM texts GROUP BY run_id, column_name, v)
SELECT run_id, r.feed, column_name, CAST(sum(n) AS BIGINT) AS rows,
  CAST(coalesce(sum(n) FILTER (WHERE v IS NULL), 0) AS BIGINT) AS nulls,
  CAST(coalesce(sum(n) FILTER (WHERE regexp_full_match(v, '[\x20\x09-\x0D]*')), 0) AS BIGINT) AS blanks,
  count(v) AS distinct_values, max(v) FILTER (WHERE place = 1) AS top_value,
  coalesce(max(n) FILTER (WHERE place = 1 AND v IS NOT NULL), 0) AS top_rows
FROM ranked JOIN feed_runs r USING (run_id) WHERE r.status = 'success' GROUP BY run_id, r.feed, column_name"""
