"""Validation of the current downloads: what the incident table drops, and why.

Reasons follow the incident table's rules: the strict incident key, the
lenient lookup key and the incident-time format.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import parse_us_time, strict_int
from blotter.operators.incidents import area_keys, bind_area_columns
from blotter.plans.incident_table import (
    AREAS_SQL,
    CURRENT_RUNS_SQL,
    EVENT_TIME_SQL,
    STRICT_KEY_SQL,
    build_incident_table,
    current_incident_rows,
)
from blotter.sinks.tables import write_table
from blotter.session import fresh_dir
from blotter.sources import tables

REASONS = ["key_missing", "key_invalid", "key_unknown", "date_missing", "date_invalid"]


def key_multiplicity(areas: DataFrame) -> DataFrame:
    """Lookup rows per readable key: (area_key, matches).  One row per key, so its size is the lookup's."""
    return area_keys(bind_area_columns(areas)).groupBy("area_key").agg(F.count("*").alias("matches"))


def with_reasons(rows: DataFrame, areas: DataFrame) -> DataFrame:
    """Raw incident rows with ``reasons`` (array, fixed order) and ``matches`` (lookup rows joined).

    The lookup side is one row per key, broadcast, so rows are not multiplied.
    """
    keyed = rows.withColumn("_key", strict_int("community_area"))
    keyed = keyed.join(F.broadcast(key_multiplicity(areas)), keyed["_key"] == F.col("area_key"), "left")
    ca, date = F.col("community_area"), F.col("date")
    checks: list[tuple[str, Column]] = [
        ("key_missing", ca.isNull() | (ca == "")),
        ("key_invalid", ca.isNotNull() & (ca != "") & F.col("_key").isNull()),
        ("key_unknown", F.col("_key").isNotNull() & F.col("area_key").isNull()),
        ("date_missing", date.isNull() | (date == "")),
        ("date_invalid", date.isNotNull() & (date != "") & parse_us_time(date).isNull()),
    ]
    tags = [F.when(cond, F.lit(name)) for name, cond in checks]
    return keyed.withColumns({
        "reasons": F.filter(F.array(*tags), lambda x: x.isNotNull()),
        "matches": F.coalesce("matches", F.lit(0)),
    }).drop("_key", "area_key")


def split_quarantine(rows: DataFrame, areas: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good rows, quarantined rows with reasons); good rows go on to the incident table."""
    checked = with_reasons(rows, areas)
    good = checked.filter(F.size("reasons") == 0).drop("reasons", "matches")
    bad = checked.filter(F.size("reasons") > 0).select(
        "feed", "run_id", F.col("id").alias("ID"), F.col("community_area").alias("community_area_text"),
        F.col("date").alias("date_text"), "reasons")
    return good, bad


def quarantine_bad_incidents(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Split the current downloads: bad rows to a quarantine, which is returned, the others to the incident table.

    They are the tables ``<out>/quarantine`` and ``<out>/incidents``.
    """
    areas = tables.area_lookup(spark, root)
    good, bad = split_quarantine(current_incident_rows(spark, root), areas)
    out = out or fresh_dir(spark, "validated")
    write_table(bad, f"{out}/quarantine")
    write_table(build_incident_table(good, areas), f"{out}/incidents")
    return spark.read.parquet(f"{out}/quarantine")


def quarantine_sql(rows_cte: str) -> str:
    """DuckDB statement of the quarantine over the rows a ``current_rows`` CTE defines."""
    return "WITH " + rows_cte + "," + AREAS_SQL + """,
keys AS (SELECT DISTINCT area_key FROM areas WHERE area_key IS NOT NULL),
k AS (SELECT r.*, """ + STRICT_KEY_SQL.format(c="r.community_area") + """ AS key FROM current_rows r),
tagged AS (SELECT feed, run_id, id AS "ID", community_area AS community_area_text, date AS date_text,
  list_filter([
    CASE WHEN community_area IS NULL OR community_area = '' THEN 'key_missing' END,
    CASE WHEN community_area <> '' AND key IS NULL THEN 'key_invalid' END,
    CASE WHEN key IS NOT NULL AND key NOT IN (SELECT area_key FROM keys) THEN 'key_unknown' END,
    CASE WHEN date IS NULL OR date = '' THEN 'date_missing' END,
    CASE WHEN date <> '' AND (""" + EVENT_TIME_SQL.format(c="date") + """) IS NULL THEN 'date_invalid' END],
    lambda x: x IS NOT NULL) AS reasons
  FROM k)
SELECT * FROM tagged WHERE len(reasons) > 0"""


QUARANTINE_BAD_INCIDENTS_SQL = quarantine_sql(CURRENT_RUNS_SQL)


def incident_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per feed's current download: rows read, keys lost by cause, rows published, derived gaps."""
    rows = current_incident_rows(spark, root)
    checked = with_reasons(rows, tables.area_lookup(spark, root))
    m = F.col("matches")

    def n(cond: Column) -> Column:
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    def weighted(cond: Column) -> Column:
        return F.sum(F.when(cond, m).otherwise(0)).cast("bigint")

    has = F.array_contains
    lat, lon = F.col("latitude"), F.col("longitude")
    return checked.groupBy("feed", "run_id").agg(
        F.count("*").alias("input_rows"),
        n(has("reasons", "key_missing")).alias("null_key"),
        n(has("reasons", "key_invalid")).alias("bad_key"),
        n(has("reasons", "key_unknown")).alias("unknown_key"),
        weighted(F.lit(True)).alias("output_rows"),
        weighted(parse_us_time("date").isNull()).alias("null_date"),
        weighted(lat.isNull() & lon.isNull()).alias("none_none"),
        weighted(lat.isNotNull() & lon.isNull()).alias("only_lon_missing"))


INCIDENT_QUALITY_REPORT_SQL = "WITH " + CURRENT_RUNS_SQL + "," + AREAS_SQL + """,
mult AS (SELECT area_key, count(*) AS m FROM areas WHERE area_key IS NOT NULL GROUP BY area_key),
k AS (SELECT r.*, """ + STRICT_KEY_SQL.format(c="r.community_area") + """ AS key FROM current_rows r),
j AS (SELECT k.*, coalesce(mult.m, 0) AS m, mult.area_key FROM k LEFT JOIN mult ON mult.area_key = k.key)
SELECT feed, run_id, count(*) AS input_rows,
  count(*) FILTER (WHERE community_area IS NULL OR community_area = '') AS null_key,
  count(*) FILTER (WHERE community_area <> '' AND key IS NULL) AS bad_key,
  count(*) FILTER (WHERE key IS NOT NULL AND area_key IS NULL) AS unknown_key,
  CAST(sum(m) AS BIGINT) AS output_rows,
  CAST(coalesce(sum(m) FILTER (WHERE (""" + EVENT_TIME_SQL.format(c="date") + """) IS NULL), 0) AS BIGINT) AS null_date,
  CAST(coalesce(sum(m) FILTER (WHERE latitude IS NULL AND longitude IS NULL), 0) AS BIGINT) AS none_none,
  CAST(coalesce(sum(m) FILTER (WHERE latitude IS NOT NULL AND longitude IS NULL), 0) AS BIGINT) AS only_lon_missing
FROM j GROUP BY feed, run_id"""


def orphan_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Readable incident keys that no lookup row has: rows, distinct IDs and feeds per key."""
    rows = current_incident_rows(spark, root).withColumn("community_area", strict_int("community_area"))
    rows = rows.filter(F.col("community_area").isNotNull())
    known = key_multiplicity(tables.area_lookup(spark, root)).select(F.col("area_key").alias("community_area"))
    orphans = rows.join(F.broadcast(known), "community_area", "left_anti")
    per_id = orphans.groupBy("community_area", "id", "feed").agg(F.count("*").alias("_n"))
    return per_id.groupBy("community_area").agg(
        F.sum("_n").cast("bigint").alias("rows"), F.count_distinct("id").alias("ids"),
        F.sort_array(F.collect_set("feed")).alias("feeds"))


ORPHAN_INCIDENTS_SQL = "WITH " + CURRENT_RUNS_SQL + "," + AREAS_SQL + """,
k AS (SELECT r.*, """ + STRICT_KEY_SQL.format(c="r.community_area") + """ AS key FROM current_rows r)
SELECT key AS community_area, count(*) AS rows, count(DISTINCT id) AS ids, list_sort(list(DISTINCT feed)) AS feeds
FROM k WHERE key IS NOT NULL AND key NOT IN (SELECT area_key FROM areas WHERE area_key IS NOT NULL)
GROUP BY key"""
