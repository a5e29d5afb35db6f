"""The flagship job: the nine-column incident table from current downloads and the lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import incident_day_text, location_label
from blotter.operators.incidents import (
    area_keys,
    bind_area_columns,
    bind_incident_columns,
    derive_columns,
    join_areas,
    project_output,
    rename_columns,
)
from blotter.operators.runs import current_rows
from blotter.sinks.tables import publish_table
from blotter.sources import tables
from blotter.sources.csv import read_areas, read_incidents


def kept_rows(raw_rows: DataFrame, areas: DataFrame) -> DataFrame:
    """Download rows bound, renamed and joined to the lookup (all columns, plus COMMUNITY).

    These are exactly the rows the incident table publishes, before derivation.
    """
    bound = bind_incident_columns(raw_rows).transform(rename_columns)
    return join_areas(bound, bind_area_columns(areas))


def build_incident_table(raw_rows: DataFrame, areas: DataFrame) -> DataFrame:
    """Rename, join areas, derive Date and Location, project the nine columns."""
    return kept_rows(raw_rows, areas).transform(derive_columns).transform(project_output)


def current_incident_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows of every feed's current download."""
    return current_rows(tables.incident_feed(spark, root), tables.feed_runs(spark, root))


def incident_table(spark: SparkSession, root: str) -> DataFrame:
    """The published incident table for the stored tables under ``root``."""
    return build_incident_table(current_incident_rows(spark, root), tables.area_lookup(spark, root))


def published_incident_table(spark: SparkSession, root: str, name: str = "incidents") -> DataFrame:
    """The incident table published under a catalog name, replacing all rows there, and read back."""
    publish_table(incident_table(spark, root), name)
    return spark.table(name)


def table_published_twice(spark: SparkSession, root: str, name: str = "published_incidents") -> DataFrame:
    """The incident table under a warehouse name, published over the table of the run days before the last."""
    feed_rows, runs = tables.incident_feed(spark, root), tables.feed_runs(spark, root)
    last = runs.agg(F.max("run_day")).first()[0]
    earlier = current_rows(feed_rows, runs.filter(F.col("run_day") < last))
    publish_table(build_incident_table(earlier, tables.area_lookup(spark, root)), name)
    publish_table(incident_table(spark, root), name)
    return spark.table(name)


def current_kept_rows(spark: SparkSession, root: str) -> DataFrame:
    """Current-download rows that the incident table keeps, with all their columns."""
    return kept_rows(current_incident_rows(spark, root), tables.area_lookup(spark, root))


# DuckDB building blocks stating the same rules in SQL, used as test oracles.
CURRENT_RUNS_SQL = """
current_runs AS (
  SELECT run_id, feed, run_day, attempt, started_at FROM (
    SELECT *, row_number() OVER (PARTITION BY feed ORDER BY run_day DESC, attempt DESC, run_id DESC) AS rk
    FROM feed_runs WHERE status = 'success') t WHERE rk = 1),
current_rows AS (
  SELECT * FROM incident_feed WHERE run_id IN (SELECT run_id FROM current_runs))"""

STRICT_KEY_SQL = "CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS INTEGER) END"

LENIENT_KEY_SQL = r"""TRY_CAST(regexp_extract({c}, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1) AS INTEGER)"""

EVENT_TIME_SQL = (
    "CASE WHEN regexp_full_match({c}, '(0?[1-9]|1[0-2])/(0?[1-9]|[12][0-9]|3[01])/[0-9]{{4}} "
    "(0?[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] [AaPp][Mm]') "
    "THEN try_strptime({c}, '%m/%d/%Y %I:%M:%S %p') END"
)

DAY_SQL = "strftime(" + EVENT_TIME_SQL + ", '%Y-%-m-%-d')"

AREAS_SQL = """
areas AS (
  SELECT """ + LENIENT_KEY_SQL.format(c='"AREA_NUMBA"') + """ AS area_key, "COMMUNITY" FROM area_lookup)"""


def kept_and_published_sql(rows: str = "current_rows", suffix: str = "") -> str:
    """CTEs ``kept{suffix}`` (raw rows joined to areas) and ``published{suffix}`` (the nine columns)."""
    return f"""
kept{suffix} AS (
  SELECT r.*, a."COMMUNITY" FROM {rows} r
  JOIN areas a ON """ + STRICT_KEY_SQL.format(c="r.community_area") + f""" = a.area_key),
published{suffix} AS (
  SELECT id AS "ID", case_number, arrest AS "Arrest", domestic AS "Domestic", iucr AS "IUCR",
    """ + DAY_SQL.format(c="date") + f""" AS "Date", primary_type, "COMMUNITY",
    coalesce(latitude, 'None') || ',' || coalesce(longitude, 'None') AS "Location"
  FROM kept{suffix})"""


# WITH-clause prefix giving current_runs, current_rows, areas, kept and published.
PUBLISHED_CTES = "WITH " + CURRENT_RUNS_SQL + "," + AREAS_SQL + "," + kept_and_published_sql()

INCIDENT_TABLE_SQL = PUBLISHED_CTES + "\nSELECT * FROM published"


def build_from_scans(incidents: DataFrame, areas: DataFrame) -> DataFrame:
    """The incident table from scans already typed by the fixed schemas (``read_incidents``/``read_areas``)."""
    return (join_areas(rename_columns(incidents), areas)
            .transform(derive_columns).transform(project_output))


def incident_table_from_zone(spark: SparkSession, incidents_path: str, areas_path: str, **csv_options) -> DataFrame:
    """The incident table from incident and area CSV folders read with the fixed schemas."""
    return build_from_scans(read_incidents(spark, incidents_path, **csv_options),
                            read_areas(spark, areas_path, **csv_options))


def row_accounting(incidents: DataFrame, areas: DataFrame) -> DataFrame:
    """One row accounting for the flagship over typed scans.

    input_rows, null_key (no readable key), unknown_key (key no area has),
    output_rows (lookup repeats multiply), null_date, none_none ('None,None')
    and only_lon_missing (Location ends ',None' but does not start 'None').
    With unique area keys, input_rows = output_rows + null_key + unknown_key.
    """
    keys = area_keys(areas).groupBy("area_key").agg(F.count("*").alias("_m"))
    rows = incidents.join(F.broadcast(keys), incidents["Community Area"] == keys["area_key"], "left")
    m = F.coalesce(F.col("_m"), F.lit(0))
    loc = location_label("Latitude", "Longitude")

    def weighted(cond):
        return F.sum(F.when(cond, m).otherwise(0)).cast("bigint")

    return rows.agg(
        F.count("*").alias("input_rows"),
        F.sum(F.col("Community Area").isNull().cast("int")).cast("bigint").alias("null_key"),
        F.sum((F.col("Community Area").isNotNull() & F.col("_m").isNull()).cast("int")).cast("bigint")
        .alias("unknown_key"),
        weighted(F.lit(True)).alias("output_rows"),
        weighted(incident_day_text("Date").isNull()).alias("null_date"),
        weighted(loc == "None,None").alias("none_none"),
        weighted(loc.endswith(",None") & ~loc.startswith("None")).alias("only_lon_missing"))
