"""The flagship's intermediate steps as jobs of their own, over the current downloads.

Useful to inspect what each step does to the rows: binding and renaming,
deriving Date and Location, joining areas, landing, compaction, and the
strict integer decoding of the typed field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.incidents import (
    bind_area_columns,
    bind_incident_columns,
    derive_columns,
    join_areas,
    rename_columns,
)
from blotter.plans.incident_table import (
    AREAS_SQL,
    CURRENT_RUNS_SQL,
    DAY_SQL,
    INCIDENT_TABLE_SQL,
    STRICT_KEY_SQL,
    current_incident_rows,
    incident_table,
)
from blotter.plans.refresh import INCIDENTS, incident_feeds
from blotter.schemas import INCIDENT_COLUMNS, INCIDENT_RENAMES, RAW_INCIDENT_COLUMNS
from blotter.session import fresh_dir
from blotter.sinks.tables import compact, land_raw, read_raw, write_table
from blotter.sources import tables

RENAMED = [INCIDENT_RENAMES.get(c, c) for c in INCIDENT_COLUMNS]


def renamed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Current-download rows bound to the fixed schema by position and renamed (lineage kept)."""
    return bind_incident_columns(current_incident_rows(spark, root)).transform(rename_columns)


def derived_rows(spark: SparkSession, root: str) -> DataFrame:
    """Renamed rows with Date replaced by its day text and Location by 'lat,lon'."""
    return renamed_rows(spark, root).transform(derive_columns)


def joined_rows(spark: SparkSession, root: str) -> DataFrame:
    """Derived rows joined to the lookup: every column plus area_key and COMMUNITY."""
    return join_areas(derived_rows(spark, root), bind_area_columns(tables.area_lookup(spark, root)))


def typed_fields(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct area text with the value the CSV reader's integer decoder gives it."""
    texts = tables.incident_feed(spark, root).select(F.col("community_area").alias("text")).distinct()
    quoted = F.concat(F.lit('"'), F.replace(F.col("text"), F.lit('"'), F.lit('""')), F.lit('"'))
    decoded = F.from_csv(quoted, "v INT", {"escape": '"', "mode": "PERMISSIVE"}).getField("v")
    return texts.select(F.col("text").alias("community_area_text"),
                        F.when(F.col("text").isNotNull() & (F.col("text") != ""), decoded).alias("community_area"))


def land_raw_rows(spark: SparkSession, root: str) -> DataFrame:
    """Land the current downloads in a fresh raw zone and read the zone back."""
    zone = fresh_dir(spark, "raw")
    rows = current_incident_rows(spark, root)
    land_raw(rows, zone, INCIDENTS, incident_feeds(tables.feed_catalog(spark, root)))
    return read_raw(spark, zone, INCIDENTS).select(*rows.columns)


def compact_output(spark: SparkSession, root: str, num_files: int | None = None) -> DataFrame:
    """The incident table written in files sized to the data, or in ``num_files``, and read back."""
    target = fresh_dir(spark, "compact")
    write_table(compact(incident_table(spark, root), num_files), target)
    return spark.read.parquet(target)


_RENAMED_SQL = ", ".join(
    (STRICT_KEY_SQL.format(c=raw) if name == "community_area" else raw) + f' AS "{name}"'
    for raw, name in zip(RAW_INCIDENT_COLUMNS, RENAMED))

RENAMED_ROWS_SQL = "WITH " + CURRENT_RUNS_SQL + "\nSELECT run_id, feed, " + _RENAMED_SQL + " FROM current_rows"

_DERIVED_SQL = ", ".join(
    (STRICT_KEY_SQL.format(c=raw) if name == "community_area"
     else DAY_SQL.format(c=raw) if name == "Date"
     else "coalesce(latitude, 'None') || ',' || coalesce(longitude, 'None')" if name == "Location"
     else raw) + f' AS "{name}"'
    for raw, name in zip(RAW_INCIDENT_COLUMNS, RENAMED))

DERIVED_ROWS_SQL = "WITH " + CURRENT_RUNS_SQL + "\nSELECT run_id, feed, " + _DERIVED_SQL + " FROM current_rows"

JOINED_ROWS_SQL = "WITH " + CURRENT_RUNS_SQL + "," + AREAS_SQL + """,
derived AS (SELECT run_id, feed, """ + _DERIVED_SQL + """ FROM current_rows)
SELECT d.*, a.area_key, a."COMMUNITY" FROM derived d JOIN areas a ON d.community_area = a.area_key"""

TYPED_FIELDS_SQL = """
SELECT community_area AS community_area_text, """ + STRICT_KEY_SQL.format(c="community_area") + """ AS community_area
FROM (SELECT DISTINCT community_area FROM incident_feed) t"""

LAND_RAW_ROWS_SQL = "WITH " + CURRENT_RUNS_SQL + "\nSELECT * FROM current_rows"

COMPACT_OUTPUT_SQL = INCIDENT_TABLE_SQL
