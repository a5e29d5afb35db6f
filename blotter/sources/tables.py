"""The ETL's stored tables: raw incident downloads, landed text, lookup and run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.schemas import RAW_INCIDENT_COLUMNS

INCIDENT_FEED = "incident_feed"
FEED_TEXT = "feed_text"
AREA_LOOKUP = "area_lookup"
FEED_CATALOG = "feed_catalog"
FEED_RUNS = "feed_runs"


# Declared schemas of the stored tables: reading with them skips the footer
# scan Spark otherwise runs to infer a schema, once per read.
STORED_SCHEMAS = {
    INCIDENT_FEED: "run_id bigint, feed int, " + ", ".join(f"{c} string" for c in RAW_INCIDENT_COLUMNS),
    FEED_TEXT: "file_id bigint, line_no int, run_id bigint, feed int, line string",
    AREA_LOOKUP: ", ".join(f"{c} string" for c in ("the_geom", "PERIMETER", "AREA", "COMAREA", "COMAREA_ID",
                                                    "AREA_NUMBA", "COMMUNITY", "AREA_NUM_1", "SHAPE_AREA",
                                                    "SHAPE_LEN")),
    FEED_CATALOG: "feed int, kind string, dataset string, uri string, row_limit int",
    FEED_RUNS: "run_id bigint, feed int, run_day date, attempt int, status string, started_at timestamp, "
               "finished_at timestamp",
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored table, ``<root>/<name>.parquet``, read with its declared schema."""
    reader = spark.read
    if name in STORED_SCHEMAS:
        reader = reader.schema(STORED_SCHEMAS[name])
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")


def incident_feed(spark: SparkSession, root: str) -> DataFrame:
    """Every row every download attempt delivered: run_id, feed and 30 text columns."""
    return read_table(spark, root, INCIDENT_FEED)


def feed_text(spark: SparkSession, root: str) -> DataFrame:
    """Landed CSV files, one physical line per row."""
    return read_table(spark, root, FEED_TEXT)


def area_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The community-area lookup as downloaded (10 text columns)."""
    return read_table(spark, root, AREA_LOOKUP)


def feed_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The feeds: number, kind, name, address and row cap."""
    return read_table(spark, root, FEED_CATALOG)


def feed_runs(spark: SparkSession, root: str) -> DataFrame:
    """The log of download attempts."""
    return read_table(spark, root, FEED_RUNS)
