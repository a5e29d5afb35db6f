"""Value rules shown on their own: each distinct raw text once with what the job makes of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import format_day, lenient_int, location_label, normalize_type, parse_us_time, strict_int
from blotter.plans.incident_table import EVENT_TIME_SQL, LENIENT_KEY_SQL, STRICT_KEY_SQL
from blotter.sources import tables


def decode_community_area(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct incident area text with its strict integer reading."""
    texts = tables.incident_feed(spark, root).select(F.col("community_area").alias("community_area_text")).distinct()
    return texts.withColumn("community_area", strict_int("community_area_text"))


DECODE_COMMUNITY_AREA_SQL = """
SELECT community_area AS community_area_text, """ + STRICT_KEY_SQL.format(c="community_area") + """ AS community_area
FROM (SELECT DISTINCT community_area FROM incident_feed) t"""


def coerce_area_key(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct lookup key text with its lenient integer reading."""
    texts = tables.area_lookup(spark, root).select(F.col("AREA_NUMBA").alias("area_numba")).distinct()
    return texts.withColumn("area_key", lenient_int("area_numba"))


COERCE_AREA_KEY_SQL = """
SELECT "AREA_NUMBA" AS area_numba, """ + LENIENT_KEY_SQL.format(c='"AREA_NUMBA"') + """ AS area_key
FROM (SELECT DISTINCT "AREA_NUMBA" FROM area_lookup) t"""


def incident_day(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct incident time text, parsed, with the unpadded day the table publishes."""
    texts = tables.incident_feed(spark, root).select(F.col("date").alias("date_text")).distinct()
    timed = texts.withColumn("event_time", parse_us_time("date_text"))
    return timed.withColumn("day", format_day("event_time"))


INCIDENT_DAY_SQL = """
SELECT date AS date_text, """ + EVENT_TIME_SQL.format(c="date") + """ AS event_time,
  strftime(""" + EVENT_TIME_SQL.format(c="date") + """, '%Y-%-m-%-d') AS day
FROM (SELECT DISTINCT date FROM incident_feed) t"""


def location_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct (latitude, longitude) text pair with its published label."""
    pairs = tables.incident_feed(spark, root).select("latitude", "longitude").distinct()
    return pairs.withColumn("location", location_label("latitude", "longitude"))


LOCATION_LABELS_SQL = """
SELECT latitude, longitude, coalesce(latitude, 'None') || ',' || coalesce(longitude, 'None') AS location
FROM (SELECT DISTINCT latitude, longitude FROM incident_feed) t"""


def primary_type_variants(spark: SparkSession, root: str) -> DataFrame:
    """Crime-type spellings that differ from their normalised form, with row counts."""
    rows = tables.incident_feed(spark, root).filter(F.col("primary_type").isNotNull())
    counts = rows.groupBy(F.col("primary_type").alias("raw")).agg(F.count("*").alias("rows"))
    return (counts.withColumn("normalized", normalize_type("raw"))
            .filter(F.col("raw") != F.col("normalized")).select("raw", "normalized", "rows"))


PRIMARY_TYPE_VARIANTS_SQL = """
SELECT primary_type AS raw, upper(trim(primary_type)) AS normalized, count(*) AS rows FROM incident_feed
WHERE primary_type IS NOT NULL AND primary_type <> upper(trim(primary_type)) GROUP BY primary_type"""

# Leading or trailing white space (Java's \\s class).
_EDGE_SPACE = r"^\s+|\s+$"


def area_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Lookup rows whose name is not already trimmed and upper-cased."""
    areas = tables.area_lookup(spark, root).filter(F.col("COMMUNITY").isNotNull())
    norm = F.upper(F.regexp_replace("COMMUNITY", _EDGE_SPACE, ""))
    return (areas.select(F.col("AREA_NUMBA").alias("area_numba"), F.col("COMMUNITY").alias("community"),
                         norm.alias("normalized"))
            .filter(F.col("community") != F.col("normalized")))


AREA_NAME_VARIANTS_SQL = r"""
SELECT "AREA_NUMBA" AS area_numba, "COMMUNITY" AS community,
  upper(regexp_replace("COMMUNITY", '^\s+|\s+$', '', 'g')) AS normalized
FROM area_lookup WHERE "COMMUNITY" IS NOT NULL
  AND "COMMUNITY" <> upper(regexp_replace("COMMUNITY", '^\s+|\s+$', '', 'g'))"""


def area_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Lookup keys held by several rows (they multiply incidents) and rows with no readable key."""
    areas = tables.area_lookup(spark, root).withColumn("area_key", lenient_int("AREA_NUMBA"))
    grouped = areas.groupBy("area_key").agg(
        F.count("*").alias("rows"),
        F.sort_array(F.collect_set("AREA_NUMBA")).alias("texts"),
        F.sort_array(F.collect_set("COMMUNITY")).alias("names"))
    return grouped.filter((F.col("rows") >= 2) | F.col("area_key").isNull())


AREA_KEY_CONFLICTS_SQL = """
WITH k AS (SELECT *, """ + LENIENT_KEY_SQL.format(c='"AREA_NUMBA"') + """ AS area_key FROM area_lookup)
SELECT area_key, count(*) AS rows,
  coalesce(list_sort(list(DISTINCT "AREA_NUMBA") FILTER (WHERE "AREA_NUMBA" IS NOT NULL)), []) AS texts,
  coalesce(list_sort(list(DISTINCT "COMMUNITY") FILTER (WHERE "COMMUNITY" IS NOT NULL)), []) AS names
FROM k GROUP BY area_key HAVING count(*) >= 2 OR area_key IS NULL"""
