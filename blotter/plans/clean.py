"""The analysis-ready incident table, and near repeats found in it.

The published table keeps what the feeds say, as text.  Here each incident has one
row with typed columns, times are read in both forms that the feeds use, and
incidents without a usable area number get the area that their coordinates lie in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import (
    EVENT_TIME_FORMAT,
    ISO_TIME_FORMAT,
    exact_decimal,
    is_false,
    is_true,
    lenient_int,
    normalize_type,
    parse_event_time,
    parse_us_time,
)
from blotter.operators.incidents import area_keys
from blotter.operators.spatial import locate_points, polygon_edges, readable_coordinate
from blotter.plans.downloads import CITY_BOX, current_download_rows
from blotter.plans.incident_table import CURRENT_RUNS_SQL, EVENT_TIME_SQL, LENIENT_KEY_SQL
from blotter.plans.spatial import POINTS_SQL
from blotter.schemas import RAW_INCIDENT_COLUMNS
from blotter.sources import tables

#: Columns up to the last one used; later ones only order rows that are alike in all of these.
_USED = RAW_INCIDENT_COLUMNS[: RAW_INCIDENT_COLUMNS.index("longitude") + 1]

NEAR_FEET = 1000
NEAR_HOURS = 336


def _time(c: str) -> Column:
    return parse_event_time(F.trim(c), (EVENT_TIME_FORMAT, ISO_TIME_FORMAT))


def latest_rows(rows: DataFrame) -> DataFrame:
    """One raw row per ID: that of the latest attempt (run_day, attempt, feed), then the one updated last.

    ``rows`` carry run_day and attempt.  Remaining ties go to the greatest text, column by column.
    """
    order = F.struct("run_day", "attempt", "feed", parse_us_time("updated_on").alias("_updated"), *_USED)
    return rows.groupBy("id").agg(F.max(order).alias("_row")).select("_row.*")


def typed_incidents(rows: DataFrame) -> DataFrame:
    """Raw rows with typed columns; text that can't be read is null.  Raw area and coordinate texts are kept."""
    flag = lambda c: F.when(is_true(c), True).when(is_false(c), False)
    number = lambda c: F.when(exact_decimal(c).isNotNull(), F.col(c).try_cast("double"))
    return rows.select(
        F.col("id").alias("ID"), "case_number", "iucr", _time("date").alias("occurred_at"),
        _time("updated_on").alias("updated_at"), flag("arrest").alias("arrest"), flag("domestic").alias("domestic"),
        normalize_type("primary_type").alias("primary_type"), number("latitude").alias("latitude"),
        number("longitude").alias("longitude"), "community_area", "x_coordinate", "y_coordinate",
        F.col("latitude").alias("lat_text"), F.col("longitude").alias("lon_text"))


def with_areas(incidents: DataFrame, areas: DataFrame) -> DataFrame:
    """``typed_incidents`` with area_key, area_source and community.

    The stated number counts if the lookup has it ('stated'); otherwise the area that holds the coordinates does
    ('coordinates').  Only points of the latter incidents are located.
    """
    names = area_keys(areas).groupBy("area_key").agg(F.min(F.trim("COMMUNITY")).alias("community"))
    known = names.select(F.col("area_key").alias("stated"))
    keyed = (incidents.withColumn("_area", lenient_int("community_area"))
             .join(known, F.col("_area") == F.col("stated"), "left")
             .withColumns({axis: F.when(F.col("stated").isNull(), readable_coordinate(text))
                           for axis, text in (("lon", "lon_text"), ("lat", "lat_text"))}))
    points = keyed.select("lon", "lat").filter("lon is not null and lat is not null")
    located = locate_points(points, polygon_edges(areas)).select("lon", "lat", F.col("area_key").alias("located"))
    source = F.when(F.col("stated").isNotNull(), "stated").when(F.col("located").isNotNull(), "coordinates")
    return (keyed.join(located, ["lon", "lat"], "left")
            .withColumns({"area_key": F.coalesce("stated", "located"), "area_source": source})
            .join(names, "area_key", "left"))


def clean_incident_table(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per incident of the current downloads, none dropped, with lost areas recovered."""
    rows = latest_rows(current_download_rows(spark, root, keep=("run_day", "attempt")))
    return with_areas(typed_incidents(rows), tables.area_lookup(spark, root)).select(
        "ID", "case_number", "iucr", "occurred_at", "updated_at", "arrest", "domestic", "primary_type", "latitude",
        "longitude", "area_key", "area_source", "community")


def in_city() -> Column:
    """Whether both coordinate texts of ``typed_incidents`` are readable and inside the city's box."""
    edge = lambda side: F.lit(CITY_BOX[side]).cast("decimal(38,18)")
    return (exact_decimal("lat_text", 38, 18).between(edge("lat_min"), edge("lat_max"))
            & exact_decimal("lon_text", 38, 18).between(edge("lon_min"), edge("lon_max")))


def near_repeats(events: DataFrame, feet: int = NEAR_FEET, hours: int = NEAR_HOURS) -> DataFrame:
    """For each event that follows others of its type close by: how many, and when the latest of them was.

    ``events`` has ID, primary_type, occurred_at, x and y (whole feet).  Space and time are cut into cells as large as the
    limits.  Each event is offered as an earlier neighbour to the cells around its own, now and one time slice
    later, so only events of adjacent cells meet; distance and delay are then checked exactly.
    """
    moment = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("occurred_at"))
    reach = hours * 3_600_000_000
    placed = events.withColumn("t", moment).withColumns({
        "cx": F.floor(F.col("x") / feet).cast("bigint"), "cy": F.floor(F.col("y") / feet).cast("bigint"),
        "slice": F.expr(f"(t - pmod(t, {reach})) div {reach}")})
    around = F.array(*(F.struct((F.col("cx") + i).alias("cx"), (F.col("cy") + j).alias("cy"), (F.col("slice") + k).alias("slice"))
                       for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (0, 1)))
    earlier = placed.select("primary_type", F.col("x").alias("x0"), F.col("y").alias("y0"), F.col("t").alias("t0"),
                            F.col("occurred_at").alias("_at"), F.explode(around).alias("_cell")).select("*", "_cell.*")
    apart = F.pow(F.col("x") - F.col("x0"), F.lit(2)) + F.pow(F.col("y") - F.col("y0"), F.lit(2))
    return (placed.join(earlier, ["primary_type", "cx", "cy", "slice"])
            .filter((F.col("t0") < F.col("t")) & (F.col("t") - F.col("t0") <= reach) & (apart <= feet * feet))
            .groupBy("ID", "primary_type", "occurred_at")
            .agg(F.count("*").alias("neighbours"), F.max("_at").alias("latest_neighbour_at")))


def near_repeat_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Incidents that follow others of the same type within 1,000 feet and 14 days.

    Incidents need a time, a type, a readable position in feet, and coordinates inside the city's box.
    """
    rows = latest_rows(current_download_rows(spark, root, keep=("run_day", "attempt")))
    feet = lambda c: F.when(F.col(c).rlike(r"^[+-]?[0-9]+\z"), F.col(c).try_cast("bigint"))
    events = (typed_incidents(rows).filter(in_city())
              .select("ID", "primary_type", "occurred_at", feet("x_coordinate").alias("x"), feet("y_coordinate").alias("y"))
              .dropna())
    return near_repeats(events)


_ISO_SQL = ("CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?') "
            "THEN TRY_CAST({c} AS TIMESTAMP) END")
_NUMBER_SQL = r"CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST({c} AS DOUBLE) END"
_FLAG_SQL = "CASE lower(trim({c})) WHEN 'true' THEN true WHEN 'false' THEN false END"


def time_sql(c: str) -> str:
    return f"coalesce({EVENT_TIME_SQL.format(c=f'trim({c})')}, {_ISO_SQL.format(c=f'trim({c})')})"


CHOSEN_SQL = """
chosen AS (SELECT * FROM (SELECT i.*, row_number() OVER (PARTITION BY id ORDER BY run_day DESC, attempt DESC, i.feed DESC,
  """ + EVENT_TIME_SQL.format(c="updated_on") + " DESC NULLS LAST, " + ", ".join(f"{c} DESC NULLS LAST" for c in RAW_INCIDENT_COLUMNS) + """) AS rk
  FROM incident_feed i JOIN current_runs c ON c.run_id = i.run_id) t WHERE rk = 1)"""

CLEAN_INCIDENT_TABLE_SQL = "WITH " + POINTS_SQL + "," + CURRENT_RUNS_SQL + "," + CHOSEN_SQL + """,
names AS (SELECT """ + LENIENT_KEY_SQL.format(c='"AREA_NUMBA"') + """ AS k, min(trim("COMMUNITY")) AS community FROM area_lookup GROUP BY 1),
keyed AS (SELECT c.*, n.k AS stated, l.b.k AS found FROM chosen c
  LEFT JOIN names n ON n.k = """ + LENIENT_KEY_SQL.format(c="c.community_area") + """
  LEFT JOIN located l ON regexp_full_match(c.latitude, '[+-]?[0-9]+(\\.[0-9]+)?') AND regexp_full_match(c.longitude, '[+-]?[0-9]+(\\.[0-9]+)?')
    AND l.py = TRY_CAST(c.latitude AS DECIMAL(18,14)) AND l.px = TRY_CAST(c.longitude AS DECIMAL(18,14)))
SELECT id AS "ID", case_number, iucr, """ + time_sql("date") + " AS occurred_at, " + time_sql("updated_on") + " AS updated_at, " + \
    _FLAG_SQL.format(c="arrest") + " AS arrest, " + _FLAG_SQL.format(c="domestic") + """ AS domestic,
  upper(trim(primary_type)) AS primary_type, """ + _NUMBER_SQL.format(c="latitude") + " AS latitude, " + _NUMBER_SQL.format(c="longitude") + """ AS longitude,
  coalesce(stated, found) AS area_key, CASE WHEN stated IS NOT NULL THEN 'stated' WHEN found IS NOT NULL THEN 'coordinates' END AS area_source,
  n.community FROM keyed LEFT JOIN names n ON n.k = coalesce(stated, found)"""

NEAR_REPEAT_INCIDENTS_SQL = "WITH " + CURRENT_RUNS_SQL + "," + CHOSEN_SQL + """,
events AS (SELECT id, upper(trim(primary_type)) AS kind, """ + time_sql("date") + """ AS at,
  CASE WHEN regexp_full_match(x_coordinate, '[+-]?[0-9]+') THEN TRY_CAST(x_coordinate AS BIGINT) END AS x,
  CASE WHEN regexp_full_match(y_coordinate, '[+-]?[0-9]+') THEN TRY_CAST(y_coordinate AS BIGINT) END AS y
  FROM chosen WHERE regexp_full_match(latitude, '[+-]?[0-9]+(\\.[0-9]+)?') AND regexp_full_match(longitude, '[+-]?[0-9]+(\\.[0-9]+)?')
  AND TRY_CAST(latitude AS DECIMAL(18,12)) BETWEEN 41.60 AND 42.05 AND TRY_CAST(longitude AS DECIMAL(18,12)) BETWEEN -87.95 AND -87.50)
SELECT a.id AS "ID", a.kind AS primary_type, a.at AS occurred_at, count(*) AS neighbours, max(b.at) AS latest_neighbour_at
FROM events a JOIN events b ON a.kind = b.kind AND b.at < a.at AND b.at >= a.at - INTERVAL 336 HOUR
  AND (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) <= 1000000
GROUP BY a.id, a.kind, a.at"""
