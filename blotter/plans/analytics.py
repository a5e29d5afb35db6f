"""Reports over the published incident table: counts per area, day, type, hour and district.

All counts are of distinct incident IDs (see ``blotter.operators.counting``);
type spellings are folded with ``normalize_type``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions import exact_decimal, is_true, lenient_int, normalize_type, parse_us_time
from blotter.operators.counting import distinct_ids, share
from blotter.plans.incident_table import (
    EVENT_TIME_SQL,
    LENIENT_KEY_SQL,
    PUBLISHED_CTES,
    current_kept_rows,
    incident_table,
)
from blotter.sources import tables


def _arrests() -> dict:
    return {"arrests": is_true("Arrest")}


def incidents_by_area_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily incidents, arrests and domestic incidents per community area."""
    pub = incident_table(spark, root)
    flags = {"arrests": is_true("Arrest"), "domestic": is_true("Domestic")}
    return distinct_ids(pub, ["COMMUNITY", "Date"], flags).select(
        "COMMUNITY", "Date", "incidents", "arrests", "domestic")


INCIDENTS_BY_AREA_DAY_SQL = PUBLISHED_CTES + """
SELECT "COMMUNITY", "Date", count(DISTINCT "ID") AS incidents,
  count(DISTINCT CASE WHEN lower(trim("Arrest")) = 'true' THEN "ID" END) AS arrests,
  count(DISTINCT CASE WHEN lower(trim("Domestic")) = 'true' THEN "ID" END) AS domestic
FROM published GROUP BY ALL"""


def incidents_by_type_year(spark: SparkSession, root: str) -> DataFrame:
    """Yearly incidents, arrests and arrest rate per normalised crime type."""
    pub = incident_table(spark, root).withColumns({
        "primary_type": normalize_type("primary_type"),
        "year": F.substring("Date", 1, 4).try_cast("int"),
    })
    counts = distinct_ids(pub, ["primary_type", "year"], _arrests())
    return counts.select("primary_type", "year", "incidents", "arrests",
                         share("arrests", "incidents").alias("arrest_rate"))


INCIDENTS_BY_TYPE_YEAR_SQL = PUBLISHED_CTES + """
SELECT upper(trim(primary_type)) AS primary_type, TRY_CAST(substr("Date", 1, 4) AS INTEGER) AS year,
  count(DISTINCT "ID") AS incidents,
  count(DISTINCT CASE WHEN lower(trim("Arrest")) = 'true' THEN "ID" END) AS arrests,
  count(DISTINCT CASE WHEN lower(trim("Arrest")) = 'true' THEN "ID" END) / count(DISTINCT "ID") AS arrest_rate
FROM published GROUP BY ALL"""


def arrest_rate_by_area(spark: SparkSession, root: str) -> DataFrame:
    """Share of distinct incidents with an arrest, per community area."""
    counts = distinct_ids(incident_table(spark, root), ["COMMUNITY"], _arrests())
    return counts.select("COMMUNITY", "incidents", "arrests", share("arrests", "incidents").alias("arrest_rate"))


ARREST_RATE_BY_AREA_SQL = PUBLISHED_CTES + """
SELECT "COMMUNITY", count(DISTINCT "ID") AS incidents,
  count(DISTINCT CASE WHEN lower(trim("Arrest")) = 'true' THEN "ID" END) AS arrests,
  count(DISTINCT CASE WHEN lower(trim("Arrest")) = 'true' THEN "ID" END) / count(DISTINCT "ID") AS arrest_rate
FROM published GROUP BY ALL"""


def top_types_per_area(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The ``k`` most frequent crime types of each area (count desc, then type asc)."""
    pub = (incident_table(spark, root)
           .withColumn("primary_type", normalize_type("primary_type"))
           .filter(F.col("primary_type").isNotNull()))
    counts = distinct_ids(pub, ["COMMUNITY", "primary_type"])
    w = Window.partitionBy("COMMUNITY").orderBy(F.desc("incidents"), F.asc("primary_type"))
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= k)
            .select("COMMUNITY", "rank", "primary_type", "incidents"))


TOP_TYPES_PER_AREA_SQL = PUBLISHED_CTES + """,
counts AS (
  SELECT "COMMUNITY", upper(trim(primary_type)) AS primary_type, count(DISTINCT "ID") AS incidents
  FROM published WHERE primary_type IS NOT NULL GROUP BY ALL),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY "COMMUNITY" ORDER BY incidents DESC, primary_type) AS INTEGER) AS rank
  FROM counts)
SELECT "COMMUNITY", rank, primary_type, incidents FROM ranked WHERE rank <= 3"""


def area_daily_rolling(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Daily distinct incidents per area and the trailing ``days``-day total of (ID, day) pairs."""
    pub = (incident_table(spark, root)
           .withColumn("day", F.try_to_date("Date", "yyyy-M-d"))
           .filter(F.col("day").isNotNull()))
    daily = distinct_ids(pub, ["COMMUNITY", "day"])
    w = (Window.partitionBy("COMMUNITY").orderBy(F.unix_date("day"))
         .rangeBetween(-(days - 1), 0))
    return daily.select("COMMUNITY", "day", "incidents",
                        F.sum("incidents").over(w).cast("bigint").alias("incidents_7d"))


AREA_DAILY_ROLLING_SQL = PUBLISHED_CTES + """,
daily AS (
  SELECT "COMMUNITY", CAST(try_strptime("Date", '%Y-%m-%d') AS DATE) AS day, count(DISTINCT "ID") AS incidents
  FROM published WHERE "Date" IS NOT NULL GROUP BY ALL)
SELECT d."COMMUNITY", d.day, d.incidents,
  (SELECT sum(e.incidents) FROM daily e WHERE e."COMMUNITY" IS NOT DISTINCT FROM d."COMMUNITY"
     AND e.day BETWEEN d.day - INTERVAL 6 DAY AND d.day) AS incidents_7d
FROM daily d"""


def hour_of_day_profile(spark: SparkSession, root: str) -> DataFrame:
    """Distinct incidents per hour of day (0-23) and normalised type, over published rows."""
    rows = (current_kept_rows(spark, root)
            .withColumns({"hour": F.hour(parse_us_time("Date")),
                          "primary_type": normalize_type("primary_type")})
            .filter(F.col("hour").isNotNull()))
    return distinct_ids(rows, ["hour", "primary_type"]).select(
        F.col("hour").cast("int").alias("hour"), "primary_type", "incidents")


HOUR_OF_DAY_PROFILE_SQL = PUBLISHED_CTES + """,
timed AS (SELECT *, hour(""" + EVENT_TIME_SQL.format(c="date") + """) AS hr FROM kept)
SELECT CAST(hr AS INTEGER) AS hour, upper(trim(primary_type)) AS primary_type, count(DISTINCT id) AS incidents
FROM timed WHERE hr IS NOT NULL GROUP BY ALL"""


def monthly_trend_yoy(spark: SparkSession, root: str) -> DataFrame:
    """Distinct incidents per month (yyyy-MM) next to the same month a year earlier."""
    pub = (incident_table(spark, root)
           .withColumn("day", F.try_to_date("Date", "yyyy-M-d"))
           .filter(F.col("day").isNotNull())
           .withColumn("month", F.date_format("day", "yyyy-MM")))
    monthly = distinct_ids(pub, ["month"]).withColumn("idx", F.months_between(
        F.to_date(F.concat("month", F.lit("-01"))), F.lit("1970-01-01").cast("date")).cast("int"))
    prior = monthly.select((F.col("idx") + 12).alias("idx"), F.col("incidents").alias("prior_year_incidents"))
    return (monthly.join(prior, "idx", "left")
            .select("month", "incidents", "prior_year_incidents",
                    (F.col("incidents") - F.col("prior_year_incidents")).alias("change")))


MONTHLY_TREND_YOY_SQL = PUBLISHED_CTES + """,
monthly AS (
  SELECT strftime(try_strptime("Date", '%Y-%m-%d'), '%Y-%m') AS month, count(DISTINCT "ID") AS incidents
  FROM published WHERE "Date" IS NOT NULL GROUP BY ALL)
SELECT m.month, m.incidents, p.incidents AS prior_year_incidents, m.incidents - p.incidents AS change
FROM monthly m LEFT JOIN monthly p
  ON p.month = strftime(strptime(m.month || '-01', '%Y-%m-%d') - INTERVAL 1 YEAR, '%Y-%m')"""


def domestic_share_by_district(spark: SparkSession, root: str) -> DataFrame:
    """Share of distinct published incidents that are domestic, per police district."""
    rows = current_kept_rows(spark, root).withColumn(
        "district", F.nullif(F.trim("District"), F.lit("")))
    counts = distinct_ids(rows, ["district"], {"domestic": is_true("Domestic")})
    return counts.select("district", "incidents", "domestic", share("domestic", "incidents").alias("domestic_share"))


DOMESTIC_SHARE_BY_DISTRICT_SQL = PUBLISHED_CTES + """
SELECT nullif(trim(district), '') AS district, count(DISTINCT id) AS incidents,
  count(DISTINCT CASE WHEN lower(trim(domestic)) = 'true' THEN id END) AS domestic,
  count(DISTINCT CASE WHEN lower(trim(domestic)) = 'true' THEN id END) / count(DISTINCT id) AS domestic_share
FROM kept GROUP BY ALL"""


def area_rank(spark: SparkSession, root: str) -> DataFrame:
    """Community areas dense-ranked by distinct published incidents (most first).

    The window runs over one row per area, so its single partition stays small.
    """
    counts = distinct_ids(incident_table(spark, root), ["COMMUNITY"])
    w = Window.orderBy(F.desc("incidents"))
    return counts.select("COMMUNITY", "incidents", F.dense_rank().over(w).cast("int").alias("rank"))


AREA_RANK_SQL = PUBLISHED_CTES + """,
counts AS (SELECT "COMMUNITY", count(DISTINCT "ID") AS incidents FROM published GROUP BY ALL)
SELECT "COMMUNITY", incidents, CAST(dense_rank() OVER (ORDER BY incidents DESC) AS INTEGER) AS rank FROM counts"""


SQUARE_FEET_PER_MILE = 5280 ** 2


def area_incident_density(spark: SparkSession, root: str) -> DataFrame:
    """Published incidents per square mile in each community area, from the lookup's areas in square feet.

    Lookup rows that repeat a key under one name count once, with the largest area.
    """
    size = F.when(F.col("SHAPE_AREA").rlike(r"^[+-]?[0-9]+(\.[0-9]+)?\z"), F.col("SHAPE_AREA").cast("double"))
    areas = tables.area_lookup(spark, root).select("COMMUNITY", lenient_int("AREA_NUMBA").alias("_key"), size.alias("_size"))
    miles = (areas.filter(F.col("_key").isNotNull()).groupBy("COMMUNITY", "_key").agg(F.max("_size").alias("_size"))
             .groupBy(F.col("COMMUNITY").alias("_name")).agg((F.sum("_size") / SQUARE_FEET_PER_MILE).alias("_miles")))
    counts = distinct_ids(incident_table(spark, root), ["COMMUNITY"])
    return (counts.join(miles, F.col("COMMUNITY").eqNullSafe(F.col("_name")), "left")
            .withColumn("square_miles", F.when(F.col("_miles") > 0, F.col("_miles")))
            .select("COMMUNITY", "incidents", "square_miles",
                    (F.col("incidents") / F.col("square_miles")).alias("incidents_per_square_mile")))


AREA_INCIDENT_DENSITY_SQL = PUBLISHED_CTES + """,
counts AS (SELECT "COMMUNITY", count(DISTINCT "ID") AS incidents FROM published GROUP BY ALL),
sizes AS (SELECT "COMMUNITY", """ + LENIENT_KEY_SQL.format(c='"AREA_NUMBA"') + """ AS k, max(CASE WHEN
    regexp_full_match("SHAPE_AREA", '[+-]?[0-9]+([.][0-9]+)?') THEN CAST("SHAPE_AREA" AS DOUBLE) END) AS size
  FROM area_lookup GROUP BY ALL HAVING k IS NOT NULL),
miles AS (SELECT "COMMUNITY", nullif(greatest(sum(size) / 27878400, 0), 0) AS square_miles FROM sizes GROUP BY ALL)
SELECT c."COMMUNITY", incidents, square_miles, incidents / square_miles AS incidents_per_square_mile
FROM counts c LEFT JOIN miles m ON c."COMMUNITY" IS NOT DISTINCT FROM m."COMMUNITY"
"""


def approx_distinct_cases_by_area(spark: SparkSession, root: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct case numbers per area from mergeable HLL sketches.

    Sketches aggregate map-side, so no case number is shuffled; with
    ``lg_k=14`` the relative error is under 1% and small counts are exact.
    """
    pub = incident_table(spark, root)
    return pub.groupBy("COMMUNITY").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("case_number", lg_k)).cast("double").alias("approx_cases"))


APPROX_DISTINCT_CASES_BY_AREA_SQL = PUBLISHED_CTES + """
SELECT "COMMUNITY", CAST(count(DISTINCT case_number) AS DOUBLE) AS approx_cases FROM published GROUP BY ALL"""


def incident_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Distinct incidents and arrests by (area, type), area, type and overall.

    Rows are first reduced to one per (area, type, ID); the grouping sets then
    keep the ID in every set, so each level counts an ID once.
    """
    pub = incident_table(spark, root).withColumn("primary_type", normalize_type("primary_type"))
    per_id = pub.groupBy("COMMUNITY", "primary_type", "ID").agg(
        F.max(F.coalesce(is_true("Arrest"), F.lit(False)).cast("int")).alias("arrest"))
    sets = [["COMMUNITY", "primary_type", "ID"], ["COMMUNITY", "ID"], ["primary_type", "ID"], ["ID"]]
    levels = per_id.groupingSets(sets, "COMMUNITY", "primary_type", "ID").agg(
        F.max("arrest").alias("arrest"), F.grouping_id().alias("gid"))
    counts = levels.groupBy("gid", "COMMUNITY", "primary_type").agg(
        F.count("ID").alias("incidents"),
        F.coalesce(F.sum(F.when(F.col("ID").isNotNull(), F.col("arrest"))), F.lit(0)).cast("bigint").alias("arrests"))
    level = (F.when(F.col("gid") == 0, "area_type").when(F.col("gid") == 2, "area")
             .when(F.col("gid") == 4, "type").otherwise("all"))
    return counts.select(level.alias("level"), "COMMUNITY", "primary_type", "incidents", "arrests")


INCIDENT_ROLLUP_SQL = PUBLISHED_CTES + """,
typed AS (SELECT "COMMUNITY", upper(trim(primary_type)) AS primary_type, "ID",
  lower(trim("Arrest")) = 'true' AS arrest FROM published)
SELECT CASE grouping("COMMUNITY", primary_type) WHEN 0 THEN 'area_type' WHEN 1 THEN 'area'
  WHEN 2 THEN 'type' ELSE 'all' END AS level, "COMMUNITY", primary_type,
  count(DISTINCT "ID") AS incidents, count(DISTINCT CASE WHEN arrest THEN "ID" END) AS arrests
FROM typed GROUP BY GROUPING SETS (("COMMUNITY", primary_type), ("COMMUNITY"), (primary_type), ())"""


def grid_hotspots(spark: SparkSession, root: str, cells_per_degree: int = 100) -> DataFrame:
    """Distinct published incidents per grid cell of 1/``cells_per_degree`` degree.

    Cells are floor(coordinate x cells_per_degree) on the exact decimal value.
    """
    rows = current_kept_rows(spark, root).withColumns({
        "lat": exact_decimal("Latitude", 38, 18), "lon": exact_decimal("Longitude", 38, 18)})
    cells = rows.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()).withColumns({
        "lat_cell": F.floor(F.col("lat") * cells_per_degree).cast("bigint"),
        "lon_cell": F.floor(F.col("lon") * cells_per_degree).cast("bigint")})
    return distinct_ids(cells, ["lat_cell", "lon_cell"]).select("lat_cell", "lon_cell", "incidents")


GRID_HOTSPOTS_SQL = PUBLISHED_CTES + """
SELECT CAST(floor(CAST(latitude AS DECIMAL(18,12)) * 100) AS BIGINT) AS lat_cell,
  CAST(floor(CAST(longitude AS DECIMAL(18,12)) * 100) AS BIGINT) AS lon_cell, count(DISTINCT id) AS incidents
FROM kept WHERE regexp_full_match(latitude, '[+-]?[0-9]+(\\.[0-9]+)?')
  AND regexp_full_match(longitude, '[+-]?[0-9]+(\\.[0-9]+)?') GROUP BY ALL"""
