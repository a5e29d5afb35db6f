"""Where each type of crime concentrates in a year, by comparing every city cell's surroundings with chance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import exact_decimal
from blotter.plans.clean import CHOSEN_SQL, in_city, latest_rows, time_sql, typed_incidents
from blotter.plans.downloads import current_download_rows
from blotter.plans.incident_table import CURRENT_RUNS_SQL

#: Scores from here on are unlikely to come from chance (two-sided, five percent).
SIGNIFICANT = 1.96


def _around(cells: DataFrame) -> DataFrame:
    """Each row given to its own cell and the eight touching it."""
    near = F.array(*(F.struct((F.col("lat_cell") + i).alias("lat_cell"), (F.col("lon_cell") + j).alias("lon_cell"))
                     for i in (-1, 0, 1) for j in (-1, 0, 1)))
    others = [c for c in cells.columns if c not in ("lat_cell", "lon_cell")]
    return cells.select(*others, F.inline(near))


def hotspots(events: DataFrame, least: float = SIGNIFICANT) -> DataFrame:
    """Cells whose neighbourhood holds more incidents of a type and year than chance gives, by the Getis-Ord Gi* score.

    ``events`` has primary_type, year, lat_cell and lon_cell, one row per incident.  The city is every cell with an
    event of any type or year; cells without one are neither scored nor counted as neighbours.  Events are reduced
    to counts per cell first, so everything after that is as small as the grid.
    """
    place, kind = ["lat_cell", "lon_cell"], ["primary_type", "year"]
    counts = events.groupBy(*kind, *place).agg(F.count("*").alias("incidents"))
    city = events.select(*place).distinct()
    cells = _around(city).groupBy(*place).agg(F.count("*").alias("w")).join(city, place)
    exact = F.col("incidents").cast("decimal(19,0)")
    spread = counts.groupBy(*kind).agg(F.sum(exact).alias("total"), F.sum(exact * exact).alias("squares"))
    spread = spread.join(city.agg(F.count("*").cast("decimal(9,0)").alias("n")))  # one row
    near = _around(counts).groupBy(*kind, *place).agg(F.sum("incidents").alias("nearby_incidents"))
    n, w, total = F.col("n").cast("double"), F.col("w").cast("double"), F.col("total").cast("double")
    # Both factors are whole numbers, so they are exactly zero where the score is undefined.
    variance = (F.col("n") * F.col("squares") - F.col("total") * F.col("total")).cast("double")
    divisor = F.sqrt(variance * F.try_divide(n * w - w * w, n - 1))
    scored = (near.join(cells, place).join(spread, kind)
              .withColumn("z_score", F.try_divide(n * F.col("nearby_incidents") - total * w, divisor))
              .filter(F.col("z_score") >= least))
    return scored.join(counts, [*kind, *place], "left").select(
        *kind, *place, F.coalesce("incidents", F.lit(0)).cast("bigint").alias("incidents"), "nearby_incidents", "z_score")


def crime_hotspots(spark: SparkSession, root: str, cells_per_degree: int = 100) -> DataFrame:
    """Hotspots of every crime type and year among the incidents of the current downloads.

    Incidents need a type, a time, and readable coordinates inside the city's box.
    """
    rows = latest_rows(current_download_rows(spark, root, keep=("run_day", "attempt")))
    cell = lambda c: F.floor(exact_decimal(c, 38, 18) * cells_per_degree).cast("bigint")
    events = typed_incidents(rows).filter(in_city()).select(
        "primary_type", F.year("occurred_at").alias("year"), cell("lat_text").alias("lat_cell"), cell("lon_text").alias("lon_cell"))
    return hotspots(events.dropna())


CRIME_HOTSPOTS_SQL = "WITH " + CURRENT_RUNS_SQL + "," + CHOSEN_SQL + """,
events AS (SELECT upper(trim(primary_type)) AS kind, year(""" + time_sql("date") + """) AS y,
  CAST(floor(TRY_CAST(latitude AS DECIMAL(18,12)) * 100) AS BIGINT) AS a, CAST(floor(TRY_CAST(longitude AS DECIMAL(18,12)) * 100) AS BIGINT) AS o
  FROM chosen WHERE regexp_full_match(latitude, '[+-]?[0-9]+(\\.[0-9]+)?') AND regexp_full_match(longitude, '[+-]?[0-9]+(\\.[0-9]+)?')
  AND TRY_CAST(latitude AS DECIMAL(18,12)) BETWEEN 41.60 AND 42.05 AND TRY_CAST(longitude AS DECIMAL(18,12)) BETWEEN -87.95 AND -87.50
  AND primary_type IS NOT NULL AND """ + time_sql("date") + """ IS NOT NULL),
city AS (SELECT DISTINCT a, o FROM events),
kinds AS (SELECT DISTINCT kind, y FROM events),
x AS (SELECT k.kind, k.y, c.a, c.o, count(e.kind) AS x FROM kinds k CROSS JOIN city c
  LEFT JOIN events e ON e.kind = k.kind AND e.y = k.y AND e.a = c.a AND e.o = c.o GROUP BY ALL),
stats AS (SELECT kind, y, avg(x) AS m, stddev_pop(x) AS s, count(*) AS n FROM x GROUP BY ALL),
near AS (SELECT p.kind, p.y, p.a, p.o, p.x, sum(q.x) AS nearby, count(*) AS w
  FROM x p JOIN x q ON q.kind = p.kind AND q.y = p.y AND abs(q.a - p.a) <= 1 AND abs(q.o - p.o) <= 1 GROUP BY ALL),
scored AS (SELECT near.*, CASE WHEN s > 0 AND n > 1 AND n > w THEN (nearby - m * w) / (s * sqrt((n * w - w * w) / (n - 1))) END AS z
  FROM near JOIN stats USING (kind, y))
SELECT kind AS primary_type, y AS year, a AS lat_cell, o AS lon_cell, x AS incidents, CAST(nearby AS BIGINT) AS nearby_incidents, z AS z_score
FROM scored WHERE z >= 1.96"""
