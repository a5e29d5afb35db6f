"""Incidents placed in community areas by their coordinates, and disagreements with the stated area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import strict_int
from blotter.operators.spatial import locate_points, polygon_edges, readable_coordinate
from blotter.plans.incident_table import current_incident_rows
from blotter.sources import tables

_READABLE = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def _readable_points(spark: SparkSession, root: str) -> DataFrame:
    rows = current_incident_rows(spark, root)
    both = F.col("latitude").rlike(_READABLE) & F.col("longitude").rlike(_READABLE)
    return rows.filter(both).withColumns({"lat": readable_coordinate("latitude"),
                                          "lon": readable_coordinate("longitude")})


def _locations(spark: SparkSession, root: str, pts: DataFrame) -> DataFrame:
    edges = polygon_edges(tables.area_lookup(spark, root))
    return locate_points(pts.select("lon", "lat"), edges)


def area_from_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct (feed, ID, latitude, longitude) with the area whose boundary holds the point."""
    pts = _readable_points(spark, root).select("feed", F.col("id").alias("ID"), "latitude", "longitude",
                                               "lat", "lon").distinct()
    located = _locations(spark, root, pts)
    out = pts.join(located, [pts["lon"].eqNullSafe(located["lon"]), pts["lat"].eqNullSafe(located["lat"])], "left")
    return out.select("feed", "ID", "latitude", "longitude", "area_key", "community")


def area_coordinate_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Incidents whose stated area number differs from the area their coordinates fall in."""
    pts = (_readable_points(spark, root)
           .withColumn("community_area", strict_int("community_area"))
           .filter(F.col("community_area").isNotNull())
           .select("feed", F.col("id").alias("ID"), "community_area", "lat", "lon").distinct())
    located = _locations(spark, root, pts)
    out = pts.join(located, [pts["lon"].eqNullSafe(located["lon"]), pts["lat"].eqNullSafe(located["lat"])], "left")
    out = out.select("feed", "ID", "community_area", F.col("area_key").alias("coordinate_area"))
    return out.filter(~F.col("community_area").eqNullSafe(F.col("coordinate_area"))).distinct()


# DuckDB statement of the same rule, with a range join on each edge's latitude span.
POINTS_SQL = r"""
geo AS (
  SELECT row_number() OVER () AS rid, """ + r"""TRY_CAST(regexp_extract("AREA_NUMBA", '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1) AS INTEGER) AS area_key,
    "COMMUNITY" AS community, upper(trim(the_geom)) AS g FROM area_lookup),
bodies AS (SELECT *, starts_with(g, 'MULTIPOLYGON') AS multi, regexp_extract(g, '^(MULTI)?POLYGON\s*\((.*)\)\s*$', 2) AS body
  FROM geo WHERE area_key IS NOT NULL),
polys AS (SELECT rid, area_key, community, multi, unnest(p) AS ptext, generate_subscripts(p, 1) AS pidx FROM (
  SELECT *, CASE WHEN multi THEN regexp_split_to_array(body, '\)\s*\)\s*,\s*\(\s*\(') ELSE [body] END AS p
  FROM bodies WHERE body <> '') t),
rings AS (SELECT rid, area_key, community, pidx, unnest(r) AS rtext, generate_subscripts(r, 1) AS ridx FROM (
  SELECT *, regexp_split_to_array(regexp_replace(ptext, CASE WHEN multi THEN '^\s*\(\s*\(|\)\s*\)\s*$' ELSE '^\s*\(|\)\s*$' END, '', 'g'),
    '\)\s*,\s*\(') AS r FROM polys) t),
pts AS (SELECT rid, area_key, community, pidx, ridx, unnest(q) AS ptext, generate_subscripts(q, 1) AS pos FROM (
  SELECT *, regexp_split_to_array(trim(rtext), '\s*,\s*') AS q FROM rings) t),
xy AS (SELECT *, regexp_split_to_array(trim(ptext), '\s+') AS v FROM pts),
parsed AS (SELECT *, len(v) = 2 AND regexp_full_match(v[1], '[+-]?[0-9]+(\.[0-9]+)?') AND regexp_full_match(v[2], '[+-]?[0-9]+(\.[0-9]+)?') AS ok,
  TRY_CAST(v[1] AS DECIMAL(18,14)) AS x, TRY_CAST(v[2] AS DECIMAL(18,14)) AS y,
  count(*) OVER (PARTITION BY rid, pidx, ridx) AS n FROM xy),
bad AS (SELECT DISTINCT rid FROM parsed WHERE NOT ok OR n < 4),
edges AS (SELECT * FROM (SELECT rid, pidx, area_key, community, x AS x1, y AS y1,
  lead(x) OVER (PARTITION BY rid, pidx, ridx ORDER BY pos) AS x2, lead(y) OVER (PARTITION BY rid, pidx, ridx ORDER BY pos) AS y2
  FROM parsed WHERE rid NOT IN (SELECT rid FROM bad)) t WHERE x2 IS NOT NULL),
cur AS (SELECT * FROM incident_feed WHERE run_id IN (SELECT run_id FROM (
  SELECT run_id, row_number() OVER (PARTITION BY feed ORDER BY run_day DESC, attempt DESC, run_id DESC) AS rk
  FROM feed_runs WHERE status = 'success') t WHERE rk = 1)),
readable AS (SELECT *, CAST(latitude AS DECIMAL(18,14)) AS py, CAST(longitude AS DECIMAL(18,14)) AS px FROM cur
  WHERE regexp_full_match(latitude, '[+-]?[0-9]+(\.[0-9]+)?') AND regexp_full_match(longitude, '[+-]?[0-9]+(\.[0-9]+)?')),
points AS (SELECT DISTINCT px, py FROM readable),
hits AS (SELECT p.px, p.py, e.rid, e.pidx, e.area_key, e.community,
  bool_or((x2 - x1) * (p.py - y1) - (y2 - y1) * (p.px - x1) = 0 AND p.px BETWEEN least(x1, x2) AND greatest(x1, x2)) AS on_edge,
  sum(CASE WHEN (y1 > p.py) <> (y2 > p.py) AND (CASE WHEN y2 > y1 THEN (x2 - x1) * (p.py - y1) - (y2 - y1) * (p.px - x1) > 0
    ELSE (x2 - x1) * (p.py - y1) - (y2 - y1) * (p.px - x1) < 0 END) THEN 1 ELSE 0 END) AS crossings
  FROM points p JOIN edges e ON p.py BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)
  GROUP BY p.px, p.py, e.rid, e.pidx, e.area_key, e.community),
located AS (SELECT px, py, min({'k': area_key, 'c': community}) AS b FROM hits WHERE on_edge OR crossings % 2 = 1 GROUP BY px, py)"""

AREA_FROM_COORDINATES_SQL = "WITH " + POINTS_SQL + """
SELECT DISTINCT r.feed, r.id AS "ID", r.latitude, r.longitude, l.b.k AS area_key, l.b.c AS community
FROM readable r LEFT JOIN located l ON l.px = r.px AND l.py = r.py"""

AREA_COORDINATE_MISMATCH_SQL = "WITH " + POINTS_SQL + """,
stated AS (SELECT r.*, CASE WHEN regexp_full_match(r.community_area, '[+-]?[0-9]+') THEN TRY_CAST(r.community_area AS INTEGER) END AS ca
  FROM readable r)
SELECT DISTINCT s.feed, s.id AS "ID", s.ca AS community_area, l.b.k AS coordinate_area
FROM stated s LEFT JOIN located l ON l.px = s.px AND l.py = s.py
WHERE s.ca IS NOT NULL AND s.ca IS DISTINCT FROM l.b.k"""
