"""Point-in-polygon assignment of incidents to community areas, exactly, as a Spark join.

Area boundaries arrive as WKT text.  They are parsed with Spark string
functions into edges (one row per polygon side), and each edge is indexed
by the latitude bands it crosses.  A point meets only the edges of its own
band (an equi-join), and the even-odd rule over those edges -- a ray cast
towards increasing longitude -- decides inside; a point on an edge counts
as inside.

Most points need no test of their own.  A grid divides the map into cells, and
where no edge crosses a cell, all its points lie in the same areas as its centre:
only the centre is tested, once for all of them.  Points in cells that an edge
crosses are tested one by one.

Coordinates have 17 decimals, more than a double can tell apart.  Differences
along an edge (of less than 10 degrees) and their products then stay exact within
Spark's 38-digit decimals, and no rounding decides a boundary case.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions import lenient_int

COORD = "decimal(20,17)"
_DIFFERENCE = "decimal(18,17)"

# Text of one number inside WKT: optional sign, digits, optional fraction.
_NUMBER = r"[+-]?[0-9]+(\.[0-9]+)?"

# Latitude bands per degree used to index edges.
BANDS_PER_DEGREE = 1000

# Grid cells per degree; half a cell is an exact decimal.
CELLS_PER_DEGREE = 200


def _coord(c: Column) -> Column:
    return F.when(c.rlike(f"^{_NUMBER}\\z"), c.try_cast(COORD))


def polygon_edges(areas: DataFrame, bands_per_degree: int = BANDS_PER_DEGREE) -> DataFrame:
    """Edges of every readable POLYGON / MULTIPOLYGON of the lookup, indexed by latitude band.

    Rows: area_key, community, poly (polygon id), x1, y1, x2, y2 (lon/lat),
    band.  Lookup rows whose key is unreadable or whose geometry is not
    readable WKT are left out.
    """
    geom = F.upper(F.trim(F.col("the_geom")))
    rows = (areas.select(lenient_int("AREA_NUMBA").alias("area_key"), F.col("COMMUNITY").alias("community"),
                         geom.alias("g"), F.xxhash64(*areas.columns).alias("row_id"))
            .filter(F.col("area_key").isNotNull()))
    rows = rows.withColumns({
        "multi": F.col("g").startswith("MULTIPOLYGON"),
        "body": F.regexp_extract("g", r"^(MULTI)?POLYGON\s*\((.*)\)\s*$", 2),
    }).filter(F.col("body") != "")
    polys = F.when(F.col("multi"), F.split("body", r"\)\s*\)\s*,\s*\(\s*\(")).otherwise(F.array("body"))
    rows = rows.select("area_key", "community", "row_id", "multi", F.posexplode(polys).alias("pidx", "ptext"))
    strip = F.when(F.col("multi"), r"^\s*\(\s*\(|\)\s*\)\s*$").otherwise(r"^\s*\(|\)\s*$")
    rings = F.split(F.regexp_replace("ptext", strip, ""), r"\)\s*,\s*\(")
    rows = rows.select("area_key", "community", "row_id", "pidx", F.posexplode(rings).alias("ridx", "rtext"))
    pts = rows.select("area_key", "community", "row_id", "pidx", "ridx",
                      F.posexplode(F.split(F.trim("rtext"), r"\s*,\s*")).alias("pos", "ptext"))
    xy = F.split(F.trim("ptext"), r"\s+")
    pts = pts.withColumns({"x": _coord(F.get(xy, 0)), "y": _coord(F.get(xy, 1)),
                           "_ok": (F.size(xy) == 2) & F.get(xy, 0).rlike(f"^{_NUMBER}\\z")
                           & F.get(xy, 1).rlike(f"^{_NUMBER}\\z")})
    ring = Window.partitionBy("row_id", "pidx", "ridx")
    pts = pts.withColumns({"_n": F.count("*").over(ring),
                           "x2": F.lead("x").over(ring.orderBy("pos")), "y2": F.lead("y").over(ring.orderBy("pos"))})
    bad = pts.filter(~F.col("_ok") | (F.col("_n") < 4)).select("row_id").distinct()
    edges = (pts.join(F.broadcast(bad), "row_id", "left_anti")
             .filter(F.col("x2").isNotNull())
             .select("area_key", "community", F.struct("row_id", "pidx").alias("poly"),
                     F.col("x").alias("x1"), F.col("y").alias("y1"), "x2", "y2"))
    lo = F.floor(F.least("y1", "y2") * bands_per_degree).cast("bigint")
    hi = F.floor(F.greatest("y1", "y2") * bands_per_degree).cast("bigint")
    return edges.withColumn("band", F.explode(F.sequence(lo, hi)))


def _cell(c) -> Column:
    return F.floor(c * CELLS_PER_DEGREE).cast("bigint")


def _centre(cell: str) -> Column:
    return ((2 * F.col(cell) + 1).cast("decimal(18,0)") * F.lit(Decimal(1) / (2 * CELLS_PER_DEGREE))).cast(COORD)


def crossed_cells(edges: DataFrame) -> DataFrame:
    """(cx, cy): the grid cells that an edge runs through, and some right beside it.

    Column by column, an edge crosses the cells between its heights at the column's two sides; one more on either
    side makes up for rounding.
    """
    sides = edges.select("x1", "y1", "x2", "y2").distinct()
    x1, y1, x2, y2 = (F.col(c).cast("double") * CELLS_PER_DEGREE for c in ("x1", "y1", "x2", "y2"))
    columns = sides.withColumn("cx", F.explode(F.sequence(_cell(F.least("x1", "x2")), _cell(F.greatest("x1", "x2")))))
    height = [F.when(x1 == x2, y).otherwise(y1 + (y2 - y1) * (F.greatest(F.least(F.col("cx") + k, F.greatest(x1, x2)),
                                                                       F.least(x1, x2)) - x1) / (x2 - x1))
              for k, y in ((0, y1), (1, y2))]
    low, high = (F.floor(f(*height)).cast("bigint") for f in (F.least, F.greatest))
    return columns.select("cx", F.explode(F.sequence(low - 1, high + 1)).alias("cy")).distinct()


def _areas_holding(points: DataFrame, edges: DataFrame) -> DataFrame:
    """For each point (px, py) inside some polygon or on its edge: the smallest area key, and its name."""
    j = points.withColumn("band", F.floor(F.col("py") * BANDS_PER_DEGREE).cast("bigint")).join(edges, "band")
    x1, y1, x2, y2, px, py = (F.col(c) for c in ("x1", "y1", "x2", "y2", "px", "py"))
    straddles = (y1 > py) != (y2 > py)
    beside = px.between(F.least(x1, x2), F.greatest(x1, x2))
    gap = lambda a, b: (a - b).try_cast(_DIFFERENCE)
    cross = gap(x2, x1) * gap(py, y1) - gap(y2, y1) * gap(px, x1)
    # Only beside an edge does the product decide; left of it the ray always meets the edge, right of it never.
    side = F.when(beside, F.when(y2 > y1, cross > 0).otherwise(cross < 0)).otherwise(px < x1)
    on_edge = beside & py.between(F.least(y1, y2), F.greatest(y1, y2)) & (cross == 0)
    holding = (j.groupBy("px", "py", "poly", "area_key", "community")
               .agg(F.max(F.coalesce(on_edge, F.lit(False))).alias("_on"),
                    F.sum((straddles & side).cast("int")).alias("_crossings"))
               .filter(F.col("_on") | (F.col("_crossings") % 2 == 1)))
    best = holding.groupBy("px", "py").agg(F.min("area_key").alias("area_key"),
                                           F.min(F.struct("area_key", "community")).alias("_b"))
    return best.select("px", "py", "area_key", F.col("_b.community").alias("community"))


def locate_points(points: DataFrame, edges: DataFrame, lon: str = "lon", lat: str = "lat") -> DataFrame:
    """For each distinct (lon, lat) point: the smallest area key whose polygon holds it, and its name.

    ``points`` has decimal columns ``lon`` and ``lat`` (``readable_coordinate``); the result has one row per
    distinct point with area_key and community (null when no polygon holds it).
    """
    pts = (points.select(F.col(lon).alias("_x"), F.col(lat).alias("_y")).distinct()
           .withColumns({"cx": _cell(F.col("_x")), "cy": _cell(F.col("_y"))})
           .join(crossed_cells(edges).withColumn("crossed", F.lit(True)), ["cx", "cy"], "left")
           .withColumns({"px": F.when(F.col("crossed"), F.col("_x")).otherwise(_centre("cx")),
                         "py": F.when(F.col("crossed"), F.col("_y")).otherwise(_centre("cy"))}))
    held = _areas_holding(pts.select("px", "py").filter("px is not null and py is not null").distinct(), edges)
    return (pts.join(held, ["px", "py"], "left")
            .select(F.col("_x").alias(lon), F.col("_y").alias(lat), "area_key", "community"))


def readable_coordinate(c) -> Column:
    """Decimal coordinate of text that is a plain decimal number (else null)."""
    return _coord(F.col(c) if isinstance(c, str) else c)
