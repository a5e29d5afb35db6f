"""Checks and reports over each feed's current download (raw rows, all 30 text columns)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions import (
    exact_decimal,
    hours_between,
    id_order_key,
    normalize_type,
    parse_us_time,
    street_of,
)
from blotter.operators.counting import distinct_ids
from blotter.operators.ranking import exact_lower_median, id_starts
from blotter.operators.runs import current_attempts, current_rows
from blotter.plans.incident_table import CURRENT_RUNS_SQL, EVENT_TIME_SQL
from blotter.schemas import RAW_INCIDENT_COLUMNS
from blotter.sources import tables

#: Ranks of an ID that are held in one array.
RANKS_AT_ONCE = 10_000

CURRENT_CTES = "WITH " + CURRENT_RUNS_SQL


def current_download_rows(spark: SparkSession, root: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw rows of every incident feed's current download."""
    return current_rows(tables.incident_feed(spark, root), tables.feed_runs(spark, root), keep)


def block_top20(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` blocks with the most distinct incidents in the current downloads.

    The global ordering is a top-k (each partition keeps its best k), so only
    k rows per partition reach the final sort.
    """
    rows = current_download_rows(spark, root).filter(F.col("block").isNotNull())
    counts = distinct_ids(rows, ["block"], id_col="id")
    top = counts.orderBy(F.desc("incidents"), F.asc("block")).limit(k)
    w = Window.orderBy(F.desc("incidents"), F.asc("block"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "block", "incidents")


BLOCK_TOP20_SQL = CURRENT_CTES + """,
counts AS (SELECT block, count(DISTINCT id) AS incidents FROM current_rows WHERE block IS NOT NULL GROUP BY block)
SELECT CAST(row_number() OVER (ORDER BY incidents DESC, block) AS INTEGER) AS rank, block, incidents
FROM counts ORDER BY rank LIMIT 20"""


def _lag_rows(rows: DataFrame) -> DataFrame:
    """Rows with both times parseable, with lag_seconds = updated_on - Date."""
    timed = rows.withColumns({"_t0": parse_us_time("date"), "_t1": parse_us_time("updated_on")})
    return (timed.filter(F.col("_t0").isNotNull() & F.col("_t1").isNotNull())
            .withColumn("lag_seconds", F.timestamp_diff("SECOND", F.col("_t0"), F.col("_t1")))
            .withColumn("lag_hours", hours_between("_t1", "_t0")))


def report_lag_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 50/90/99th percentiles of hours from incident time to last update, per feed."""
    rows = current_download_rows(spark, root).select("feed", *RAW_INCIDENT_COLUMNS).distinct()
    lagged = _lag_rows(rows)
    q = F.percentile_approx("lag_hours", [0.5, 0.9, 0.99], accuracy)
    return (lagged.groupBy("feed").agg(F.count("*").alias("rows"), q.alias("_q"))
            .select("feed", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


_LAG_SQL = """
lagged AS (
  SELECT *, date_diff('second', t0, t1) / 3600.0 AS lag_hours FROM (
    SELECT *, """ + EVENT_TIME_SQL.format(c="date") + """ AS t0, """ + EVENT_TIME_SQL.format(c="updated_on") + """ AS t1
    FROM base) x WHERE t0 IS NOT NULL AND t1 IS NOT NULL)"""

REPORT_LAG_QUANTILES_SQL = CURRENT_CTES + """,
base AS (SELECT DISTINCT feed, """ + ", ".join(RAW_INCIDENT_COLUMNS) + """ FROM current_rows),""" + _LAG_SQL + """
SELECT feed, count(*) AS rows, quantile_disc(lag_hours, 0.5) AS p50, quantile_disc(lag_hours, 0.9) AS p90,
  quantile_disc(lag_hours, 0.99) AS p99 FROM lagged GROUP BY feed"""


def approx_top_streets(spark: SparkSession, root: str, min_share: float = 0.01, lg_k: int = 14) -> DataFrame:
    """Streets holding at least ``min_share`` of distinct incidents, with estimated counts.

    Distinct IDs per street and overall come from HLL sketches merged map-side;
    the cut is placed just below ``min_share`` (at 0.9 of it) so that sketch
    error cannot drop a qualifying street.  The overall estimate is one
    number, read from a one-row aggregate and applied as a literal.
    """
    rows = (current_download_rows(spark, root)
            .withColumn("street", street_of("block"))
            .filter(F.col("street").isNotNull()))
    est = F.hll_sketch_estimate(F.hll_sketch_agg("id", lg_k)).cast("double")
    total = rows.agg(est).first()[0] or 0.0
    return (rows.groupBy("street").agg(est.alias("approx_incidents"))
            .filter(F.col("approx_incidents") >= F.lit(total * 0.9 * min_share)))


APPROX_TOP_STREETS_SQL = CURRENT_CTES + """,
streets AS (SELECT substr(block, strpos(block, ' ') + 1) AS street, id FROM current_rows WHERE strpos(block, ' ') > 0),
counts AS (SELECT street, count(DISTINCT id) AS n FROM streets GROUP BY street)
SELECT street, CAST(n AS DOUBLE) AS approx_incidents FROM counts
WHERE n >= 0.01 * (SELECT count(DISTINCT id) FROM streets)"""


def report_lag_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Exact lower median and maximum hours from incident time to last update, per normalised type."""
    rows = current_download_rows(spark, root).select(*RAW_INCIDENT_COLUMNS).distinct()
    lagged = _lag_rows(rows).withColumn("primary_type", normalize_type("primary_type"))
    med = exact_lower_median(lagged, ["primary_type"], "lag_seconds")
    return med.select("primary_type", "rows", (F.col("median") / 3600.0).alias("median_lag_hours"),
                      (F.col("maximum") / 3600.0).alias("max_lag_hours"))


REPORT_LAG_BY_TYPE_SQL = CURRENT_CTES + """,
base AS (SELECT DISTINCT """ + ", ".join(RAW_INCIDENT_COLUMNS) + """ FROM current_rows),""" + _LAG_SQL + """,
typed AS (SELECT upper(trim(primary_type)) AS primary_type, lag_hours,
  row_number() OVER (PARTITION BY upper(trim(primary_type)) ORDER BY lag_hours) AS pos,
  count(*) OVER (PARTITION BY upper(trim(primary_type))) AS n FROM lagged)
SELECT primary_type, max(n) AS rows, max(CASE WHEN pos = CAST(ceil(n / 2.0) AS BIGINT) THEN lag_hours END) AS median_lag_hours,
  max(lag_hours) AS max_lag_hours FROM typed GROUP BY primary_type"""


def iucr_type_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Offence codes published under two or more normalised crime types."""
    rows = (current_download_rows(spark, root)
            .withColumn("type", normalize_type("primary_type"))
            .filter(F.col("iucr").isNotNull() & F.col("type").isNotNull()))
    per = rows.groupBy("iucr", "type").agg(F.count("*").alias("_n"))
    return (per.groupBy("iucr").agg(F.sort_array(F.collect_list("type")).alias("types"),
                                    F.sum("_n").alias("rows"))
            .filter(F.size("types") >= 2))


IUCR_TYPE_CONSISTENCY_SQL = CURRENT_CTES + """
SELECT iucr, list_sort(list(DISTINCT upper(trim(primary_type)))) AS types, count(*) AS rows
FROM current_rows WHERE iucr IS NOT NULL AND primary_type IS NOT NULL
GROUP BY iucr HAVING count(DISTINCT upper(trim(primary_type))) >= 2"""


def location_text_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Download rows whose own Location text is not '(lat, lon)' of their coordinates."""
    rows = current_download_rows(spark, root)
    expected = F.when(F.col("latitude").isNotNull() & F.col("longitude").isNotNull(),
                      F.concat(F.lit("("), F.col("latitude"), F.lit(", "), F.col("longitude"), F.lit(")")))
    return (rows.filter(~F.col("location").eqNullSafe(expected))
            .select("feed", "run_id", F.col("id").alias("ID"), "location", "latitude", "longitude"))


LOCATION_TEXT_MISMATCH_SQL = CURRENT_CTES + """
SELECT feed, run_id, id AS "ID", location, latitude, longitude FROM current_rows
WHERE location IS DISTINCT FROM (CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL
  THEN '(' || latitude || ', ' || longitude || ')' END)"""

# The city's bounding box, inclusive, in decimal degrees.
CITY_BOX = {"lat_min": "41.60", "lat_max": "42.05", "lon_min": "-87.95", "lon_max": "-87.50"}


def coordinate_bounds_check(spark: SparkSession, root: str, box: dict[str, str] = CITY_BOX) -> DataFrame:
    """Coordinates that are half missing, unreadable or outside the city's box."""
    rows = current_download_rows(spark, root).select("feed", F.col("id").alias("ID"), "latitude", "longitude")
    rows = rows.filter(F.col("latitude").isNotNull() | F.col("longitude").isNotNull()).distinct()
    lat, lon = exact_decimal("latitude", 38, 18), exact_decimal("longitude", 38, 18)

    def d(v):
        return F.lit(v).cast("decimal(38,18)")

    inside = (lat.between(d(box["lat_min"]), d(box["lat_max"])) & lon.between(d(box["lon_min"]), d(box["lon_max"])))
    problem = (F.when(F.col("latitude").isNull() | F.col("longitude").isNull(), "half_missing")
               .when(lat.isNull() | lon.isNull(), "unreadable")
               .when(~inside, "out_of_box"))
    return rows.withColumn("problem", problem).filter(F.col("problem").isNotNull())


COORDINATE_BOUNDS_CHECK_SQL = CURRENT_CTES + r""",
pts AS (SELECT DISTINCT feed, id AS "ID", latitude, longitude FROM current_rows
  WHERE latitude IS NOT NULL OR longitude IS NOT NULL),
checked AS (SELECT *, CASE
  WHEN latitude IS NULL OR longitude IS NULL THEN 'half_missing'
  WHEN NOT regexp_full_match(latitude, '[+-]?[0-9]+(\.[0-9]+)?') OR NOT regexp_full_match(longitude, '[+-]?[0-9]+(\.[0-9]+)?') THEN 'unreadable'
  WHEN NOT (CAST(latitude AS DECIMAL(18,12)) BETWEEN 41.60 AND 42.05 AND CAST(longitude AS DECIMAL(18,12)) BETWEEN -87.95 AND -87.50) THEN 'out_of_box'
  END AS problem FROM pts)
SELECT * FROM checked WHERE problem IS NOT NULL"""


def year_date_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose Year text differs from the year of their parsed incident time."""
    rows = current_download_rows(spark, root).withColumn("_t", parse_us_time("date")).filter(F.col("_t").isNotNull())
    rows = rows.withColumn("date_year", F.year("_t").cast("int"))
    differs = F.col("year").isNull() | (F.trim("year") != F.col("date_year").cast("string"))
    return (rows.filter(differs)
            .select("feed", F.col("id").alias("ID"), F.col("year").alias("year_text"), "date_year").distinct())


YEAR_DATE_MISMATCH_SQL = CURRENT_CTES + """,
timed AS (SELECT *, CAST(year(""" + EVENT_TIME_SQL.format(c="date") + """) AS INTEGER) AS date_year FROM current_rows)
SELECT DISTINCT feed, id AS "ID", year AS year_text, date_year FROM timed
WHERE date_year IS NOT NULL AND (year IS NULL OR trim(year) <> CAST(date_year AS VARCHAR))"""


def feed_overlap(spark: SparkSession, root: str) -> DataFrame:
    """IDs present in the current downloads of two or more feeds, and whether their rows agree."""
    rows = current_download_rows(spark, root)
    content = F.struct(*RAW_INCIDENT_COLUMNS)
    per = rows.select(F.col("id").alias("ID"), "feed", content.alias("_c")).distinct()
    return (per.groupBy("ID").agg(F.sort_array(F.collect_set("feed")).alias("feeds"),
                                  F.count_distinct("_c").alias("_versions"))
            .filter(F.size("feeds") >= 2)
            .select("ID", "feeds", (F.col("_versions") == 1).alias("same_content")))


FEED_OVERLAP_SQL = CURRENT_CTES + """
SELECT id AS "ID", list_sort(list(DISTINCT feed)) AS feeds,
  count(DISTINCT row(""" + ", ".join(RAW_INCIDENT_COLUMNS) + """)) = 1 AS same_content
FROM current_rows GROUP BY id HAVING count(DISTINCT feed) >= 2"""


def cap_per_feed(spark: SparkSession, root: str) -> DataFrame:
    """Each feed's current download cut to its row cap, first rows in a fixed order.

    Order: ID as a 64-bit integer (non-integers after, by text), then the 30 raw columns as text, of which the ID
    is the first.  Rows with the same ID are alike here, so their ranks follow from counts: an ID with ``n`` rows
    and ``before`` rows ahead of it holds the ranks behind ``before``.
    """
    rows = current_download_rows(spark, root)
    attempts = current_attempts(tables.feed_runs(spark, root)).select("feed", "run_id")
    caps = tables.feed_catalog(spark, root).select("feed", "row_limit")
    ranked = id_starts(rows, "feed", "id").join(F.broadcast(caps), "feed", "left")
    last = F.least(F.col("before") + F.col("n"), F.coalesce("row_limit", F.lit((1 << 63) - 1)))
    blocks = F.sequence(F.col("before") + 1, F.col("last"), F.lit(RANKS_AT_ONCE))
    return (ranked.withColumn("last", last).filter(F.col("before") < F.col("last"))
            .withColumn("_from", F.explode(blocks))
            .withColumn("row_rank", F.explode(F.sequence("_from", F.least("last", F.col("_from") + RANKS_AT_ONCE - 1))))
            .join(F.broadcast(attempts), "feed").select("feed", "run_id", F.col("id").alias("ID"), "row_rank"))


CAP_PER_FEED_SQL = CURRENT_CTES + """,
ranked AS (SELECT feed, run_id, id, row_number() OVER (PARTITION BY feed ORDER BY
  (CASE WHEN regexp_full_match(id, '[+-]?[0-9]+') THEN TRY_CAST(id AS BIGINT) END) IS NULL,
  CASE WHEN regexp_full_match(id, '[+-]?[0-9]+') THEN TRY_CAST(id AS BIGINT) END, id, """ + ", ".join(
    f"{c} NULLS FIRST" for c in RAW_INCIDENT_COLUMNS) + """) AS row_rank FROM current_rows)
SELECT r.feed, r.run_id, r.id AS "ID", r.row_rank FROM ranked r JOIN feed_catalog c ON c.feed = r.feed
WHERE c.row_limit IS NULL OR r.row_rank <= c.row_limit"""


def id_less(a, b):
    """a < b for incident IDs: as 64-bit integers when both are and differ ('7' and '07' don't), else as text."""
    an, bn = id_order_key(a).getField("n"), id_order_key(b).getField("n")
    return F.when(an != bn, an < bn).otherwise(a < b)


def near_duplicate_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of distinct IDs sharing block, IUCR code and parsed incident time.

    A self equi-join on (block, iucr, event_time) over distinct (key, ID)
    rows; only IDs that share a key meet, and each pair is kept once.
    """
    cand = (current_download_rows(spark, root)
            .select("block", "iucr", parse_us_time("date").alias("event_time"), F.col("id").alias("ID"))
            .filter(F.col("block").isNotNull() & F.col("iucr").isNotNull() & F.col("event_time").isNotNull())
            .distinct())
    a, b = cand.alias("a"), cand.alias("b")
    cond = [F.col("a.block") == F.col("b.block"), F.col("a.iucr") == F.col("b.iucr"),
            F.col("a.event_time") == F.col("b.event_time"), id_less(F.col("a.ID"), F.col("b.ID"))]
    return a.join(b, cond).select(F.col("a.ID").alias("id_a"), F.col("b.ID").alias("id_b"),
                                  F.col("a.block").alias("block"), F.col("a.iucr").alias("iucr"),
                                  F.col("a.event_time").alias("event_time"))


_ID_LONG_SQL = "CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS BIGINT) END"

NEAR_DUPLICATE_INCIDENTS_SQL = CURRENT_CTES + """,
cand AS (SELECT DISTINCT block, iucr, """ + EVENT_TIME_SQL.format(c="date") + """ AS event_time, id FROM current_rows)
SELECT a.id AS id_a, b.id AS id_b, a.block, a.iucr, a.event_time FROM cand a JOIN cand b
  ON a.block = b.block AND a.iucr = b.iucr AND a.event_time = b.event_time
WHERE a.event_time IS NOT NULL AND CASE WHEN """ + _ID_LONG_SQL.format(c="a.id") + " <> " + _ID_LONG_SQL.format(c="b.id") + " THEN " + _ID_LONG_SQL.format(c="a.id") + " < " + _ID_LONG_SQL.format(c="b.id") + " ELSE a.id < b.id END"


def feed_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Per incident feed: its current download, how stale it is and failed attempts since."""
    runs = tables.feed_runs(spark, root)
    feeds = tables.feed_catalog(spark, root).filter(F.col("kind") == "incidents").select("feed")
    cur = current_attempts(runs).select("feed", F.col("run_id").alias("current_run_id"),
                                        F.col("run_day").alias("current_day"), F.col("started_at").alias("_start"))
    last_day = runs.agg(F.max("run_day")).first()[0]
    failed = (runs.filter(F.col("status") != "success").alias("r")
              .join(cur.alias("c"), (F.col("r.feed") == F.col("c.feed")) & (F.col("r.started_at") > F.col("c._start")))
              .groupBy(F.col("r.feed").alias("feed")).agg(F.count("*").alias("failed_since")))
    newest = (current_rows(tables.incident_feed(spark, root), runs)
              .groupBy("feed").agg(F.max(F.to_date(parse_us_time("date"))).alias("newest_event_day")))
    out = feeds.join(cur, "feed", "left").join(failed, "feed", "left").join(newest, "feed", "left")
    return out.select("feed", "current_run_id", "current_day",
                      F.date_diff(F.lit(last_day), "current_day").cast("int").alias("lag_days"),
                      F.when(F.col("current_run_id").isNull(), F.lit(None).cast("bigint"))
                      .otherwise(F.coalesce("failed_since", F.lit(0))).cast("bigint").alias("failed_since"),
                      "newest_event_day")


FEED_FRESHNESS_SQL = CURRENT_CTES + """
SELECT c.feed, r.run_id AS current_run_id, r.run_day AS current_day,
  CAST((SELECT max(run_day) FROM feed_runs) - r.run_day AS INTEGER) AS lag_days,
  CASE WHEN r.run_id IS NOT NULL THEN (SELECT count(*) FROM feed_runs f WHERE f.feed = c.feed AND f.status <> 'success'
    AND f.started_at > r.started_at) END AS failed_since,
  (SELECT max(CAST(""" + EVENT_TIME_SQL.format(c="x.date") + """ AS DATE)) FROM current_rows x WHERE x.feed = c.feed) AS newest_event_day
FROM feed_catalog c LEFT JOIN current_runs r ON r.feed = c.feed WHERE c.kind = 'incidents'"""


def run_health(spark: SparkSession, root: str) -> DataFrame:
    """Per download attempt: outcome, duration, rows and distinct IDs delivered, and cap hit."""
    runs = tables.feed_runs(spark, root)
    per_id = tables.incident_feed(spark, root).groupBy("run_id", "id").agg(F.count("*").alias("_n"))
    delivered = per_id.groupBy("run_id").agg(F.sum("_n").alias("rows"), F.count("id").alias("ids"))
    caps = tables.feed_catalog(spark, root).select("feed", "row_limit")
    out = runs.join(delivered, "run_id", "left").join(F.broadcast(caps), "feed", "left")
    rows = F.coalesce("rows", F.lit(0)).cast("bigint")
    return out.select(
        "run_id", "feed", "run_day", "status",
        F.timestamp_diff("SECOND", F.col("started_at"), F.col("finished_at")).cast("bigint").alias("duration_seconds"),
        rows.alias("rows"), F.coalesce("ids", F.lit(0)).cast("bigint").alias("ids"),
        F.when(F.col("row_limit").isNotNull(), rows >= F.col("row_limit")).alias("at_cap"))


RUN_HEALTH_SQL = """
WITH d AS (SELECT run_id, count(*) AS rows, count(DISTINCT id) AS ids FROM incident_feed GROUP BY run_id)
SELECT r.run_id, r.feed, r.run_day, r.status, date_diff('second', r.started_at, r.finished_at) AS duration_seconds,
  coalesce(d.rows, 0) AS rows, coalesce(d.ids, 0) AS ids,
  CASE WHEN c.row_limit IS NOT NULL THEN coalesce(d.rows, 0) >= c.row_limit END AS at_cap
FROM feed_runs r LEFT JOIN d ON d.run_id = r.run_id LEFT JOIN feed_catalog c ON c.feed = r.feed"""
