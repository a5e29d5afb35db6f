"""Change history across successful downloads: versions, deletes, late data and diffs.

A feed's successful attempts are ordered by run_day then attempt (``seq``);
every download is a full snapshot of its feed, so comparing consecutive
snapshots per (feed, ID) gives inserts, updates and deletes.  All steps are
grouped by (feed, ID) or by content, never by feed alone, so work spreads
over the incidents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions import id_order_key, is_false, is_true, parse_us_time
from blotter.operators.runs import attempt_order, current_attempts, current_rows, rows_of, success_rows
from blotter.plans.incident_table import (
    AREAS_SQL,
    CURRENT_RUNS_SQL,
    EVENT_TIME_SQL,
    build_incident_table,
    kept_and_published_sql,
)
from blotter.schemas import OUTPUT_COLUMNS, RAW_INCIDENT_COLUMNS
from blotter.sources import tables

RAW = RAW_INCIDENT_COLUMNS

SUCCESS_SQL = """
succ_runs AS (SELECT *, row_number() OVER (PARTITION BY feed ORDER BY run_day, attempt, run_id) AS seq
  FROM feed_runs WHERE status = 'success'),
succ_rows AS (SELECT f.*, s.run_day, s.attempt, s.seq FROM incident_feed f JOIN succ_runs s ON s.run_id = f.run_id)"""

HISTORY_CTES = "WITH " + CURRENT_RUNS_SQL + "," + SUCCESS_SQL


def _inputs(spark: SparkSession, root: str):
    return tables.incident_feed(spark, root), tables.feed_runs(spark, root)


def _sequenced_rows(spark: SparkSession, root: str) -> DataFrame:
    feed_rows, runs = _inputs(spark, root)
    return rows_of(feed_rows, attempt_order(runs).drop("feed"), keep=("run_day", "attempt", "seq"))


def latest_incident_version(spark: SparkSession, root: str) -> DataFrame:
    """One latest version per ID over all successful downloads, flagged if still current.

    The latest row is the greatest by (run_day, attempt, feed, parsed
    updated_on, 30 columns); a max over a struct is a partial aggregate, so
    no ID's history is gathered in one place.
    """
    feed_rows, runs = _inputs(spark, root)
    succ = success_rows(feed_rows, runs, keep=("run_day", "attempt"))
    order = F.struct("run_day", "attempt", "feed", parse_us_time("updated_on").alias("_upd"),
                     *RAW, "run_id")
    latest = succ.groupBy("id").agg(F.max(order).alias("_v")).select("_v.*")
    current = current_rows(feed_rows, runs).select("feed", "id").distinct().withColumn("in_current", F.lit(True))
    out = latest.join(current, ["feed", "id"], "left")
    return out.select(F.col("id").alias("ID"), "feed", "run_id", "updated_on", "arrest", "primary_type",
                      "community_area", F.coalesce("in_current", F.lit(False)).alias("in_current"))


LATEST_INCIDENT_VERSION_SQL = HISTORY_CTES + """,
ranked AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY run_day DESC, attempt DESC, feed DESC,
  """ + EVENT_TIME_SQL.format(c="updated_on") + """ DESC NULLS LAST, """ + ", ".join(f"{c} DESC NULLS LAST" for c in RAW) + """) AS rk
  FROM succ_rows)
SELECT id AS "ID", feed, run_id, updated_on, arrest, primary_type, community_area,
  EXISTS (SELECT 1 FROM current_rows c WHERE c.feed = ranked.feed AND c.id = ranked.id) AS in_current
FROM ranked WHERE rk = 1"""


def deleted_incidents(spark: SparkSession, root: str) -> DataFrame:
    """(feed, ID) once delivered successfully but missing from the feed's current download."""
    feed_rows, runs = _inputs(spark, root)
    seen = (success_rows(feed_rows, runs, keep=("run_day",))
            .groupBy("feed", "id").agg(F.max("run_day").alias("last_seen")))
    current = current_rows(feed_rows, runs).select("feed", "id").distinct()
    return seen.join(current, ["feed", "id"], "left_anti").select("feed", F.col("id").alias("ID"), "last_seen")


DELETED_INCIDENTS_SQL = HISTORY_CTES + """
SELECT feed, id AS "ID", max(run_day) AS last_seen FROM succ_rows s
WHERE NOT EXISTS (SELECT 1 FROM current_rows c WHERE c.feed = s.feed AND c.id = s.id)
GROUP BY feed, id"""


def late_arrivals(spark: SparkSession, root: str, min_delay_days: int = 30) -> DataFrame:
    """Incidents first delivered more than ``min_delay_days`` after they happened."""
    feed_rows, runs = _inputs(spark, root)
    succ = success_rows(feed_rows, runs, keep=("run_day", "attempt"))
    per_attempt = succ.groupBy("feed", "id", "run_day", "attempt").agg(
        F.min(F.to_date(parse_us_time("date"))).alias("event_day"))
    first = per_attempt.groupBy("feed", "id").agg(F.min(F.struct("run_day", "attempt", "event_day")).alias("_f"))
    out = first.select("feed", F.col("id").alias("ID"), F.col("_f.event_day").alias("event_day"),
                       F.col("_f.run_day").alias("first_seen"))
    out = out.withColumn("delay_days", F.date_diff("first_seen", "event_day").cast("int"))
    return out.filter(F.col("event_day").isNotNull() & (F.col("delay_days") > min_delay_days))


LATE_ARRIVALS_SQL = HISTORY_CTES + """,
first_attempt AS (SELECT feed, id, arg_min(seq, seq) AS seq, min(run_day) AS first_seen FROM succ_rows GROUP BY feed, id),
ev AS (SELECT s.feed, s.id, f.first_seen, min(CAST(""" + EVENT_TIME_SQL.format(c="s.date") + """ AS DATE)) AS event_day
  FROM succ_rows s JOIN first_attempt f ON f.feed = s.feed AND f.id = s.id AND f.seq = s.seq GROUP BY ALL)
SELECT feed, id AS "ID", event_day, first_seen, CAST(first_seen - event_day AS INTEGER) AS delay_days FROM ev
WHERE event_day IS NOT NULL AND first_seen - event_day > 30"""


def case_number_reuse(spark: SparkSession, root: str) -> DataFrame:
    """Case numbers held by two or more distinct IDs across successful downloads."""
    feed_rows, runs = _inputs(spark, root)
    pairs = (success_rows(feed_rows, runs).filter(F.col("case_number").isNotNull())
             .select("case_number", "id").distinct())
    grouped = pairs.groupBy("case_number").agg(
        F.sort_array(F.collect_list(F.struct(id_order_key("id").alias("k"), F.col("id")))).alias("_ids"))
    return (grouped.withColumn("n_ids", F.size("_ids").cast("bigint")).filter(F.col("n_ids") >= 2)
            .select("case_number", "n_ids", F.transform("_ids", lambda x: x["id"]).alias("ids")))


_ID_LONG_SQL = "CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS BIGINT) END"

CASE_NUMBER_REUSE_SQL = HISTORY_CTES + """,
pairs AS (SELECT DISTINCT case_number, id FROM succ_rows WHERE case_number IS NOT NULL)
SELECT case_number, count(*) AS n_ids,
  list(id ORDER BY (""" + _ID_LONG_SQL.format(c="id") + """) IS NULL, """ + _ID_LONG_SQL.format(c="id") + """, id) AS ids
FROM pairs GROUP BY case_number HAVING count(*) >= 2"""


def arrest_flip_updates(spark: SparkSession, root: str) -> DataFrame:
    """(feed, ID, attempt) where the arrest flag went from false to true since the previous success."""
    seqd = _sequenced_rows(spark, root)
    state = seqd.groupBy("feed", "id", "seq", "run_day", "run_id").agg(
        F.max(F.coalesce(is_true("arrest"), F.lit(False))).alias("_t"),
        F.max(F.coalesce(is_false("arrest"), F.lit(False))).alias("_f"))
    shows = state.withColumn("_shows", F.when(F.col("_t"), F.lit("true")).when(F.col("_f"), F.lit("false")))
    prev = shows.select("feed", "id", (F.col("seq") + 1).alias("seq"), F.col("_shows").alias("_prev"))
    flips = shows.join(prev, ["feed", "id", "seq"]).filter((F.col("_shows") == "true") & (F.col("_prev") == "false"))
    return flips.select("feed", F.col("id").alias("ID"), F.col("run_day").alias("flip_day"), "run_id")


ARREST_FLIP_UPDATES_SQL = HISTORY_CTES + """,
st AS (SELECT feed, id, seq, run_day, run_id,
  CASE WHEN bool_or(lower(trim(arrest)) = 'true') THEN 'true' WHEN bool_or(lower(trim(arrest)) = 'false') THEN 'false' END AS shows
  FROM succ_rows GROUP BY ALL)
SELECT a.feed, a.id AS "ID", a.run_day AS flip_day, a.run_id FROM st a JOIN st b
  ON a.feed = b.feed AND a.id = b.id AND b.seq = a.seq - 1
WHERE a.shows = 'true' AND b.shows = 'false'"""


def _snapshot_pairs(runs: DataFrame) -> DataFrame:
    """Per feed, its current attempt (side 'cur') and the success attempt before it ('prev')."""
    order = attempt_order(runs)
    last = order.groupBy("feed").agg(F.max("seq").alias("_last"))
    tagged = order.join(last, "feed").withColumn(
        "side", F.when(F.col("seq") == F.col("_last"), "cur").when(F.col("seq") == F.col("_last") - 1, "prev"))
    return tagged.filter(F.col("side").isNotNull() & (F.col("_last") >= 2)).select("run_id", "side")


def snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Inserted, deleted and updated IDs between each feed's current and previous success download.

    An ID's content is its set of distinct rows; sets are compared by
    counting rows present on one side, both sides or the other, so no set is
    ever materialised as an array.
    """
    feed_rows, runs = _inputs(spark, root)
    rows = rows_of(feed_rows, _snapshot_pairs(runs), keep=("side",)).select("feed", "side", *RAW).distinct()
    per_row = rows.groupBy("feed", *RAW).agg(
        F.max((F.col("side") == "cur").cast("int")).alias("_c"), F.max((F.col("side") == "prev").cast("int")).alias("_p"))
    per_id = per_row.groupBy("feed", "id").agg(
        F.sum("_c").alias("_nc"), F.sum("_p").alias("_np"), F.sum(F.col("_c") * F.col("_p")).alias("_nb"))
    change = (F.when(F.col("_np") == 0, "insert").when(F.col("_nc") == 0, "delete")
              .when((F.col("_nc") != F.col("_nb")) | (F.col("_np") != F.col("_nb")), "update"))
    return (per_id.withColumn("change", change).filter(F.col("change").isNotNull())
            .select("feed", F.col("id").alias("ID"), "change"))


SNAPSHOT_DIFF_SQL = HISTORY_CTES + """,
last AS (SELECT feed, max(seq) AS last_seq FROM succ_runs GROUP BY feed),
sides AS (SELECT DISTINCT s.feed, CASE WHEN s.seq = l.last_seq THEN 'cur' ELSE 'prev' END AS side, """ + ", ".join(f"s.{c}" for c in RAW) + """
  FROM succ_rows s JOIN last l ON l.feed = s.feed WHERE l.last_seq >= 2 AND s.seq >= l.last_seq - 1),
per_row AS (SELECT feed, id, max(CASE WHEN side = 'cur' THEN 1 ELSE 0 END) AS c, max(CASE WHEN side = 'prev' THEN 1 ELSE 0 END) AS p
  FROM sides GROUP BY feed, """ + ", ".join(RAW) + """),
per_id AS (SELECT feed, id, sum(c) AS nc, sum(p) AS np, sum(c * p) AS nb FROM per_row GROUP BY feed, id)
SELECT feed, id AS "ID", CASE WHEN np = 0 THEN 'insert' WHEN nc = 0 THEN 'delete' ELSE 'update' END AS change
FROM per_id WHERE np = 0 OR nc = 0 OR nc <> nb OR np <> nb"""


def incident_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct version of each incident with the run days it was valid in its feed.

    Each version (a distinct row) gathers the small, sorted set of attempts
    holding it in one aggregation; a stretch starts where an attempt does
    not follow the previous one and ends where the next does not follow it,
    so a version that reappears after a gap starts a new row.
    """
    feed_rows, runs = _inputs(spark, root)
    order = attempt_order(runs).select("feed", "seq", "run_day", "run_id")
    rows = rows_of(feed_rows, order.drop("feed"), keep=("seq",))
    versions = rows.groupBy("feed", *RAW).agg(F.sort_array(F.collect_set("seq")).alias("_s"))
    s = F.col("_s")
    idx = F.sequence(F.lit(0), F.size(s) - 1)
    firsts = F.filter(idx, lambda i: (i == 0) | (F.get(s, i) != F.get(s, i - 1) + 1))
    lasts = F.filter(idx, lambda i: (i == F.size(s) - 1) | (F.get(s, i + 1) != F.get(s, i) + 1))
    stretches = F.arrays_zip(F.transform(firsts, lambda i: F.get(s, i)).alias("first"),
                             F.transform(lasts, lambda i: F.get(s, i)).alias("last"))
    spans = versions.select("feed", *RAW, F.explode(stretches).alias("_st")).select(
        "feed", *RAW, F.col("_st.first").alias("_first"), F.col("_st.last").alias("_last"))
    days = F.broadcast(order.select("feed", "seq", "run_day"))
    start = days.select("feed", F.col("seq").alias("_first"), F.col("run_day").alias("valid_from"))
    end = days.select("feed", (F.col("seq") - 1).alias("_last"), F.col("run_day").alias("valid_to"))
    out = spans.join(start, ["feed", "_first"]).join(end, ["feed", "_last"], "left")
    return out.select("feed", F.col("id").alias("ID"), "valid_from", "valid_to", "updated_on", "arrest",
                      "primary_type", "community_area")


INCIDENT_HISTORY_SCD2_SQL = HISTORY_CTES + """,
versions AS (SELECT DISTINCT feed, seq, """ + ", ".join(RAW) + """ FROM succ_rows),
isl AS (SELECT *, seq - row_number() OVER (PARTITION BY feed, """ + ", ".join(RAW) + """ ORDER BY seq) AS island FROM versions),
st AS (SELECT feed, id, updated_on, arrest, primary_type, community_area, min(seq) AS first_seq, max(seq) AS last_seq
  FROM isl GROUP BY feed, """ + ", ".join(RAW) + """, island)
SELECT st.feed, st.id AS "ID", a.run_day AS valid_from, b.run_day AS valid_to, updated_on, arrest, primary_type, community_area
FROM st JOIN succ_runs a ON a.feed = st.feed AND a.seq = st.first_seq
LEFT JOIN succ_runs b ON b.feed = st.feed AND b.seq = st.last_seq + 1"""


def merge_current_incidents(spark: SparkSession, root: str) -> DataFrame:
    """The table an in-order upsert of every success download leaves, keyed by (feed, ID).

    For each key of a current download: its greatest raw updated_on, and the
    first attempt of the unbroken run of attempts, ending at the current
    one, that all hold exactly the key's final content.  Contents are
    compared as sets by counting: each distinct row carries the attempts
    holding it, and an attempt holds the final content when it has as many
    rows as the final download and all of them are final rows.
    """
    feed_rows, runs = _inputs(spark, root)
    order = attempt_order(runs)
    last = order.groupBy("feed").agg(F.max("seq").alias("_last"))
    seqd = rows_of(feed_rows, order.drop("feed"), keep=("seq",))
    per_row = (seqd.groupBy("feed", *RAW).agg(F.collect_set("seq").alias("_seqs"))
               .join(F.broadcast(last), "feed")
               .withColumn("_final", F.array_contains("_seqs", F.col("_last")).cast("int")))
    held = per_row.select("feed", "id", "updated_on", "_final", "_last", F.explode("_seqs").alias("seq"))
    per_seq = held.groupBy("feed", "id", "seq", "_last").agg(
        F.count("*").alias("_n"), F.sum("_final").alias("_m"),
        F.max(F.when(F.col("_final") == 1, F.col("updated_on"))).alias("_upd"))
    final = per_seq.filter(F.col("seq") == F.col("_last")).select(
        "feed", "id", F.col("_n").alias("_nf"), F.col("_upd").alias("updated_on"))
    same = per_seq.join(final, ["feed", "id"]).filter((F.col("_n") == F.col("_nf")) & (F.col("_m") == F.col("_nf")))
    w = Window.partitionBy("feed", "id").orderBy("seq")
    isl = same.withColumn("_island", F.col("seq") - F.row_number().over(w))
    runs_ = isl.groupBy("feed", "id", "_island", "updated_on", "_last").agg(
        F.max("seq").alias("_end"), F.min("seq").alias("_start"))
    starts = F.broadcast(order.select("feed", F.col("seq").alias("_start"), F.col("run_id").alias("last_changed_run")))
    return (runs_.filter(F.col("_end") == F.col("_last")).join(starts, ["feed", "_start"])
            .select("feed", F.col("id").alias("ID"), "updated_on", "last_changed_run"))


MERGE_CURRENT_INCIDENTS_SQL = HISTORY_CTES + """,
content AS (SELECT feed, id, seq, run_id, list_sort(list(DISTINCT row(""" + ", ".join(RAW) + """))) AS c, max(updated_on) AS upd
  FROM succ_rows GROUP BY feed, id, seq, run_id),
last AS (SELECT feed, max(seq) AS last_seq FROM succ_runs GROUP BY feed),
final AS (SELECT k.feed, k.id, k.c, k.upd FROM content k JOIN last l ON l.feed = k.feed AND k.seq = l.last_seq),
breaks AS (SELECT f.feed, f.id, max(r.seq) AS break_seq FROM final f JOIN succ_runs r ON r.feed = f.feed
  LEFT JOIN content k ON k.feed = f.feed AND k.id = f.id AND k.seq = r.seq
  WHERE k.c IS NULL OR k.c <> f.c GROUP BY f.feed, f.id)
SELECT f.feed, f.id AS "ID", f.upd AS updated_on, r.run_id AS last_changed_run
FROM final f LEFT JOIN breaks b ON b.feed = f.feed AND b.id = f.id
JOIN succ_runs r ON r.feed = f.feed AND r.seq = coalesce(b.break_seq, 0) + 1"""


def published_table_diff(spark: SparkSession, root: str) -> DataFrame:
    """Multiset difference of the incident table between the two latest run days' refreshes."""
    feed_rows, runs = _inputs(spark, root)
    areas = tables.area_lookup(spark, root)
    last_day = runs.agg(F.max("run_day")).first()[0]
    before = runs.filter(F.col("run_day") < F.lit(last_day))
    old = build_incident_table(rows_of(feed_rows, current_attempts(before)), areas).withColumn("_side", F.lit(0))
    new = build_incident_table(rows_of(feed_rows, current_attempts(runs)), areas).withColumn("_side", F.lit(1))
    counts = old.unionByName(new).groupBy(*OUTPUT_COLUMNS).agg(
        F.sum(1 - F.col("_side")).alias("old_count"), F.sum("_side").alias("new_count"))
    return counts.filter(F.col("old_count") != F.col("new_count")).withColumns({
        "old_count": F.col("old_count").cast("bigint"), "new_count": F.col("new_count").cast("bigint")})


PUBLISHED_TABLE_DIFF_SQL = "WITH " + CURRENT_RUNS_SQL + """,
old_runs AS (
  SELECT run_id FROM (
    SELECT *, row_number() OVER (PARTITION BY feed ORDER BY run_day DESC, attempt DESC, run_id DESC) AS rk
    FROM feed_runs WHERE status = 'success' AND run_day < (SELECT max(run_day) FROM feed_runs)) t WHERE rk = 1),
old_rows AS (SELECT * FROM incident_feed WHERE run_id IN (SELECT run_id FROM old_runs)),""" + AREAS_SQL + "," + \
    kept_and_published_sql() + "," + kept_and_published_sql("old_rows", "_old") + """,
sides AS (SELECT *, 0 AS side FROM published_old UNION ALL SELECT *, 1 AS side FROM published)
SELECT "ID", case_number, "Arrest", "Domestic", "IUCR", "Date", primary_type, "COMMUNITY", "Location",
  count(*) FILTER (WHERE side = 0) AS old_count, count(*) FILTER (WHERE side = 1) AS new_count
FROM sides GROUP BY ALL HAVING count(*) FILTER (WHERE side = 0) <> count(*) FILTER (WHERE side = 1)"""


def duplicate_incident_clusters(spark: SparkSession, root: str) -> DataFrame:
    """IDs linked (transitively) by a shared case number or an identical block, code and time.

    cluster_id is the cluster's smallest ID as a 64-bit integer, or by text
    when not all of its IDs are integers.
    """
    from blotter.operators.graph import connected_components, star_edges

    feed_rows, runs = _inputs(spark, root)
    succ = success_rows(feed_rows, runs).select(
        F.col("id").alias("node"), "case_number", "block", "iucr", parse_us_time("date").alias("event_time"))
    by_case = star_edges(succ.filter(F.col("case_number").isNotNull()), ["case_number"])
    by_event = star_edges(
        succ.filter(F.col("block").isNotNull() & F.col("iucr").isNotNull() & F.col("event_time").isNotNull()),
        ["block", "iucr", "event_time"])
    labels = connected_components(by_case.unionByName(by_event))
    key = id_order_key("node")
    per = labels.groupBy("label").agg(
        F.count("*").alias("cluster_size"),
        F.max(key.getField("not_int")).alias("_any_text"),
        F.min(F.struct(key.getField("n").alias("n"), F.col("node").alias("t"))).alias("_num"),
        F.min("node").alias("_text"))
    per = per.withColumn("cluster_id", F.when(F.col("_any_text"), F.col("_text")).otherwise(F.col("_num.t")))
    return (labels.join(per.filter(F.col("cluster_size") >= 2), "label")
            .select(F.col("node").alias("ID"), "cluster_id", "cluster_size"))


DUPLICATE_INCIDENT_CLUSTERS_SQL = "WITH RECURSIVE " + HISTORY_CTES[len("WITH "):] + """,
nodes AS (SELECT id, case_number, block, iucr, """ + EVENT_TIME_SQL.format(c="date") + """ AS t FROM succ_rows),
edges AS (
  SELECT DISTINCT a.id AS s, b.id AS d FROM nodes a JOIN nodes b ON a.case_number = b.case_number WHERE a.id <> b.id
  UNION SELECT DISTINCT a.id, b.id FROM nodes a JOIN nodes b
    ON a.block = b.block AND a.iucr = b.iucr AND a.t = b.t WHERE a.id <> b.id),
reach(s, d) AS (
  SELECT s, d FROM edges UNION SELECT s, s FROM edges
  UNION SELECT r.s, e.d FROM reach r JOIN edges e ON e.s = r.d),
comp AS (SELECT s AS id, min(d) AS label FROM reach GROUP BY s),
stats AS (SELECT label, count(*) AS n, bool_and(regexp_full_match(id, '[+-]?[0-9]+')) AS all_int,
  arg_min(id, TRY_CAST(id AS BIGINT)) AS num_min, min(id) AS text_min FROM comp GROUP BY label)
SELECT c.id AS "ID", CASE WHEN s.all_int THEN s.num_min ELSE s.text_min END AS cluster_id, s.n AS cluster_size
FROM comp c JOIN stats s ON s.label = c.label WHERE s.n >= 2"""
