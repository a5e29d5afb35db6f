"""Jobs over landed CSV text: readings, header and width checks, repeats, and the incident table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.plans.incident_table import AREAS_SQL, build_incident_table, kept_and_published_sql
from blotter.schemas import INCIDENT_COLUMNS, LINEAGE_COLUMNS, RAW_INCIDENT_COLUMNS
from blotter.session import fresh_dir
from blotter.sinks.tables import write_table
from blotter.sources import tables
from blotter.sources.landed import (
    bind_named_fields,
    default_incident_rows,
    field_count,
    header_names,
    strict_incident_rows,
    strict_records,
)

EXPECTED_WIDTH = len(INCIDENT_COLUMNS)


def scan_feed_text_default(spark: SparkSession, root: str) -> DataFrame:
    """Landed text read as the plain CSV reader reads it (default dialect, header as data)."""
    return default_incident_rows(tables.feed_text(spark, root))


def scan_feed_text_strict(spark: SparkSession, root: str) -> DataFrame:
    """Landed text read strictly: one row per record, fields bound by position."""
    rows = strict_incident_rows(tables.feed_text(spark, root))
    return rows.select("file_id", "line_no", "run_id", "feed",
                       *[F.col(raw).alias(name) for raw, name in zip(RAW_INCIDENT_COLUMNS, INCIDENT_COLUMNS)])


def check_headers(lines: DataFrame) -> DataFrame:
    """Per file: BOM present, number of header names, exact match, first differing position."""
    first = lines.filter(F.col("line_no") == 1).dropDuplicates(["file_id"])
    bom = F.startswith(F.col("line"), F.lit("﻿"))
    headers = strict_records(first).filter(F.col("is_header"))
    names = headers.select("file_id", header_names("text").alias("names"))
    expected = F.array(*[F.lit(c) for c in INCIDENT_COLUMNS])
    n = F.size("names")
    positions = F.sequence(F.lit(1), F.greatest(n, F.lit(EXPECTED_WIDTH)))
    differs = F.filter(positions, lambda i: ~F.get(F.col("names"), i - 1).eqNullSafe(F.get(expected, i - 1)))
    first_bad = F.array_min(differs)
    checked = names.select("file_id", n.cast("int").alias("n_names"), first_bad.cast("int").alias("first_mismatch"))
    return (first.select("file_id", bom.alias("has_bom")).join(checked, "file_id", "left")
            .select("file_id", "has_bom", F.coalesce("n_names", F.lit(0)).alias("n_names"),  # a blank header names nothing
                    (F.col("n_names").isNotNull() & F.col("first_mismatch").isNull()).alias("matches"),
                    F.when(F.col("n_names").isNull(), 1).otherwise(F.col("first_mismatch")).alias("first_mismatch")))


def header_check(spark: SparkSession, root: str) -> DataFrame:
    """Header of each landed file checked against the 30 fixed column names."""
    return check_headers(tables.feed_text(spark, root))


def record_widths(lines: DataFrame) -> DataFrame:
    """Records whose field count is not 30: (file_id, line_no of first line, n_fields)."""
    recs = strict_records(lines).filter(~F.col("is_header"))
    return (recs.select("file_id", "line_no", field_count("text").alias("n_fields"))
            .filter(F.col("n_fields") != EXPECTED_WIDTH))


def record_width_check(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write malformed-width records to a quarantine table and return it."""
    path = out or fresh_dir(spark, "width-quarantine")
    write_table(record_widths(tables.feed_text(spark, root)), path)
    return spark.read.parquet(path)


def feed_text_repeated_records(spark: SparkSession, root: str) -> DataFrame:
    """Records occurring more than once within one landed file."""
    recs = strict_records(tables.feed_text(spark, root)).filter(~F.col("is_header"))
    return (recs.groupBy("file_id", "text").agg(F.min("line_no").alias("first_line_no"),
                                                 F.count("*").alias("copies"))
            .filter(F.col("copies") >= 2).select("file_id", "first_line_no", "copies"))


def incident_table_from_text(lines: DataFrame, areas: DataFrame, header_report: str | None = None) -> DataFrame:
    """The incident table built from landed text read strictly, fields bound by position.

    When ``header_report`` is given, each file's header check is written there
    first, so files whose columns are out of order are reported.
    """
    if header_report:
        write_table(check_headers(lines), header_report)
    rows = strict_incident_rows(lines).select(*LINEAGE_COLUMNS, *RAW_INCIDENT_COLUMNS)
    return build_incident_table(rows, areas)


def incident_table_from_csv(spark: SparkSession, root: str) -> DataFrame:
    """Flagship from landed CSV text, with the header report written beside it."""
    return incident_table_from_text(tables.feed_text(spark, root), tables.area_lookup(spark, root),
                                    header_report=fresh_dir(spark, "header-report"))


def load_files_by_header(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Landed files loaded by the names in their own headers, whatever the order or spelling of the columns.

    All records are written once, to ``<out>/records``, parted by the reason for which they are set aside
    (``problem``).  Those without one are returned.
    """
    out = out or fresh_dir(spark, "loaded-by-header")
    bound = bind_named_fields(tables.feed_text(spark, root))
    write_table(bound.withColumn("problem", F.coalesce("problem", F.lit("none"))), f"{out}/records", partition_by=["problem"])
    stored = spark.read.schema(bound.schema).parquet(f"{out}/records")
    return stored.filter("problem = 'none'").drop("problem", "text")


# DuckDB statements of the same readings, used as test oracles.
_RECORDS_SQL = r"""
lines AS (
  SELECT DISTINCT file_id, line_no, run_id, feed,
    regexp_replace(CASE WHEN line_no = 1 AND starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END, '\r$', '') AS line
  FROM feed_text),
par AS (SELECT *, (length(line) - length(replace(line, '"', ''))) % 2 AS odd FROM lines),
opened AS (SELECT *, coalesce(sum(odd) OVER (PARTITION BY file_id ORDER BY line_no
  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) % 2 = 1 AS cont FROM par),
numbered AS (SELECT *, sum(CASE WHEN cont THEN 0 ELSE 1 END) OVER (PARTITION BY file_id ORDER BY line_no) AS rec FROM opened),
records AS (
  SELECT file_id, run_id, feed, min(line_no) AS line_no, string_agg(line, chr(10) ORDER BY line_no) AS text
  FROM numbered GROUP BY file_id, run_id, feed, rec HAVING string_agg(line, chr(10) ORDER BY line_no) <> ''),
data_records AS (SELECT * FROM records WHERE line_no <> 1)"""

_FIELDS_SQL = """
split AS (SELECT *, regexp_extract_all(text, '(?:^|,)("(?:[^"]|"")*"|[^,"]*)', 1) AS raw_fields FROM data_records),
fields AS (SELECT file_id, line_no, run_id, feed, list_transform(raw_fields, lambda f:
  CASE WHEN f = '' THEN NULL WHEN f LIKE '"%' THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END) AS f
  FROM split),
text_rows AS (SELECT file_id, line_no, run_id, feed, """ + ", ".join(
    f"f[{i + 1}] AS {c}" for i, c in enumerate(RAW_INCIDENT_COLUMNS)) + " FROM fields)"

RECORD_WIDTH_CHECK_SQL = "WITH " + _RECORDS_SQL + r"""
SELECT file_id, line_no, CAST(n AS INTEGER) AS n_fields FROM (
  SELECT file_id, line_no, length(regexp_replace(text, '"(?:[^"]|"")*"', '', 'g'))
    - length(replace(regexp_replace(text, '"(?:[^"]|"")*"', '', 'g'), ',', '')) + 1 AS n FROM data_records) t
WHERE n <> 30"""

FEED_TEXT_REPEATED_RECORDS_SQL = "WITH " + _RECORDS_SQL + """
SELECT file_id, min(line_no) AS first_line_no, count(*) AS copies FROM data_records
GROUP BY file_id, text HAVING count(*) >= 2"""

HEADER_CHECK_SQL = "WITH " + _RECORDS_SQL + """,
expected AS (SELECT [""" + ", ".join("'" + c + "'" for c in INCIDENT_COLUMNS) + """] AS names),
hdr AS (SELECT r.file_id, string_split(r.text, ',') AS names FROM records r WHERE r.line_no = 1),
firsts AS (SELECT file_id, starts_with(line, chr(65279)) AS has_bom FROM feed_text WHERE line_no = 1),
cmp AS (SELECT h.file_id, len(h.names) AS n, (SELECT min(i) FROM range(1, greatest(len(h.names), 30) + 1) t(i)
  WHERE h.names[i] IS DISTINCT FROM e.names[i]) AS first_bad FROM hdr h, expected e)
SELECT f.file_id, f.has_bom, CAST(coalesce(c.n, 0) AS INTEGER) AS n_names, c.n IS NOT NULL AND c.first_bad IS NULL AS matches,
  CAST(CASE WHEN c.n IS NULL THEN 1 ELSE c.first_bad END AS INTEGER) AS first_mismatch
FROM firsts f LEFT JOIN cmp c ON c.file_id = f.file_id"""

SCAN_FEED_TEXT_STRICT_SQL = "WITH " + _RECORDS_SQL + "," + _FIELDS_SQL + """
SELECT file_id, line_no, run_id, feed, """ + ", ".join(
    f'{raw} AS "{name}"' for raw, name in zip(RAW_INCIDENT_COLUMNS, INCIDENT_COLUMNS)) + " FROM text_rows"

INCIDENT_TABLE_FROM_CSV_SQL = "WITH " + _RECORDS_SQL + "," + _FIELDS_SQL + "," + AREAS_SQL + "," + \
    kept_and_published_sql("text_rows") + "\nSELECT * FROM published"

LOAD_FILES_BY_HEADER_SQL = "WITH " + _RECORDS_SQL + """,
split AS (SELECT file_id, line_no, list_transform(regexp_extract_all(text, '(?:^|,)("(?:[^"]|"")*"|[^,"]*)', 1), lambda f:
  CASE WHEN f = '' OR f = '""' THEN NULL WHEN f LIKE '"%' THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END) AS f
  FROM records),
heads AS (SELECT file_id, len(f) AS width, list_transform(f, lambda n: lower(regexp_replace(n, '[^A-Za-z0-9]', '', 'g'))) AS names
  FROM split WHERE line_no = 1)
SELECT s.file_id, s.line_no, """ + ", ".join(
    f"f[list_position(names, '{c.replace('_', '')}')] AS {c}" for c in RAW_INCIDENT_COLUMNS) + """
FROM split s JOIN heads h ON h.file_id = s.file_id
WHERE s.line_no <> 1 AND len(f) = width AND list_position(names, 'id') > 0"""
