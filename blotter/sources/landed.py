"""Landed CSV text, one physical line per row, read into records and fields.

Two readings are offered.  The default one is the plain CSV reader's:
default dialect, every physical line a record, the header read as data.
The strict one removes a byte-order mark and carriage returns, skips the
header and blank lines, honours doubled quotes and joins a record whose
quoted field spans lines, then binds fields by position.

A record spans lines while a quote is open; whether one is open before a
line is the parity of the quotes on all earlier lines of the file.  That
running sum is computed in two levels -- totals per block of lines, offsets
per block, then a window inside each block -- so one very large file is
spread over many tasks instead of one.  Only records that span lines are
regrouped (a shuffle of those lines alone); all other lines are parsed
where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.schemas import INCIDENT_COLUMNS, RAW_INCIDENT_COLUMNS

# Options of the strict reading: doubled quotes inside quoted fields.
STRICT_CSV = {"escape": '"', "mode": "PERMISSIVE"}

# A quoted field, doubled quotes and line breaks included.
QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"'

# A field: quoted parts and other text up to the next comma; a lone quote is text.
FIELD = "(?:" + QUOTED_FIELD + '|[^,"]++|")*+'

_TEXT_SCHEMA = ", ".join(f"`{c}` STRING" for c in RAW_INCIDENT_COLUMNS)


def _quotes(c: Column) -> Column:
    return F.length(c) - F.length(F.regexp_replace(c, '"', ""))


def clean_lines(lines: DataFrame) -> DataFrame:
    """Lines without the file's byte-order mark and without a trailing carriage return."""
    line = F.col("line")
    no_bom = F.when(F.col("line_no") == 1, F.regexp_replace(line, "^﻿", "")).otherwise(line)
    return lines.withColumn("line", F.regexp_replace(no_bom, "\r\\z", ""))


def running_before(df: DataFrame, part: str, order: str, value: str, agg, name: str,
                   inclusive: bool = False, block: int = 1 << 16) -> DataFrame:
    """Running ``agg`` (sum or max) of ``value`` over earlier rows of the same ``part``, in ``order``.

    Rows are grouped in blocks of ``block`` consecutive ``order`` values: a
    small table of per-block aggregates gives each block's offset, and a
    window inside the block finishes the job, so no task holds more than one
    block of one part.  ``inclusive`` counts the row itself.
    """
    df = df.withColumn("_blk", F.floor(F.col(order) / block))
    blocks = df.groupBy(part, "_blk").agg(agg(value).alias("_agg"))
    before_blocks = Window.partitionBy(part).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(part, "_blk", agg("_agg").over(before_blocks).alias("_off"))
    end = 0 if inclusive else -1
    inside = Window.partitionBy(part, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, end)
    local = agg(value).over(inside)
    if agg is F.sum:
        combined = F.coalesce(F.col("_off"), F.lit(0)) + F.coalesce(local, F.lit(0))
    else:
        combined = F.greatest(F.col("_off"), local)
    return df.join(offsets, [part, "_blk"]).withColumn(name, combined).drop("_blk", "_off")


def strict_records(lines: DataFrame, block: int = 1 << 16) -> DataFrame:
    """Records of landed files: (file_id, line_no of first line, run_id, feed, text, is_header).

    Blank lines outside quotes are dropped; a record spanning lines has its
    lines joined with '\\n'.
    """
    clean = clean_lines(lines).withColumn("_odd", (_quotes(F.col("line")) % 2).cast("int"))
    parity = running_before(clean, "file_id", "line_no", "_odd", F.sum, "_before", block=block)
    marked = parity.withColumn("_cont", F.col("_before") % 2 == 1)
    starts = marked.withColumn("_start", F.when(~F.col("_cont"), F.col("line_no")))
    marked = running_before(starts, "file_id", "line_no", "_start", F.max, "_rec", inclusive=True, block=block)
    single = marked.filter(~F.col("_cont") & (F.col("_odd") == 0)).select(
        "file_id", "line_no", "run_id", "feed", F.col("line").alias("text"))
    spanning = (marked.filter(F.col("_cont") | (F.col("_odd") == 1))
                .groupBy("file_id", "run_id", "feed", "_rec")
                .agg(F.min("line_no").alias("line_no"),
                     F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("_lines"))
                .select("file_id", "line_no", "run_id", "feed",
                        F.array_join(F.transform("_lines", lambda x: x["line"]), "\n").alias("text")))
    records = single.unionByName(spanning)
    return (records.filter(F.col("text") != "")
            .withColumn("is_header", F.col("line_no") == 1))


def field_count(text) -> Column:
    """Number of CSV fields in a record: commas outside quoted fields, plus one."""
    t = F.col(text) if isinstance(text, str) else text
    bare = F.regexp_replace(t, QUOTED_FIELD, "")
    return (F.length(bare) - F.length(F.regexp_replace(bare, ",", "")) + 1).cast("int")


def header_names(text) -> Column:
    """The header record split into names (quotes removed, doubled quotes undone)."""
    t = F.col(text) if isinstance(text, str) else text
    names = F.split(t, ",(?=(?:[^\"]*\"[^\"]*\")*[^\"]*$)")
    return F.transform(names, lambda n: F.regexp_replace(F.regexp_replace(n, '^"|"$', ""), '""', '"'))


def text_fields(text: str) -> Column:
    """A record's fields, however many: quotes around a whole field removed, empty fields null."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), F.col(text)), F.lit(",(" + FIELD + ")"), 1)
    plain = lambda f: F.when(f.rlike(r"\A" + QUOTED_FIELD + r"\z"),
                             F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), '""', '"')).otherwise(f)
    return F.transform(fields, lambda f: F.nullif(plain(f), F.lit("")))


def bind_named_fields(lines: DataFrame) -> DataFrame:
    """Records of landed files with their fields bound by the names in their own file's header (its line 1).

    A name means the column it equals once case and all but ASCII letters and digits are ignored; the first of equal
    names counts and unknown names are ignored.  ``problem`` tells why a record can't be bound: 'no_id' where the
    header names no id, 'width' where the record has another number of fields than the header; otherwise it is null.
    """
    first = strict_records(lines.filter("line_no = 1").dropDuplicates(["file_id"]))
    bare = lambda c: F.lower(F.regexp_replace(c, "[^A-Za-z0-9]", ""))
    names = first.select("file_id", F.transform(text_fields("text"), bare).alias("_names"))
    heads = names.select("file_id", F.size("_names").alias("_width"), F.array(
        *(F.coalesce(F.array_position("_names", c.replace("_", "")), F.lit(0)).cast("int") for c in RAW_INCIDENT_COLUMNS))
        .alias("_at"))
    records = strict_records(lines).filter(~F.col("is_header")).withColumn("_fields", text_fields("text"))
    problem = (F.when(F.coalesce(F.get("_at", F.lit(RAW_INCIDENT_COLUMNS.index("id"))), F.lit(0)) == 0, "no_id")
               .when(F.size("_fields") != F.col("_width"), "width"))
    field = lambda i: F.get("_fields", F.get("_at", F.lit(i)) - 1)
    return records.join(heads, "file_id", "left").select(
        "file_id", "line_no", "text", problem.alias("problem"), *(field(i).alias(c) for i, c in enumerate(RAW_INCIDENT_COLUMNS)))


def bind_text_fields(records: DataFrame, options: dict | None = None) -> DataFrame:
    """Parse each record's text into the 30 incident fields (raw snake-case names), by position.

    Short records are padded with nulls, extra fields dropped, empty fields null.
    """
    parsed = F.from_csv(F.col("text"), _TEXT_SCHEMA, STRICT_CSV if options is None else options)
    return records.withColumn("_f", parsed).select(
        *[c for c in records.columns if c not in ("text", "is_header")], "_f.*")


def strict_incident_rows(lines: DataFrame) -> DataFrame:
    """Incident rows of landed files read strictly: lineage columns and 30 raw text fields."""
    records = strict_records(lines).filter(~F.col("is_header"))
    return bind_text_fields(records)


def default_incident_rows(lines: DataFrame) -> DataFrame:
    """Rows as the plain CSV reader yields them: each physical line a record, header included.

    Fields are bound by position to the fixed schema with default dialect
    options; the integer column is decoded strictly.  Blank lines are skipped.
    """
    line = F.regexp_replace(F.col("line"), "\r\\z", "")
    physical = lines.withColumn("text", line).filter(F.col("text") != "")
    schema = ", ".join(f"`{c}` {'INT' if c == 'Community Area' else 'STRING'}" for c in INCIDENT_COLUMNS)
    parsed = F.from_csv(F.col("text"), schema, {"mode": "PERMISSIVE"})
    return physical.select("file_id", "line_no", "run_id", "feed", parsed.alias("_f")).select(
        "file_id", "line_no", "run_id", "feed", "_f.*")
