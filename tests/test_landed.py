"""Strict reading of landed text: records spanning lines and block boundaries."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from blotter.schemas import INCIDENT_COLUMNS
from blotter.sources.landed import running_before, strict_records


def test_running_before_matches_window(spark):
    rnd = random.Random(5)
    rows = [(f, i, rnd.randint(0, 3)) for f in range(3) for i in range(1, 60)]
    df = spark.createDataFrame(rows, "f int, i int, v int")
    w = Window.partitionBy("f").orderBy("i")
    want = df.select("f", "i", F.coalesce(F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
                     .cast("bigint").alias("s"), F.max("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("m"))
    got = running_before(df, "f", "i", "v", F.sum, "s", block=7)
    got = running_before(got, "f", "i", "v", F.max, "m", inclusive=True, block=5)
    assert sorted(tuple(r) for r in got.select("f", "i", F.col("s").cast("bigint"), "m").collect()) == \
        sorted(tuple(r) for r in want.collect())


def test_records_across_blocks(spark):
    # Made-up landed lines: header, a record whose quoted field spans three lines, blank and repeated lines.
    lines = ["ID,Block", '1,"a', "b", 'c"', "", "2,x", "2,x", '3,"multi', 'line"', "4,y\r"]
    df = spark.createDataFrame([(1, i + 1, 10, 0, t) for i, t in enumerate(lines)],
                               "file_id bigint, line_no int, run_id bigint, feed int, line string")
    small = sorted((r.line_no, r.text, r.is_header) for r in strict_records(df, block=2).collect())
    whole = sorted((r.line_no, r.text, r.is_header) for r in strict_records(df).collect())
    assert small == whole == [(1, "ID,Block", True), (2, '1,"a\nb\nc"', False), (6, "2,x", False),
                              (7, "2,x", False), (8, '3,"multi\nline"', False), (10, "4,y", False)]


def test_default_reading_is_one_record_per_physical_line(spark):
    import oracle

    from blotter.plans.landed import scan_feed_text_default


    root = oracle.data_root("sf0.001")
    lines = {(r[0], r[1]): r[2] for r in oracle.duck(root).execute(
        "SELECT file_id, line_no, line FROM feed_text").fetchall()}
    got = {(r.file_id, r.line_no): r for r in scan_feed_text_default(spark, root).collect()}
    nonblank = {k for k, v in lines.items() if v.rstrip("\r") != ""}
    assert set(got) == nonblank
    for key in nonblank:
        text = lines[key].rstrip("\r")
        if '"' in text or "\\" in text:
            continue
        fields = (text.split(",") + [None] * 30)[:30]
        row = got[key]
        for name, value in zip(INCIDENT_COLUMNS, fields):
            want = None if value in ("", None) else value
            if name == "Community Area":
                want = int(want) if want is not None and want.lstrip("+-").isdigit() and want[0] != " " else None
            assert row[name] == want, (key, name, row[name], want)


def test_long_quoted_fields_and_blank_headers(spark):
    # Made-up landed lines: one field far longer than any real one, and a file that starts with a blank line.
    from blotter.plans import landed

    header = ",".join(INCIDENT_COLUMNS)
    long = '"' + 'a,""b' * 25_000 + '"'
    rows = [(1, 1, 1, 0, header), (1, 2, 1, 0, long + "," * 29), (1, 3, 1, 0, long + ",x"), (2, 1, 1, 0, "")]
    lines = spark.createDataFrame(rows, "file_id long, line_no int, run_id long, feed int, line string")
    assert [tuple(r) for r in landed.record_widths(lines).collect()] == [(1, 3, 2)]
    heads = {r["file_id"]: (r["n_names"], r["matches"], r["first_mismatch"]) for r in landed.check_headers(lines).collect()}
    assert heads == {1: (30, True, None), 2: (0, False, 1)}


def test_fields_follow_the_header_of_their_file(spark):
    # Made-up landed lines: reordered and respelt headers, a repeated name, wrong widths, and a file that names no ID.
    from blotter.sources.landed import bind_named_fields

    files = {1: ["\ufeffCase Number,id,Extra,ID,F.B.I. code\r", 'JA1,7,x,8,"a ""b"", c"\r', "JA2,9\r", '"",3,,4, 06 \r'],
             2: ["Block,Year", "x,2020"], 3: ["", "1,2"], 4: ['"ID","Block"', '5,"two', 'lines"', '6,a"b']}
    rows = [(f, n + 1, 1, 0, line) for f, lines in files.items() for n, line in enumerate(lines)]
    lines = spark.createDataFrame(rows, "file_id long, line_no int, run_id long, feed int, line string")
    got = {(r["file_id"], r["line_no"]): r for r in bind_named_fields(lines).collect()}
    assert {k: r["problem"] for k, r in got.items()} == {
        (1, 2): None, (1, 3): "width", (1, 4): None, (2, 2): "no_id", (3, 2): "no_id", (4, 2): None, (4, 4): None}
    pick = lambda k, *names: tuple(got[k][n] for n in names)
    assert pick((1, 2), "id", "case_number", "fbi_code", "block") == ("7", "JA1", 'a "b", c', None)
    assert pick((1, 4), "id", "case_number", "fbi_code") == ("3", None, " 06 ")
    assert pick((4, 2), "id", "block") == ("5", "two\nlines") and pick((4, 4), "block") == ('a"b',)
