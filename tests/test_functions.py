"""Literal edge cases of the column rules, with ANSI mode on and off."""

import pytest
from pyspark.sql import functions as F

from blotter.functions import (EVENT_TIME_FORMAT, ISO_TIME_FORMAT, incident_day_text, lenient_int, location_label,
                               parse_event_time, parse_us_time, strict_int)

DATES = [
    ("03/05/2019 01:07:09 PM", "2019-3-5"), ("3/5/2019 1:07:09 PM", "2019-3-5"), ("3/5/2019 1:07:09 pm", "2019-3-5"),
    ("12/31/2019 12:00:00 AM", "2019-12-31"), ("12/31/2019 12:00:00 PM", "2019-12-31"),
    ("2/30/2019 1:07:09 PM", None), ("3/5/2019 13:07:09 PM", None), ("3/5/2019 0:07:09 AM", None),
    ("3/5/19 1:07:09 PM", None), (" 3/5/2019 1:07:09 PM", None), ("3/5/2019 1:07:09 PM later", None),
    ("", None), (None, None), ("2019-03-05T13:07:09.000", None), ("3/5/2019 1:07:60 PM", None),
]

INCIDENT_KEYS = [("8", 8), ("08", 8), ("+8", 8), ("-1", -1), ("8.0", None), ("zz", None), (" 8", None),
                 ("8 ", None), ("", None), (None, None), ("99999999999", None)]

LOOKUP_KEYS = [("8", 8), ("08", 8), ("+8", 8), ("8.", 8), ("8.0", 8), ("8.6", 8), (" 8 ", 8), ("8e0", None),
               ("x", None), ("99999999999", None), ("", None), (None, None), (".5", None)]


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.set("spark.sql.ansi.enabled", before)


def test_dates(spark, ansi):
    df = spark.createDataFrame(DATES, "d string, want string")
    got = df.select("d", "want", incident_day_text("d").alias("day"), parse_us_time("d").alias("t")).collect()
    assert [(r.d, r.day) for r in got] == [(r.d, r.want) for r in got]
    hours = {r.d: r.t.hour for r in got if r.t is not None}
    assert hours["12/31/2019 12:00:00 AM"] == 0 and hours["12/31/2019 12:00:00 PM"] == 12


ISO_TIMES = [("2023-07-14T22:05:00", "2023-07-14 22:05:00"), ("2023-07-14T22:05:00.000", "2023-07-14 22:05:00"),
             ("2023-07-14T22:05:00.5", "2023-07-14 22:05:00.5"), ("2023-07-14T22:05:00.123456", "2023-07-14 22:05:00.123456"),
             ("2024-02-29T00:00:00", "2024-02-29 00:00:00"), ("2023-02-29T00:00:00", None), ("2023-07-14T24:00:00", None),
             ("2023-07-14T22:05:00.1234567", None), ("2023-07-14T22:05:00.", None), ("2023-07-14T22:05:00Z", None),
             ("2023-07-14 22:05:00", None), (" 2023-07-14T22:05:00", None), ("2023-7-14T22:05:00", None),
             ("2023-07-14T22:05", None), ("2023-07-14T22:05:00\n", None), ("", None), (None, None),
             ("03/05/2019 01:07:09 PM", "2019-03-05 13:07:09")]


def test_times_in_either_format(spark, ansi):
    df = spark.createDataFrame(ISO_TIMES, "d string, want string").withColumn("want", F.expr("cast(want as timestamp_ntz)"))
    both = parse_event_time("d", (EVENT_TIME_FORMAT, ISO_TIME_FORMAT))
    rows = df.select("d", "want", both.alias("got"), parse_event_time("d").alias("us")).collect()
    assert [(r.d, r.got) for r in rows] == [(r.d, r.want) for r in rows]
    assert [r.d for r in rows if r.us is not None] == ["03/05/2019 01:07:09 PM"]


def test_incident_key_is_strict(spark, ansi):
    df = spark.createDataFrame(INCIDENT_KEYS, "t string, want int")
    assert all(r.got == r.want for r in df.select("want", strict_int("t").alias("got")).collect())


def test_lookup_key_is_lenient(spark, ansi):
    df = spark.createDataFrame(LOOKUP_KEYS, "t string, want int")
    assert all(r.got == r.want for r in df.select("want", lenient_int("t").alias("got")).collect())


def test_location_label(spark, ansi):
    rows = [("41.880", "-87.630", "41.880,-87.630"), ("41.880", None, "41.880,None"),
            (None, "-87.630", "None,-87.630"), (None, None, "None,None")]
    df = spark.createDataFrame(rows, "lat string, lon string, want string")
    got = df.select("want", location_label("lat", "lon").alias("got"), location_label("lat", "lon", None).alias("n"))
    for r in got.collect():
        assert r.got == r.want
        assert (r.n is None) == ("None" in r.want)


def test_csv_scan_dialect(spark, scratch):
    from blotter.sources.csv import read_csv
    # Made-up lines covering header, bad integer, short, long, quoted comma, doubled quotes, line break.
    text = 'k,n,s\nb,zz,y\nc,3\nd,4,z,extra\ne,5,"p,q"\nf,6,"say ""hi"", ok"\n\ng,7,"a\nb"\n'
    with open(f"{scratch}/x.csv", "w") as fh:
        fh.write(text)
    got = read_csv(spark, f"{scratch}/x.csv", "k string, n int, s string", multiLine=True).collect()
    assert [tuple(r) for r in got] == [("b", None, "y"), ("c", 3, None), ("d", 4, "z"), ("e", 5, "p,q"),
                                       ("f", 6, 'say "hi", ok'), ("g", 7, "a\nb")]


def test_every_pair_of_different_ids_has_an_order(spark):
    from blotter.plans.downloads import id_less

    ids = ["7", "07", "10", "9", "x", "+7", "99999999999999999999"]
    pairs = [(a, b) for a in ids for b in ids if a != b]
    rows = spark.createDataFrame(pairs, "a string, b string").select("a", "b", id_less(F.col("a"), F.col("b")).alias("less")).collect()
    less = {(r.a, r.b): r.less for r in rows}
    assert all(less[a, b] != less[b, a] for a, b in pairs)
    assert less["9", "10"] and less["07", "7"] and less["10", "x"]
