"""Typed incidents, recovered areas and near repeats on small made-up rows."""

import datetime as dt
import random

from blotter.operators.spatial import locate_points, polygon_edges
from blotter.plans import clean
from blotter.schemas import AREA_COLUMNS, RAW_INCIDENT_COLUMNS


def _areas(spark, rows):
    """Lookup rows from (key, name, geometry)."""
    full = [tuple({"AREA_NUMBA": k, "COMMUNITY": n, "the_geom": g}.get(c) for c in AREA_COLUMNS) for k, n, g in rows]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in AREA_COLUMNS))


def _square(west, south, size):
    corners = [(west, south), (west + size, south), (west + size, south + size), (west, south + size), (west, south)]
    return "((" + ", ".join(f"{x} {y}" for x, y in corners) + "))"


def test_points_get_the_area_that_holds_them(spark):
    # Two squares side by side, one of them with a hole, and a triangle on top; 3 lies wholly inside 1.
    hole = "((0 0, 1 0, 1 1, 0 1, 0 0), (0.4 0.4, 0.6 0.4, 0.6 0.6, 0.4 0.6, 0.4 0.4))"
    areas = _areas(spark, [("1", "one", f"MULTIPOLYGON ({hole})"), ("2.0", "two", f"MULTIPOLYGON ({_square(1, 0, 1)})"),
                           ("3", "three", f"POLYGON {_square(0.125, 0.125, 0.125)}"),
                           ("4", "four", "POLYGON ((0 1, 2 1, 1 2, 0 1))"), ("5", "bad", "POLYGON ((0 x, 1 1))"), ("z", "no", hole)])
    tiny = "0.00000000000000001"
    expected = {("0.5", "0.2"): 1, ("0.5", "0.5"): None, ("0.4", "0.5"): 1, ("1", "0.5"): 1, ("1." + "0" * 16 + "1", "0.5"): 2,
                ("0.15", "0.15"): 1, ("1", "1"): 1, ("1", "1.5"): 4, ("0.5", "1.5"): 4, ("0.5", "1.5" + "0" * 15 + "1"): None,
                ("0.5", "1.4" + "9" * 16): 4, ("-" + tiny, "0.5"): None, ("7", "7"): None, ("0.0049", "0.0051"): 1}
    points = spark.createDataFrame(list(expected), "x string, y string").selectExpr(
        "cast(x as decimal(20,17)) lon", "cast(y as decimal(20,17)) lat")
    found = {(r.lon, r.lat): r.area_key for r in locate_points(points, polygon_edges(areas)).collect()}
    from decimal import Decimal
    assert found == {(Decimal(x).quantize(Decimal(tiny)), Decimal(y).quantize(Decimal(tiny))): key
                     for (x, y), key in expected.items()}


def _row(**values):
    base = {"run_id": 1, "feed": 0, "run_day": dt.date(2024, 3, 4), "attempt": 1} | values
    return tuple(base.get(c) for c in ["run_id", "feed", "run_day", "attempt", *RAW_INCIDENT_COLUMNS])


def _raw(spark, rows):
    return spark.createDataFrame(rows, "run_id long, feed int, run_day date, attempt int, "
                                 + ", ".join(f"{c} string" for c in RAW_INCIDENT_COLUMNS))


def test_incidents_are_typed_and_lost_areas_recovered(spark):
    rows = _raw(spark, [
        _row(id="1", date=" 3/5/2021 1:07:00 pm ", updated_on="2023-07-14T22:05:00.25", arrest=" TRUE", domestic="no",
             primary_type="theft ", latitude="0.5", longitude="0.5", community_area=" 08.9"),
        _row(id="2", date="2021-02-30T01:00:00", latitude="0.5", longitude="+0.25", community_area="99"),
        _row(id="3", date="2021-02-28 01:00:00", latitude="1e1", longitude="0.5", community_area="zz"),
        _row(id="4", feed=1, case_number="older", updated_on="01/02/2024 01:00:00 AM"),
        _row(id="4", feed=2, case_number="a", updated_on="12/02/2023 01:00:00 AM"),
        _row(id="4", feed=2, case_number="b", updated_on="01/02/2024 01:00:00 AM"),
        _row(id="4", feed=2, case_number="c", updated_on="unreadable"),
    ])
    areas = _areas(spark, [("8", " NEAR ", None), ("08", "LATER", None), ("7", None, f"POLYGON {_square(0, 0, 1)}")])
    found = {r["ID"]: r for r in clean.with_areas(clean.typed_incidents(clean.latest_rows(rows)), areas).collect()}
    one = found["1"]
    assert (one.occurred_at, one.updated_at) == (dt.datetime(2021, 3, 5, 13, 7), dt.datetime(2023, 7, 14, 22, 5, 0, 250000))
    assert (one.arrest, one.domestic, one.primary_type, one.latitude) == (True, None, "THEFT", 0.5)
    assert (one.area_key, one.area_source, one.community) == (8, "stated", "LATER")
    assert (found["2"].area_key, found["2"].area_source, found["2"].community) == (7, "coordinates", None)
    assert (found["3"].area_key, found["3"].area_source, found["3"].latitude) == (None, None, None)
    assert {found[i].occurred_at for i in "234"} == {None} and found["4"].case_number == "b" and len(found) == 4


def test_near_repeats_match_a_comparison_of_all_events(spark):
    draw, start = random.Random(5), dt.datetime(1969, 12, 20)
    rows = [(str(i), draw.choice(["THEFT"] * 5 + ["ARSON"]), start + dt.timedelta(hours=draw.randrange(1500)),
             draw.randrange(-3000, 3000), draw.randrange(-3000, 3000)) for i in range(400)]
    edge = dt.datetime(2020, 1, 15)
    rows += [("far", "X", edge, 0, 0), ("limit", "X", edge - dt.timedelta(hours=336), 600, -800),
             ("late", "X", edge - dt.timedelta(hours=336, microseconds=1), 0, 0), ("same", "X", edge, 1, 1),
             ("beyond", "X", edge - dt.timedelta(hours=1), 1000, 1)]
    expected = {}
    for i, kind, at, x, y in rows:
        near = [b for j, k, b, u, v in rows if k == kind and b < at and at - b <= dt.timedelta(hours=336)
                and (x - u) ** 2 + (y - v) ** 2 <= 1_000_000]
        if near:
            expected[i] = (kind, at, len(near), max(near))
    events = spark.createDataFrame(rows, "ID string, primary_type string, occurred_at timestamp_ntz, x long, y long")
    assert {r[0]: tuple(r[1:]) for r in clean.near_repeats(events).collect()} == expected
    assert expected["far"][2] == 1 and len(expected) > 200
