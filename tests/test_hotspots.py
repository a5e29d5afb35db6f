"""Hotspots on a made-up grid."""

import math

from blotter.plans.hotspots import hotspots

EVENT = "primary_type string, year int, lat_cell long, lon_cell long"


def test_scores_match_the_formula(spark):
    # A strip of 30 city cells with one theft each; three cells in a row hold ten more, the middle one none.
    held = {i: 1 for i in range(30)} | {10: 11, 11: 0, 12: 11}
    rows = [("THEFT", 2020, 0, i) for i, n in held.items() for _ in range(n)] + [("ARSON", 2020, 0, 11)]
    mean = sum(held.values()) / 30
    spread = math.sqrt(sum(n * n for n in held.values()) / 30 - mean * mean)
    want = {}
    for i in held:
        near = [held[j] for j in (i - 1, i, i + 1) if j in held]
        w = len(near)
        z = (sum(near) - mean * w) / (spread * math.sqrt((30 * w - w * w) / 29))
        if z >= 1.96:
            want[i] = (held[i], sum(near), round(z, 9))
    got = {r["lon_cell"]: (r["incidents"], r["nearby_incidents"], round(r["z_score"], 9))
           for r in hotspots(spark.createDataFrame(rows, EVENT)).collect() if r["primary_type"] == "THEFT"}
    assert got == want and got[11][0] == 0


def test_even_or_tiny_cities_have_none(spark):
    even = [("THEFT", 2020, i, j) for i in range(5) for j in range(5)]
    for rows in (even, even[:1], []):
        assert hotspots(spark.createDataFrame(rows, EVENT)).count() == 0
